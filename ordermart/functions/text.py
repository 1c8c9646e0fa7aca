"""Text keys for grouping values that differ only in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a value.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def place_key(c: Column) -> Column:
    """Trim outer white space and lower-case; NULL, or empty after trimming, becomes NULL.
    Accents and inner spaces are kept."""
    trimmed = F.regexp_replace(c, _OUTER_SPACE, "")
    return F.when(F.length(trimmed) > 0, F.lower(trimmed))


def match_key(c: Column) -> Column:
    """As :func:`place_key`, and runs of inner white space collapse to one space."""
    return place_key(F.regexp_replace(c, _INNER_SPACE, " "))
