"""A fixed-size filter of long keys: lets a scan pass on only the rows that a later join can use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are 8 MB. With more keys than bits the filter lets more through; no key is ever missed.
BITS = 26


def key_filter(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """One bit for the leading ``bits`` bits of every long in ``column``, collected as at most 2**(bits-6) words."""
    word = F.shiftrightunsigned(column, 64 - bits + 6)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - bits}) & 63 as int))")
    found = keys.where(F.col(column).isNotNull()).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (bits - 6), np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys (unsigned) that were not in the column."""
    bits = int(len(words)).bit_length() - 1 + 6
    slot = keys >> np.uint64(64 - bits)
    return (words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
