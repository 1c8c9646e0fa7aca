"""Exact money arithmetic as Column expressions.

Prices are DECIMAL(12,2) and quantities INT, so revenue and its sums are exact decimals and rounding
a sum to cents changes nothing. Quotients are the only inexact step: Spark's decimal division keeps a
limited number of places and would round twice. ``div_half_up`` instead divides unscaled integers
and rounds once, half away from zero, as a database's ROUND(x, 2) does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WHOLE = T.DecimalType(38, 0)


def revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Line revenue: quantity times list price, NULL when either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def money(c: Column) -> Column:
    """Cast an exact sum of cents to the DECIMAL(18,2) money type."""
    return c.cast(MONEY)


def _unscaled(c: Column, shift: int) -> Column:
    """``c * 10**shift`` as a whole DECIMAL(38,0); exact when ``c`` has at most ``shift`` places."""
    return (c * F.lit(10 ** shift)).cast(WHOLE)


def div_half_up(num: Column, den: Column, num_scale: int = 2, den_scale: int = 0, places: int = 2,
                times: int = 1) -> Column:
    """``round(num * times / den, places)`` exactly, half away from zero, as DECIMAL(18, places).

    ``num_scale`` and ``den_scale`` are the decimal places of the inputs (0 for counts). With
    a = num * times in units of 10**-(places) scaled by the divisor's places and b = den unscaled,
    the rounded quotient is sign(a*b) * ((2|a| + |b|) div 2|b|). NULL if either input is NULL or
    the divisor is 0.
    """
    extra = max(0, num_scale - den_scale - places)
    a = _unscaled(num * F.lit(times), den_scale + places + extra)
    b = _unscaled(den, den_scale + extra)
    # a and b are now whole numbers with a / b = num * times / den * 10**places.
    q = F.call_function("div", F.lit(2) * F.abs(a) + F.abs(b), F.lit(2) * F.abs(b))
    signed = F.when(b != 0, (F.signum(a) * F.signum(b)).cast("long") * q)
    return (signed.cast(WHOLE) / F.lit(10 ** places)).cast(T.DecimalType(18, places))


def percent_text(c: Column) -> Column:
    """A number with two places as text with a percent sign, e.g. ``12.50%``."""
    return F.concat(c.cast(T.DecimalType(18, 2)).cast("string"), F.lit("%"))
