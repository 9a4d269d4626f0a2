"""Exact ratio arithmetic.

Rates and percentages are rounded half away from zero on the exact ratio,
computed in decimal integer arithmetic so that a value such as 66.65 never
rounds the wrong way through binary floating point, whatever the size of the
sums involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,4)"


def round_ratio(num: Column, den: Column, digits: int = 1, multiplier: int = 1) -> Column:
    """multiplier * num / den rounded half away from zero, as a double.

    NULL when either side is NULL or the denominator is zero.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    scale = 10 ** digits
    abs_d = F.abs(d)
    # floor((2 * |n| * m * 10^digits + |d|) / (2 * |d|)) is |ratio| rounded half up.
    x = F.abs(n) * F.lit(multiplier * scale) * 2 + abs_d
    y = abs_d * 2
    floored = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (floored * sign).cast("double") / F.lit(float(scale))
    return F.when(d != 0, value)


def to_double_ratio(num: Column, den: Column, multiplier: int = 1) -> Column:
    """multiplier * num / den as an unrounded double; NULL when den is zero."""
    top = (num * F.lit(multiplier)).cast("double")
    bottom = den.cast("double")
    return F.when(bottom != 0, top / bottom)
