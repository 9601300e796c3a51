"""Exact rounding of ratios and means.

Doubles cannot hold most decimal halves, so rounding a double quotient can
land on the wrong side of a half. These helpers round the exact rational
``num / den`` (integers) half away from zero, and only then turn it into a
double: ``(2 * |num| * 10^d + den) div (2 * den)`` is the rounded magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, decimals: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, decimals)`` for integer columns, computed exactly.

    Halves go away from zero. A zero or NULL denominator gives NULL.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    unit = 10**decimals
    top, bottom = F.abs(num) * (2 * unit * scale) + den, den * 2
    # (top - top % bottom) / bottom is an exact integer quotient
    mag = ((top - top % bottom) / bottom).cast("long")
    return F.when(den != 0, (mag * F.signum(num).cast("long")).cast("double") / float(unit))


def hundredths(c: Column | str) -> Column:
    """Seconds recorded to the hundredth, as an exact count of hundredths."""
    return F.round(_col(c) * 100).cast("long")


def mean_seconds(total_hundredths: Column | str, n: Column | str, decimals: int = 2) -> Column:
    """Mean seconds of ``n`` times summing to ``total_hundredths``, rounded exactly to ``decimals``."""
    return round_ratio(total_hundredths, _col(n).cast("long") * 100, decimals)
