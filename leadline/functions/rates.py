"""Rates, percentages, rounding and confidence intervals for reports.

Rolled-up rates are always ratios of sums. Count percentages are rounded in integer
arithmetic, so that a half is rounded up exactly instead of by the binary value of a
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import col_

WILSON_Z = 1.96


def pct_1dp(a: str | Column, b: str | Column) -> Column:
    """100 * a / b rounded to one decimal, halves up; NULL when b is 0 or NULL.

    For non-negative counts, round(1000 a / b) = floor((2000 a + b) / (2 b)); the
    division is exact because the remainder is taken off first.
    """
    a, b = col_(a).cast("long"), col_(b).cast("long")
    num = a * F.lit(2000) + b
    den = b * F.lit(2)
    tenths = (num - F.pmod(num, den)) / den
    return F.when(b > 0, tenths / F.lit(10.0))


def per_unit_whole(total: str | Column, units: str | Column) -> Column:
    """total / units in whole units, halves away from zero, as ``decimal(38,0)``; NULL when units is 0.

    Rounded once, on whole cents: round(|t| / u) = floor((2 |t| + u) / (2 u)).
    """
    cents = (col_(total).cast("decimal(38,2)") * F.lit(100)).cast("long")
    per = col_(units).cast("long") * F.lit(100)
    whole = _exact_div(F.abs(cents) * F.lit(2) + per, per * F.lit(2))
    return F.when(per > 0, F.signum(cents) * whole).cast("decimal(38,0)")


def wilson_bounds(successes: str | Column, total: str | Column, z: float = WILSON_Z,
                  low_name: str = "low_pct", high_name: str = "high_pct") -> list[Column]:
    """Wilson score interval in percent, each bound rounded to one decimal.

    With p = s/n and q = 1 + z^2/n the bounds are
    100 (p + z^2/(2n) -/+ z sqrt(p(1-p)/n + z^2/(4n^2))) / q. NULL when n is 0.
    """
    s = col_(successes).cast("double")
    n = col_(total).cast("double")
    p = s / n
    z2 = F.lit(z * z)
    q = F.lit(1.0) + z2 / n
    centre = p + z2 / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    low = F.when(n > 0, F.round(F.lit(100.0) * (centre - spread) / q, 1))
    high = F.when(n > 0, F.round(F.lit(100.0) * (centre + spread) / q, 1))
    return [low.alias(low_name), high.alias(high_name)]


def _exact_div(num: Column, den: Column) -> Column:
    """Integer quotient of non-negative ``num`` by positive ``den``, exactly."""
    return (num - F.pmod(num, den)) / den


def ratio_tenths(num: str | Column, den: str | Column) -> Column:
    """num / den rounded to one decimal, halves away from zero; NULL when den is 0 or NULL.

    Works on integer totals: round(10 |num| / den) = floor((20 |num| + den) / (2 den)).
    """
    n, d = col_(num).cast("long"), col_(den).cast("long")
    t = _exact_div(F.abs(n) * F.lit(20) + d, d * F.lit(2))
    return F.when(d > 0, F.signum(n) * t / F.lit(10.0))
