"""Exact rounding of ratios.

Dividing decimals in Spark rounds the quotient to a limited scale first, and a
double quotient can sit a hair below a tie. Both would round some values the
wrong way, so ratios are rounded with integral division on exact operands:
round_half_up(n / d) = sign(n) * ((2|n| + d) div 2d) for d > 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division (truncating), as Spark SQL's ``div``."""
    return F.call_function("div", a, b)


def round_half_up_ratio(
    numerator: str | Column, denominator: str | Column, scale: int, factor: int = 1
) -> Column:
    """factor * numerator / denominator rounded half away from zero to ``scale`` places, as double.

    Operands must be exact (integers or decimals). NULL when the denominator is
    not positive.
    """
    n = _col(numerator) * F.lit(factor * 10**scale)
    d = _col(denominator)
    magnitude = int_div(F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("decimal(38,0)") / F.lit(10**scale)).cast("double")


def round_half_even_ratio(
    numerator: str | Column, denominator: str | Column, scale: int, factor: int = 1
) -> Column:
    """factor * numerator / denominator rounded half to even at ``scale`` places, as double.

    For non-negative integer operands; NULL when the denominator is not positive.
    """
    n = _col(numerator).cast("decimal(38,0)") * F.lit(factor * 10**scale)
    d = _col(denominator).cast("decimal(38,0)")
    q = int_div(n, d)
    twice_rest = (n - q * d) * 2
    bump = F.when(twice_rest > d, 1).when((twice_rest == d) & (q % 2 == 1), 1).otherwise(0)
    return F.when(d > 0, (q + bump).cast("decimal(38,0)") / F.lit(10**scale)).cast("double")
