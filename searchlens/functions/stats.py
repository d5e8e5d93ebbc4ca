"""Ratios and statistical helpers, all built-in column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the erf series and depth of the erfc continued fraction; both reach
# double precision on their ranges (|x| < 3 and |x| >= 3).
_SERIES_TERMS = 80
_FRACTION_DEPTH = 80
_SWITCH = 3.0


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _erf_series(x: Column) -> Column:
    """erf(x) = 2/sqrt(pi) exp(-x^2) sum_n 2^n x^(2n+1) / (1 3 5 ... (2n+1)); all terms positive."""
    x2 = x * x
    acc = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda a, n: F.struct(
            (a["term"] * F.lit(2.0) * x2 / (F.lit(2.0) * n.cast("double") + F.lit(1.0))).alias("term"),
            (a["total"] + a["term"] * F.lit(2.0) * x2 / (F.lit(2.0) * n.cast("double") + F.lit(1.0))).alias("total"),
        ),
    )
    return F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-x2) * acc["total"]


def _erfc_fraction(x: Column) -> Column:
    """erfc(x) = exp(-x^2) / sqrt(pi) / (x + (1/2) / (x + 1 / (x + (3/2) / (x + ...)))), for x > 0."""
    tail = F.aggregate(
        F.sequence(F.lit(_FRACTION_DEPTH), F.lit(1), F.lit(-1)),
        x,
        lambda k, n: x + (n.cast("double") / F.lit(2.0)) / k,
    )
    return F.exp(-x * x) / (F.lit(math.sqrt(math.pi)) * tail)


def erfc_abs(x: Column) -> Column:
    """erfc(|x|), accurate to about 1e-15 in absolute terms."""
    a = F.abs(x)
    return F.when(a < _SWITCH, F.lit(1.0) - _erf_series(a)).otherwise(_erfc_fraction(a))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic: 2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2)."""
    return erfc_abs(z / F.lit(math.sqrt(2.0)))
