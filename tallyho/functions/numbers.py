"""Numeric column expressions: exact percentage rounding and cosine scoring."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_percent(matching: Column, total: Column) -> Column:
    """``matching * 100 / total`` rounded half up to 2 decimals, as DOUBLE.

    Computed in 64-bit integers as floor((20000 * k + n) / (2 * n)) / 100, which
    is exact for any count, where rounding a double quotient can be off by one
    cent once counts grow large. NULL when ``total`` is 0.
    """
    k = matching.cast("bigint")
    n = total.cast("bigint")
    cents = F.when(n > 0, F.call_function("div", F.lit(20000) * k + n, F.lit(2) * n))
    return (cents.cast("double") / F.lit(100.0)).alias("share")


def cosine_score(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Uncentred cosine from the three sums; 0.0 when the denominator is 0.

    The two square roots are taken separately, as the similarity job does, so
    scores agree with it to the last bit.
    """
    denominator = F.sqrt(sum_xx) * F.sqrt(sum_yy)
    return F.when(denominator != 0, sum_xy / denominator).otherwise(F.lit(0.0))


def double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double (100.0, 33.33)."""
    return value.cast("string")


def chi_square_tail(x: float | None, degrees: int | None) -> float | None:
    """Upper tail of the chi-square distribution at ``x``.

    The finite sums for whole degrees of freedom, each term from its logarithm,
    so that neither large values nor many degrees overflow.
    """
    if x is None or degrees is None:
        return None
    half = x / 2
    if half <= 0:
        return 1.0
    start = 0.0 if degrees % 2 == 0 else 0.5
    logs = (
        (start + k) * math.log(half) - half - math.lgamma(start + k + 1)
        for k in range(degrees // 2)
    )
    total = math.fsum(math.exp(t) for t in logs)
    return min(1.0, total if degrees % 2 == 0 else total + math.erfc(math.sqrt(half)))
