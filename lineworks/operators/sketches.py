"""Frequent values with bounded error, from Spark's ``approx_top_k`` sketches.

Tasks keep a sketch of a fixed number of values each, so neither memory nor
the shuffle grows with the distinct values.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that Spark's sketch can track.
MOST_TRACKED = 1_000_000


def frequent_values(df: DataFrame, col: str, k: int, epsilon: float) -> DataFrame:
    """``(value, est, total)`` for the ``k`` values with the largest estimates.

    Each estimate is within ``epsilon`` of all non-NULL rows, whose number is
    ``total``.  The sketch's error is at most 3.5 rows in as many as it has
    places, of which it fills three quarters.
    """
    tracked = max(k, ceil(4 / epsilon)) if 0 < epsilon < 1 else 0
    if not 0 < tracked <= MOST_TRACKED:
        raise ValueError(f"epsilon must be in [{4 / MOST_TRACKED}, 1) and k at most {MOST_TRACKED}")
    value = F.col(col).cast("string")
    found = df.select(value.alias("value")).agg(F.expr(f"approx_top_k(value, {k}, {tracked})").alias("top"), F.count("value").alias("total"))
    return found.select(F.explode("top").alias("top"), "total").select(F.col("top.item").alias("value"), F.col("top.count").alias("est"), "total")


def approx_top(df: DataFrame, col: str, k: int = 100, epsilon: float = 0.0005) -> DataFrame:
    """``(value, est_cnt)`` for the ``k`` values with the largest estimated counts.

    Each estimate is within ``epsilon * N`` of the truth, so values whose
    true count clears the k-th largest count by ``2 * epsilon * N`` are
    always listed and none more than that below it are.
    """
    return frequent_values(df, col, k, epsilon).select("value", F.col("est").alias("est_cnt"))


def approx_frequent(df: DataFrame, col: str, theta: float, epsilon: float) -> DataFrame:
    """``(value, est_share)`` for values whose share may reach ``theta``.

    Every value with true share >= theta is listed, none with true share below
    ``theta - epsilon``, and each share is within ``epsilon``.
    """
    # No more values than this can have an estimate that large.
    k = ceil(1 / (theta - epsilon)) + 1
    share = F.col("est") / F.col("total")
    found = frequent_values(df, col, k, epsilon / 2)
    return found.where(share >= F.lit(theta - epsilon / 2)).select("value", share.alias("est_share"))
