"""Sorting and range layout.

``range_bucket`` places keys into the ranges of a stored boundary list,
``exact_boundaries`` and ``sampled_boundaries`` compute such lists, and
``cluster_by_key`` / ``total_order`` lay rows out for ordered part files.

Keys compare as UTF-8 bytes, which is Spark's default string order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.text import col_of
from lineworks.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def bounds_of(split_points: DataFrame, split_set: str) -> list[str]:
    """The boundary keys of one stored split set, in position order.

    A split set holds ``k - 1`` boundaries for ``k`` ranges; it is a small,
    fixed-size list, so it is collected once and inlined into the plan.
    """
    rows = (
        split_points.where(F.col("split_set") == split_set)
        .select("position", "bound")
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    bounds = [r["bound"] for r in rows]
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(positions) + 1)):
        raise ValueError(f"split set {split_set!r} has gaps in its positions")
    encoded = [b.encode("utf-8") for b in bounds]
    if any(a >= b for a, b in zip(encoded, encoded[1:])):
        raise ValueError(f"split set {split_set!r} is not strictly increasing")
    return bounds


def range_of(key: str | Column, bounds: Sequence[str]) -> Column:
    """Number of ``bounds`` that are <= key: the zero-based range of the key.

    The bounds are sorted, so the count is a binary search written as nested
    CASE expressions: ``log2(k)`` comparisons per row, all inside generated
    code.  A key equal to a bound belongs to the upper range.
    """
    key = col_of(key)

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= F.lit(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return F.when(key.isNotNull(), search(0, len(bounds)).cast("int"))


def range_bucket(df: DataFrame, key: str, bounds: Sequence[str], alias: str = "range_id") -> DataFrame:
    """Add the range id of ``key`` under the boundary list ``bounds``."""
    return df.withColumn(alias, range_of(key, bounds))


def cluster_by_key(df: DataFrame, key: str | Sequence[str], n: int = 1) -> DataFrame:
    """``n`` partitions, each sorted by key, with equal keys in one partition."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def total_order_sort(df: DataFrame, key: str, n: int) -> DataFrame:
    """Up to ``n`` partitions over disjoint ascending key ranges, each sorted.

    Spark samples the keys to pick the ranges; written out, the part files in
    name order are globally sorted.
    """
    return df.repartitionByRange(n, key).sortWithinPartitions(key)


def total_order(df: DataFrame, key: str, range_id: str, n_ranges: int) -> DataFrame:
    """Partition ``r`` holds exactly range ``r``, sorted by key.

    Written out, part files concatenated in name order are globally sorted.
    """
    return df.repartitionById(n_ranges, F.col(range_id)).sortWithinPartitions(key)


def _positions(df: DataFrame, key: str) -> DataFrame:
    """``(key, pos)``: zero-based position of each row in global key order.

    Rows are range-partitioned and sorted, so a row's position is the number
    of rows in earlier partitions plus its index inside its own partition.
    The per-partition counts are one small row per partition.  The ids are
    stored once, so every later use sees the same numbering.
    """
    ordered = materialize(
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .select(key, F.monotonically_increasing_id().alias("_id")),
        "key-positions",
    )
    tagged = ordered.select(
        key,
        F.shiftright("_id", _LOCAL_BITS).alias("_part"),
        (F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"),
    )
    return tagged.join(F.broadcast(starts), "_part").select(
        key, (F.col("_start") + F.col("_local")).alias("pos")
    )


def exact_boundaries(keys: DataFrame, key: str, n: int) -> DataFrame:
    """``(range_id, lower_bound)`` cutting the distinct keys into ``n`` ranges.

    With ``m`` distinct keys in byte order, bound ``i`` (1..n-1) is the key at
    zero-based position ``floor(m * i / n)``; repeated picks are dropped and
    the rest are numbered 1, 2, ...  No rows when ``m = 0`` or ``n = 1``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    positioned = _positions(distinct, key)
    m = positioned.count()
    wanted = sorted({m * i // n for i in range(1, n)}) if m else []
    picked = positioned.where(F.col("pos").isin(wanted)).select(F.col(key).alias("lower_bound"))
    return picked.select(
        F.row_number().over(Window.orderBy("lower_bound")).cast("int").alias("range_id"),
        "lower_bound",
    )


def sampled_boundaries(
    keys: DataFrame, key: str, n: int, fraction: float = 0.1, max_samples: int = 1000
) -> DataFrame:
    """``(range_id, lower_bound)`` from a repeatable sample of distinct keys.

    A distinct key is sampled when its 32-bit hash falls below
    ``fraction * 2^32``; of those, the ``max_samples`` with the smallest
    hashes are kept (a bottom-k sample, so it is uniform over distinct keys
    and identical on every run).  The sample is cut like
    :func:`exact_boundaries`.  Each task keeps at most ``max_samples`` keys.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if max_samples < 1:
        raise ValueError("max_samples must be at least 1")
    h = F.xxhash64(F.col(key)).bitwiseAND(F.lit(0xFFFFFFFF))
    sample = (
        keys.select(key)
        .where(F.col(key).isNotNull())
        .withColumn("_h", h)
        .where(F.col("_h") < F.lit(int(fraction * (1 << 32))))
        .distinct()
        .orderBy("_h", key)
        .limit(max_samples)
    )
    ranked = sample.select(
        key,
        (F.row_number().over(Window.orderBy(key)) - 1).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("m"),
    )
    picks = ranked.where(
        F.exists(
            F.sequence(F.lit(1), F.greatest(F.lit(n - 1), F.lit(1))),
            lambda i: (i <= n - 1) & (F.floor(F.col("m") * i / F.lit(n)) == F.col("pos")),
        )
    )
    return picks.select(
        F.row_number().over(Window.orderBy(key)).cast("int").alias("range_id"),
        F.col(key).alias("lower_bound"),
    )
