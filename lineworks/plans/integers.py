"""Exclusive-or folds and odd-occurrence checks over integer sets.

Input rows are ``(set_id, n)``; every row counts, identical rows included,
and NULL members are ignored.  Folding with exclusive-or cancels every value
that occurs an even number of times, so when exactly one value occurs an odd
number of times the fold *is* that value.  The checks below verify when that
premise holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import session as S
from lineworks.operators import aggregates as A
from lineworks.plans.tables import table


def int_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``(set_id, n)`` rows of the stored integer sets."""
    return table(spark, data_dir, "int_sets").select("set_id", "n")


def odd_value_xor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(set_id, xor_value)``: the exclusive-or fold of every set."""
    return A.xor_fold(int_sets(spark, data_dir), "n", by=["set_id"])


def odd_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(set_id, n, cnt)`` for each value occurring an odd number of times in its set."""
    return A.odd_occurrences(int_sets(spark, data_dir), "n", by=["set_id"])


def xor_fold_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the exclusive-or of every integer in the table."""
    return A.xor_fold(int_sets(spark, data_dir), "n")


def odd_value_check_of(sets: DataFrame) -> DataFrame:
    """``(set_id, xor_value, n_odd, odd_value, agrees)`` per set.

    Values are counted per ``(set_id, n)`` first, so a set spread over many
    tasks (or one huge set) is reduced by partial aggregation; the second
    aggregation sees at most one row per distinct value of a set.
    """
    counts = sets.groupBy("set_id", "n").agg(F.count(F.lit(1)).alias("cnt"))
    odd = F.col("n").isNotNull() & (F.col("cnt") % 2 == 1)
    per_set = counts.groupBy("set_id").agg(
        F.coalesce(F.bit_xor(F.when(odd, F.col("n"))), F.lit(0)).alias("xor_value"),
        F.count(F.when(odd, F.lit(1))).alias("n_odd"),
        F.max(F.when(odd, F.col("n"))).alias("_any_odd"),
    )
    agrees = F.col("n_odd") == 1
    return per_set.select(
        "set_id",
        F.col("xor_value").cast("int").alias("xor_value"),
        "n_odd",
        F.when(agrees, F.col("_any_odd")).cast("int").alias("odd_value"),
        agrees.alias("agrees"),
    )


def odd_value_check_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each set's exclusive-or fold names its single odd-occurring value."""
    return odd_value_check_of(int_sets(spark, data_dir))


def partkey_odd_occurrences_of(items: DataFrame) -> DataFrame:
    """``(l_partkey, cnt, xor_all)``: part keys occurring an odd number of times.

    ``xor_all`` folds every part key; it equals the fold of the odd ones, so
    it is computed from the per-key counts (one scalar subquery) instead of
    a second pass over the line items.
    """
    counts = A.value_counts(items, "l_partkey")
    odd = S.materialize(counts.where(F.col("cnt") % 2 == 1), "odd-part-keys")
    xor_all = odd.agg(F.coalesce(F.bit_xor("l_partkey"), F.lit(0).cast("long"))).scalar()
    return odd.select("l_partkey", "cnt", xor_all.cast("long").alias("xor_all"))


def lineitem_partkey_odd_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part keys occurring an odd number of times among the order line items."""
    return partkey_odd_occurrences_of(table(spark, data_dir, "lineitem").select("l_partkey"))


# DuckDB statements of the same results, used to test the queries above.
ODD_VALUE_XOR_SQL = """
SELECT set_id, CAST(coalesce(bit_xor(n), 0) AS INTEGER) AS xor_value FROM int_sets GROUP BY set_id
"""

ODD_OCCURRENCES_SQL = """
SELECT set_id, n, count(*)::BIGINT AS cnt FROM int_sets WHERE n IS NOT NULL
GROUP BY set_id, n HAVING count(*) % 2 = 1
"""

XOR_FOLD_TOTAL_SQL = """
SELECT CAST(coalesce(bit_xor(n), 0) AS INTEGER) AS xor_value FROM int_sets
"""

ODD_VALUE_CHECK_SQL = """
WITH c AS (SELECT set_id, n, count(*) AS cnt FROM int_sets GROUP BY set_id, n),
s AS (
  SELECT set_id,
         CAST(coalesce(bit_xor(n) FILTER (WHERE n IS NOT NULL AND cnt % 2 = 1), 0) AS INTEGER) AS xor_value,
         count(*) FILTER (WHERE n IS NOT NULL AND cnt % 2 = 1)::BIGINT AS n_odd,
         max(n) FILTER (WHERE n IS NOT NULL AND cnt % 2 = 1) AS any_odd
  FROM c GROUP BY set_id
)
SELECT set_id, xor_value, n_odd, CASE WHEN n_odd = 1 THEN any_odd END AS odd_value, n_odd = 1 AS agrees FROM s
"""

LINEITEM_PARTKEY_ODD_SQL = """
WITH c AS (SELECT l_partkey, count(*)::BIGINT AS cnt FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_partkey)
SELECT l_partkey, cnt,
       (SELECT CAST(coalesce(bit_xor(l_partkey), 0) AS BIGINT) FROM lineitem) AS xor_all
FROM c WHERE cnt % 2 = 1
"""
