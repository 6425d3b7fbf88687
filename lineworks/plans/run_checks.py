"""Checks of count runs before others rely on them.

A run is a folder of key/value part files, ``/counts/<run>/...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions import paths as P
from lineworks.functions.text import text_before
from lineworks.plans.keyvalues import COUNTS, kv_lines, parsed
from lineworks.session import materialize

#: Line numbers of a file that one task compares at a time.
BLOCK_LINES = 100_000


def sorted_output_check_of(lines: DataFrame, folder: str = COUNTS) -> DataFrame:
    """``(path, n_lines, first_key, last_key, n_breaks, n_repeats)`` per part file.

    A run's files are read in the order of their names.  ``n_breaks`` counts
    lines whose key is smaller than the key before, ``n_repeats`` those where it
    is equal; a file's first line follows the last one of the file before.

    Files are compared in blocks of line numbers, so a file with most of the
    lines is spread over tasks; only the edges of the blocks are compared by run.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    keyed = lines.where(P.under_folder("path", folder)).select("path", block, "line_no", text_before("line", "\t").alias("key"))
    # Copies of a line are neighbours once sorted, so one sort, which can spill, serves both steps.
    last = F.lag(F.struct("line_no", "key")).over(Window.partitionBy("path", "block").orderBy("line_no"))
    once = keyed.withColumn("last", last).where(~F.col("last.line_no").eqNullSafe(F.col("line_no")))
    blocks = once.withColumn("before", F.col("last.key")).groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("key", "line_no").alias("first_key"),
        F.max_by("key", "line_no").alias("last_key"),
        F.count_if(F.col("key") < F.col("before")).alias("n_breaks"),
        F.count_if(F.col("key") == F.col("before")).alias("n_repeats"),
    )
    in_run = Window.partitionBy(P.segment_after("path", folder)).orderBy("path", "block")
    edges = blocks.withColumn("before", F.lag("last_key").over(in_run))
    return edges.groupBy("path").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min_by("first_key", "block").alias("first_key"),
        F.max_by("last_key", "block").alias("last_key"),
        (F.sum("n_breaks") + F.count_if(F.col("first_key") < F.col("before"))).alias("n_breaks"),
        (F.sum("n_repeats") + F.count_if(F.col("first_key") == F.col("before"))).alias("n_repeats"),
    )


def sorted_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each count run's part files are sorted and hold every key once."""
    return sorted_output_check_of(kv_lines(spark, data_dir))


def run_totals_comparison_of(lines: DataFrame, folder: str = COUNTS) -> DataFrame:
    """``(run, previous_run, key, previous_total, total, change)`` where a run's total differs from the run before.

    ``change`` is ``added``, ``removed`` or ``changed``.  Each total is written
    once for its own run and once for the next, and the two meet in one
    aggregation, so no run is joined with another.
    """
    run = P.segment_after("path", folder)
    # One row per run folder, so a window over all of them is small.
    names = lines.where(P.under_folder("path", folder)).select(run.alias("run")).distinct()
    in_order = Window.orderBy("run")
    runs = materialize(names.select("run", F.lag("run").over(in_order).alias("previous_run"), F.lead("run").over(in_order).alias("next_run")), "runs")
    valid = parsed(lines, folder).where(F.col("n").isNotNull()).select(run.alias("run"), "key", "n")
    totals = valid.groupBy("run", "key").agg(F.sum(F.col("n").cast("long")).alias("total")).join(runs, "run")
    sides = F.explode(F.array(
        F.struct(F.col("run").alias("run"), F.lit(None).cast("long").alias("previous_total"), F.col("total").alias("total")),
        F.struct(F.col("next_run").alias("run"), F.col("total").alias("previous_total"), F.lit(None).cast("long").alias("total")),
    ))
    met = totals.select("key", sides.alias("side")).select("key", "side.*").where(F.col("run").isNotNull())
    met = met.groupBy("run", "key").agg(F.max("previous_total").alias("previous_total"), F.max("total").alias("total"))
    change = F.when(F.col("previous_total").isNull(), "added").when(F.col("total").isNull(), "removed").otherwise("changed")
    differing = met.where(~F.col("total").eqNullSafe(F.col("previous_total"))).join(runs.where(F.col("previous_run").isNotNull()), "run")
    return differing.select("run", "previous_run", "key", "previous_total", "total", change.alias("change"))


def run_totals_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose total changed from one count run to the next."""
    return run_totals_comparison_of(kv_lines(spark, data_dir))


SORTED_OUTPUT_CHECK_SQL = """
WITH lines AS (
  SELECT DISTINCT path, line_no, split_part(line, chr(9), 1) AS key, split_part(path, '/', 3) AS run
  FROM kv_lines WHERE starts_with(path, '/counts/')
), compared AS (
  SELECT *, lag(key) OVER (PARTITION BY run ORDER BY path, line_no) AS before FROM lines
)
SELECT path, count(*) AS n_lines, arg_min(key, line_no) AS first_key, arg_max(key, line_no) AS last_key,
  count(*) FILTER (key < before) AS n_breaks, count(*) FILTER (key = before) AS n_repeats
FROM compared GROUP BY path
"""

RUN_TOTALS_COMPARISON_SQL = """
WITH lines AS (
  SELECT DISTINCT path, line_no, split_part(path, '/', 3) AS run, split_part(line, chr(9), 1) AS key,
    CASE WHEN contains(line, chr(9)) THEN substr(line, instr(line, chr(9)) + 1) ELSE '' END AS value
  FROM kv_lines WHERE starts_with(path, '/counts/')
), runs AS (
  SELECT run, lag(run) OVER (ORDER BY run) AS previous_run FROM (SELECT DISTINCT run FROM lines)
), totals AS (
  SELECT run, key, CAST(sum(try_cast(value AS INTEGER)) AS BIGINT) AS total FROM lines
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL GROUP BY run, key
), before AS (
  SELECT runs.run, key, total AS previous_total FROM runs JOIN totals ON totals.run = runs.previous_run
), now AS (
  SELECT totals.* FROM totals JOIN runs USING (run) WHERE previous_run IS NOT NULL
)
SELECT run, previous_run, key, previous_total, total,
  CASE WHEN previous_total IS NULL THEN 'added' WHEN total IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM now FULL JOIN before USING (run, key) JOIN runs USING (run) WHERE total IS DISTINCT FROM previous_total
"""
