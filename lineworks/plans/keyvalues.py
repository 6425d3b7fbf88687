"""Queries and jobs over key/value text lines.

Input rows are ``(path, line_no, line)``; a line is ``key<TAB>value``.  A
replayed delivery repeats a ``(path, line_no)`` pair, and every query counts
such a line once.  Values are strict 32-bit integers or they are set aside
with a reason; totals are 64-bit so a hot key cannot wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks import session as S
from lineworks.functions import numbers as N
from lineworks.functions import paths as P
from lineworks.functions.text import comma_tokens, text_before
from lineworks.operators import aggregates as A
from lineworks.operators import layout as O
from lineworks.plans.tables import table
from lineworks.sinks import hadoop as H
from lineworks.sinks import text as T
from lineworks.sources import records as R

COUNTS = "/counts/"
DEFAULT_SPLIT_SET = "kv_keys_15"


def kv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``(path, line_no, line)`` rows of the stored key/value lines."""
    return table(spark, data_dir, "kv_lines").select("path", "line_no", "line")


def split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored boundary lists."""
    return table(spark, data_dir, "split_points")


def parsed(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Distinct lines with ``key``, ``value``, ``n`` (valid int or NULL) and ``reason``."""
    kv = R.key_values(lines, folder)
    return kv.withColumn("n", N.strict_int("value")).withColumn("reason", N.int_reason("line", "value"))


# ---------------------------------------------------------------- plain queries

def read_key_values_of(lines: DataFrame) -> DataFrame:
    """``(path, line_no, key, value)`` of the distinct lines."""
    return R.key_values(lines).select("path", "line_no", "key", "value")


def read_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, line_no, key, value)`` for each distinct key/value line."""
    return read_key_values_of(kv_lines(spark, data_dir))


def replayed_rows_of(lines: DataFrame) -> DataFrame:
    """``(path, line_no, copies)`` for lines delivered more than once."""
    return (
        lines.groupBy("path", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def kv_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value lines that arrived in more than one delivery."""
    return replayed_rows_of(kv_lines(spark, data_dir))


def hot_keys_of(lines: DataFrame, theta: float = 0.01) -> DataFrame:
    """``(key, n_lines, share, rank)`` for keys holding at least ``theta`` of all lines.

    Per-key counts are aggregated partially before the shuffle, so the hot
    keys themselves cost one row per task.  The line total is a scalar
    subquery over the same aggregate.  At most ``1/theta`` keys qualify, so
    the final ranking window is bounded.
    """
    if not 0 < theta <= 1:
        raise ValueError("theta must be in (0, 1]")
    # Per-key counts are stored once: the line total and the report both read
    # them, so the input is scanned and deduplicated a single time.
    counts = S.materialize(R.key_values(lines).groupBy("key").agg(F.count(F.lit(1)).alias("n_lines")), "key-counts")
    total = counts.agg(F.sum("n_lines").alias("t")).scalar()
    hot = counts.where(F.col("n_lines") >= F.lit(theta) * total).withColumn(
        "share", F.col("n_lines") / total
    )
    rank = F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("key")))
    return hot.select("key", "n_lines", "share", rank.cast("int").alias("rank"))


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding at least 1% of the key/value lines, ranked."""
    return hot_keys_of(kv_lines(spark, data_dir))


def quarantine_of(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """``(path, line_no, line, reason)`` for lines without a strict 32-bit value."""
    return parsed(lines, folder).where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def kv_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value lines whose value is not a strict 32-bit integer, with the reason."""
    return quarantine_of(kv_lines(spark, data_dir))


def valid_totals_of(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """``(key, total, n_values)`` over the valid values of each key."""
    valid = parsed(lines, folder).where(F.col("n").isNotNull())
    return A.sum_by_key(valid, "key", "n", with_count=True)


def key_sum_wrap_audit_of(lines: DataFrame) -> DataFrame:
    """Keys whose exact 64-bit total leaves the 32-bit range, with the wrapped value."""
    totals = valid_totals_of(lines)
    outside = (F.col("total") < N.INT32_MIN) | (F.col("total") > N.INT32_MAX)
    return totals.where(outside).select(
        "key", "total", N.wrap_int32("total").alias("wrapped_total"), "n_values"
    )


def key_sum_wrap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where a 32-bit running sum would have wrapped."""
    return key_sum_wrap_audit_of(kv_lines(spark, data_dir))


# ---------------------------------------------------------------- ranges

def range_bucket_of(lines: DataFrame, bounds: list[str]) -> DataFrame:
    """``(path, line_no, key, range_id)`` of the distinct lines under ``bounds``."""
    kv = R.key_values(lines)
    return O.range_bucket(kv, "key", bounds).select("path", "line_no", "key", "range_id")


def range_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct key/value line with the stored range its key falls into."""
    bounds = O.bounds_of(split_points(spark, data_dir), DEFAULT_SPLIT_SET)
    return range_bucket_of(kv_lines(spark, data_dir), bounds)


def range_balance_of(lines: DataFrame, bounds: list[str]) -> DataFrame:
    """``(range_id, lower_bound, upper_bound, n_lines, n_keys, share)`` for every range.

    Lines are counted per key first (partial aggregation handles hot keys),
    then per range; the ``k`` ranges, empty ones included, come from the
    boundary list itself.
    """
    spark = lines.sparkSession
    per_key = R.key_values(lines).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    per_range = S.materialize(
        O.range_bucket(per_key, "key", bounds)
        .groupBy("range_id")
        .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_keys")),
        "range-counts",
    )
    k = len(bounds) + 1
    edges = spark.createDataFrame(
        [(i, bounds[i - 1] if i > 0 else None, bounds[i] if i < k - 1 else None) for i in range(k)],
        "range_id int, lower_bound string, upper_bound string",
    )
    joined = edges.join(F.broadcast(per_range), "range_id", "left")
    total = per_range.agg(F.sum("n_lines").alias("t")).scalar()
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    return joined.select(
        "range_id",
        "lower_bound",
        "upper_bound",
        n_lines.alias("n_lines"),
        F.coalesce(F.col("n_keys"), F.lit(0)).cast("long").alias("n_keys"),
        F.when(F.coalesce(total, F.lit(0)) > 0, n_lines / total).otherwise(F.lit(0.0)).alias("share"),
    )


def range_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the stored key ranges split the key/value lines."""
    bounds = O.bounds_of(split_points(spark, data_dir), DEFAULT_SPLIT_SET)
    return range_balance_of(kv_lines(spark, data_dir), bounds)


# Ranges cut by the registered boundary queries: as many as the stored key
# ranges (``kv_keys_15``), so computed and stored boundaries compare directly.
KEY_RANGES = 15


def exact_range_boundaries(spark: SparkSession, data_dir: str, n: int = KEY_RANGES) -> DataFrame:
    """Equal-count split points over the distinct keys (15 ranges)."""
    return O.exact_boundaries(R.key_values(kv_lines(spark, data_dir)), "key", n)


def approx_range_boundaries(spark: SparkSession, data_dir: str, n: int = KEY_RANGES) -> DataFrame:
    """Split points for 15 ranges from a repeatable hash sample of the keys."""
    return O.sampled_boundaries(R.key_values(kv_lines(spark, data_dir)), "key", n, 0.1, 1000)


# ---------------------------------------------------------------- jobs

class InvalidValueError(ValueError):
    """A key/value line has no strict 32-bit integer value."""


def first_invalid_line(lines: DataFrame, folder: str | None = None):
    """One line without a valid value, or None.

    Replays are copies of the same line, so the check needs no replay
    removal: it is a filtered scan that stops at the first hit.
    """
    if folder is not None:
        lines = lines.where(P.under_folder("path", folder))
    kv = R.split_key_value(lines)
    bad = kv.select("path", "line_no", N.int_reason("line", "value").alias("reason"))
    rows = bad.where(F.col("reason").isNotNull()).limit(1).collect()
    return rows[0] if rows else None


def sorted_key_token_count(lines: DataFrame, bounds: list[str], folder: str = COUNTS) -> DataFrame:
    """``(word, cnt, range_id)``: comma tokens of the keys, placed in ranges."""
    kv = R.key_values(lines, folder)
    counts = kv.select(F.explode(comma_tokens("key")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return O.range_bucket(counts, "word", bounds)


def write_sorted(df: DataFrame, output: str, key: str, value: str, bounds: list[str]) -> None:
    """One part per range (part ``r`` holds range ``r``), each sorted by key."""
    laid = O.total_order(df, key, "range_id", len(bounds) + 1)
    T.write_key_values(laid, output, key, value, mode="overwrite")


def _ranges_of(splits: DataFrame, split_set: str, n_ranges: int | None) -> list[str]:
    """The bounds of a stored set; a range count that doesn't fit them is an error."""
    bounds = O.bounds_of(splits, split_set)
    if n_ranges is not None and n_ranges != len(bounds) + 1:
        raise ValueError(f"boundary set {split_set} has {len(bounds) + 1} ranges, not {n_ranges}")
    return bounds


def sorted_key_token_count_job(
    spark: SparkSession,
    lines: DataFrame,
    splits: DataFrame,
    output: str,
    folder: str = COUNTS,
    split_set: str = DEFAULT_SPLIT_SET,
    n_ranges: int | None = None,
) -> DataFrame:
    """Count comma tokens of the keys and write ``word<TAB>cnt`` globally sorted."""
    bounds = _ranges_of(splits, split_set, n_ranges)
    counts = sorted_key_token_count(lines, bounds, folder)
    write_sorted(counts, output, "word", "cnt", bounds)
    back = T.read_key_values(spark, output, "word", "cnt")
    return O.range_bucket(back.withColumn("cnt", F.col("cnt").cast("long")), "word", bounds)


def sorted_key_token_count_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sorted key-token count into scratch space and read it back."""
    out = S.scratch_path(spark, "sorted-key-token-count")
    return sorted_key_token_count_job(spark, kv_lines(spark, data_dir), split_points(spark, data_dir), out)


def sorted_sum_by_key_job(
    spark: SparkSession,
    lines: DataFrame,
    splits: DataFrame,
    output: str,
    folder: str = COUNTS,
    split_set: str = DEFAULT_SPLIT_SET,
    n_ranges: int | None = None,
) -> DataFrame:
    """Sum strict integer values per key and write ``key<TAB>total`` globally sorted.

    Every value is validated first; one invalid value fails the job before
    anything is written.  The validation is a distributed filter and the
    driver only sees the first offending line.
    """
    bounds = _ranges_of(splits, split_set, n_ranges)
    first_invalid = first_invalid_line(lines, folder)
    if first_invalid is not None:
        b = first_invalid
        raise InvalidValueError(f"invalid value at {b['path']}:{b['line_no']} ({b['reason']})")
    totals = A.sum_by_key(parsed(lines, folder), "key", "n")
    write_sorted(O.range_bucket(totals, "key", bounds), output, "key", "total", bounds)
    back = T.read_key_values(spark, output, "key", "total")
    return O.range_bucket(back.withColumn("total", F.col("total").cast("long")), "key", bounds)


def sorted_sum_by_key_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated sorted sum into scratch space; fails on any invalid value."""
    out = S.scratch_path(spark, "sorted-sum-by-key")
    return sorted_sum_by_key_job(spark, kv_lines(spark, data_dir), split_points(spark, data_dir), out)


def validated_sum_by_key_job(
    spark: SparkSession, lines: DataFrame, output: str, folder: str = COUNTS, n_ranges: int | None = None
) -> DataFrame:
    """Totals of valid values per key; invalid lines go to ``quarantine/``.

    Writes ``totals/`` as ``key<TAB>total`` lines range-partitioned on the key
    (so the files in name order are globally sorted) and ``quarantine/`` as
    Parquet with the reason.  Returns ``(key, total, n_values)`` read from the
    stored result table.
    """
    # Each output filters first and so removes the replays of its own lines only.
    rows = parsed(lines, folder).select("path", "line_no", "line", "key", "n", "reason")
    rows.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{output}/quarantine")
    totals = A.sum_by_key(rows.where(F.col("n").isNotNull()), "key", "n", with_count=True)
    totals.write.mode("overwrite").parquet(f"{output}/table")
    stored = spark.read.parquet(f"{output}/table")
    ranged = stored.repartitionByRange(n_ranges, "key") if n_ranges else stored.repartitionByRange("key")
    laid = ranged.sortWithinPartitions("key")
    T.write_key_values(laid, f"{output}/totals", "key", "total", mode="overwrite")
    return stored


def sorted_sum_by_key_validated_job(
    lines: DataFrame,
    splits: DataFrame,
    output: str,
    folder: str = COUNTS,
    split_set: str = DEFAULT_SPLIT_SET,
    n_ranges: int | None = None,
) -> DataFrame:
    """Totals of valid values in stored ranges; invalid lines are set aside.

    Writes ``totals/`` with one sorted part of ``key<TAB>total`` lines per
    range, and ``quarantine/`` as Parquet with the reason.  Returns
    ``(key, total, range_id)`` as read back.
    """
    bounds = _ranges_of(splits, split_set, n_ranges)
    rows = parsed(lines, folder)
    invalid = rows.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    invalid.write.mode("overwrite").parquet(f"{output}/quarantine")
    totals = A.sum_by_key(rows.where(F.col("n").isNotNull()), "key", "n")
    write_sorted(O.range_bucket(totals, "key", bounds), f"{output}/totals", "key", "total", bounds)
    back = T.read_key_values(lines.sparkSession, f"{output}/totals", "key", "total")
    return O.range_bucket(back.withColumn("total", F.col("total").cast("long")), "key", bounds)


def sorted_sum_by_key_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted per-key totals of the valid values in scratch space."""
    out = S.scratch_path(spark, "sorted-sum-validated")
    return sorted_sum_by_key_validated_job(kv_lines(spark, data_dir), split_points(spark, data_dir), out)


def validated_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key 64-bit totals of the valid values, invalid lines set aside."""
    out = S.scratch_path(spark, "validated-sum-by-key")
    return validated_sum_by_key_job(spark, kv_lines(spark, data_dir), out)


def export_totals_map_file_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Write per-key totals of valid values as keyed MapFiles and read them back.

    Parts cover disjoint ascending key ranges and are sorted inside, so a key
    is found with :func:`lineworks.sinks.hadoop.lookup_map_file`.  Totals are
    stored as decimal text values.
    """
    totals = valid_totals_of(lines).select("key", "total")
    H.write_map_file(totals, output, "total", key="key")
    back = H.read_map_values(spark, output, with_key=True)
    return back.select("key", F.col("value").cast("long").alias("total"))


def export_totals_map_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated per-key totals written as MapFiles in scratch space, read back."""
    out = S.scratch_path(spark, "totals-map-file")
    return export_totals_map_file_job(spark, kv_lines(spark, data_dir), out)


def lookup_totals(lines: DataFrame, lookups: DataFrame, output: str, ranges: int) -> DataFrame:
    """Write per-key totals of valid values as MapFiles, then look up the keys of ``lookups`` in them.

    The ranges of the files are cut from a sample of the keys.  Returns
    ``(lookup_id, key, total, found)``, a row per lookup; ``total`` is null
    where the key has none.
    """
    totals = S.materialize(valid_totals_of(lines).select("key", "total"), "totals")
    cuts = [r["lower_bound"] for r in O.sampled_boundaries(totals, "key", ranges).orderBy("range_id").collect()]
    H.write_ranged_map_files(totals, output, "total", "key", cuts)
    found = H.lookup_map_files(lookups.select("lookup_id", "key"), output, value="total")
    return found.select("lookup_id", "key", F.col("total").cast("long").alias("total"), F.col("total").isNotNull().alias("found"))


def export_totals_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored key lookups answered from MapFiles of totals in scratch space."""
    out = S.scratch_path(spark, "totals-lookup")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lookup_totals(kv_lines(spark, data_dir), table(spark, data_dir, "key_lookups"), out, ranges)


# DuckDB statement of the same result, used to test the query above.
EXPORT_TOTALS_LOOKUP_SQL = r"""
WITH lines AS (SELECT DISTINCT path, line_no, line FROM kv_lines),
kv AS (
  SELECT CASE WHEN instr(line, chr(9)) > 0 THEN substr(line, 1, instr(line, chr(9)) - 1) ELSE line END AS key,
         CASE WHEN instr(line, chr(9)) > 0 THEN substr(line, instr(line, chr(9)) + 1) ELSE '' END AS value
  FROM lines
), totals AS (
  SELECT key, CAST(sum(try_cast(value AS BIGINT)) AS BIGINT) AS total FROM kv
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL
  GROUP BY key
)
SELECT lookup_id, k.key, total, total IS NOT NULL AS found FROM key_lookups k LEFT JOIN totals t ON k.key = t.key
"""


def sum_key_value_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(key, total)`` over ``key<TAB>value`` lines whose values must all be valid.

    Every row counts (no replay handling); a line without a strict 32-bit
    integer value fails the query when it is evaluated.
    """
    kv = R.split_key_value(lines, line)
    n = N.strict_int("value")
    checked = F.coalesce(n, F.raise_error(F.concat(F.lit("invalid integer value: "), F.col(line))))
    return A.sum_by_key(kv.withColumn("n", checked), "key", "n")


def key_token_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(word, cnt)`` over the comma tokens of each line's key (text before the first TAB)."""
    keys = lines.select(text_before(line, "\t").alias("key"))
    return A.count_tokens(keys, "key", "comma")


# DuckDB statements of the same results, used to test the queries above.
_KV_SQL = r"""
WITH d AS (SELECT DISTINCT path, line_no, line FROM kv_lines),
kv AS (
  SELECT path, line_no, line, split_part(line, chr(9), 1) AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
  FROM d
),
p AS (
  SELECT *,
         CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN TRY_CAST(value AS INTEGER) END AS n,
         CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_separator'
              WHEN value = '' THEN 'empty'
              WHEN regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS INTEGER) IS NULL THEN 'overflow'
              WHEN NOT regexp_matches(value, '^[+-]?[0-9]+$') THEN 'not_integer' END AS reason
  FROM kv
)"""

_BOUNDS_SQL = """,
b AS (SELECT DISTINCT position, bound FROM split_points WHERE split_set = 'kv_keys_15')"""

READ_KEY_VALUES_SQL = _KV_SQL + """
SELECT path, line_no, key, value FROM kv
"""

KV_REPLAYED_ROWS_SQL = """
SELECT path, line_no, count(*)::BIGINT AS copies FROM kv_lines GROUP BY path, line_no HAVING count(*) > 1
"""

HOT_KEY_REPORT_SQL = _KV_SQL + """,
c AS (SELECT key, count(*)::BIGINT AS n FROM kv GROUP BY key),
t AS (SELECT CAST(sum(n) AS DOUBLE) AS t FROM c)
SELECT key, n AS n_lines, n / t AS share, CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank
FROM c, t WHERE n >= 0.01 * t
"""

KV_PARSE_QUARANTINE_SQL = _KV_SQL + """
SELECT path, line_no, line, reason FROM p WHERE reason IS NOT NULL
"""

VALIDATED_SUM_BY_KEY_SQL = _KV_SQL + """
SELECT key, CAST(sum(n) AS BIGINT) AS total, count(*)::BIGINT AS n_values
FROM p WHERE n IS NOT NULL AND starts_with(path, '/counts/') GROUP BY key
"""

EXPORT_TOTALS_SQL = _KV_SQL + """
SELECT key, CAST(sum(n) AS BIGINT) AS total FROM p WHERE n IS NOT NULL GROUP BY key
"""

KEY_SUM_WRAP_AUDIT_SQL = _KV_SQL + """,
t AS (SELECT key, CAST(sum(n) AS BIGINT) AS total, count(*)::BIGINT AS n_values FROM p WHERE n IS NOT NULL GROUP BY key)
SELECT key, total,
       CAST(((total % 4294967296) + 4294967296) % 4294967296
            - CASE WHEN ((total % 4294967296) + 4294967296) % 4294967296 > 2147483647 THEN 4294967296 ELSE 0 END
            AS INTEGER) AS wrapped_total,
       n_values
FROM t WHERE total < -2147483648 OR total > 2147483647
"""

RANGE_BUCKET_SQL = _KV_SQL + _BOUNDS_SQL + """
SELECT kv.path, kv.line_no, kv.key, CAST(count(b.bound) AS INTEGER) AS range_id
FROM kv LEFT JOIN b ON b.bound <= kv.key
GROUP BY kv.path, kv.line_no, kv.key
"""

RANGE_BALANCE_REPORT_SQL = _KV_SQL + _BOUNDS_SQL + """,
lr AS (
  SELECT kv.path, kv.line_no, kv.key, count(b.bound) AS range_id
  FROM kv LEFT JOIN b ON b.bound <= kv.key GROUP BY kv.path, kv.line_no, kv.key
),
agg AS (SELECT range_id, count(*) AS n_lines, count(DISTINCT key) AS n_keys FROM lr GROUP BY range_id),
r AS (SELECT unnest(range(0, (SELECT count(*) + 1 FROM b))) AS range_id),
tot AS (SELECT count(*) AS t FROM lr)
SELECT CAST(r.range_id AS INTEGER) AS range_id,
       lo.bound AS lower_bound, hi.bound AS upper_bound,
       coalesce(agg.n_lines, 0)::BIGINT AS n_lines, coalesce(agg.n_keys, 0)::BIGINT AS n_keys,
       CASE WHEN tot.t > 0 THEN coalesce(agg.n_lines, 0) / CAST(tot.t AS DOUBLE) ELSE 0.0 END AS share
FROM r CROSS JOIN tot
LEFT JOIN agg ON agg.range_id = r.range_id
LEFT JOIN b lo ON lo.position = r.range_id
LEFT JOIN b hi ON hi.position = r.range_id + 1
"""

EXACT_RANGE_BOUNDARIES_SQL = _KV_SQL + """,
dk AS (SELECT DISTINCT key FROM kv),
r AS (SELECT key, row_number() OVER (ORDER BY key) - 1 AS pos, count(*) OVER () AS m FROM dk),
picked AS (SELECT DISTINCT key FROM r, range(1, 15) t(i) WHERE r.pos = (r.m * i) // 15)
SELECT CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS range_id, key AS lower_bound FROM picked
"""

SORTED_KEY_TOKEN_COUNT_SQL = _KV_SQL + _BOUNDS_SQL + r""",
toks AS (
  SELECT unnest(CASE WHEN key = '' THEN ['']
                     WHEN regexp_replace(key, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(key, ',+$', ''), ',') END) AS word
  FROM kv WHERE starts_with(path, '/counts/')
),
c AS (SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word)
SELECT c.word, c.cnt, CAST(count(b.bound) AS INTEGER) AS range_id
FROM c LEFT JOIN b ON b.bound <= c.word GROUP BY c.word, c.cnt
"""


def approx_hot_keys_of(lines: DataFrame, theta: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """``(key, est_share)`` from per-task frequency summaries of the distinct lines."""
    from lineworks.operators.sketches import approx_frequent

    keys = R.key_values(lines).select("key")
    return approx_frequent(keys, "key", theta, epsilon).select(F.col("value").alias("key"), "est_share")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding at least 1% of the lines, estimated within 0.1%."""
    return approx_hot_keys_of(kv_lines(spark, data_dir))
