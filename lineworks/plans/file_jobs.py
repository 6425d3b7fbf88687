"""Line jobs from a real input folder to an output folder.

Input folders are read with Spark's text source: several tasks share a large
plain file, compressed files are inflated by extension, and entries whose name
starts with ``_`` or ``.`` are skipped.  The jobs run the same operators as the
table-based queries and write text (or SequenceFile/MapFile) output.

=====================  ==================================================
job                    output
=====================  ==================================================
``word_count``         ``word<TAB>cnt`` in ``n`` parts, each sorted
``comma_count``        ``word<TAB>cnt`` over comma tokens, one sorted part
``sorted_key_count``   comma tokens of the keys, one part per key range
``sorted_sum``         strict 32-bit values summed per key, one part per range
``line_batches``       ``offset<TAB>line`` with batches of ``n`` lines
``route``              lines in ``route=<first character of field 2>/``
``fan_out``            routed text, plain text, SequenceFile and MapFile
``compress``           the lines as text compressed with a chosen codec
``merge_counts``       totals of earlier ``word<TAB>cnt`` outputs, one part per range
=====================  ==================================================

Range jobs take a boundary list, or sample one from the data when none is
given.  The routing jobs refuse an existing output folder; the others
replace earlier output, and refuse one that overlaps the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import session as S
from lineworks.functions import numbers as N
from lineworks.functions.codecs import resolve_codec
from lineworks.operators import aggregates as A
from lineworks.operators import layout as O
from lineworks.plans import exports as E
from lineworks.plans import keyvalues as KV
from lineworks.plans import landing_jobs as LJ
from lineworks.plans.landing import word_count_by_region
from lineworks.sinks import text as T
from lineworks.sources import files as FS
from lineworks.sources import records as R


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, line_no, line)`` of every visible file below ``folder``."""
    return FS.read_line_batches(spark, folder).select("path", "line_no", F.col("value").alias("line"))


def word_count(spark: SparkSession, input_dir: str, output_dir: str, n: int = 1) -> DataFrame:
    """Whitespace token counts of a folder as ``word<TAB>cnt`` in ``n`` sorted parts."""
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    return LJ.write_token_counts(FS.read_lines(spark, input_dir, recursive=True), output_dir, "whitespace", n)


def comma_count(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Comma token counts of a folder as ``word<TAB>cnt`` in one sorted part."""
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    return LJ.write_token_counts(FS.read_lines(spark, input_dir, recursive=True), output_dir, "comma")


def _bounds(df: DataFrame, key: str, n: int, bounds: Sequence[str] | None) -> list[str]:
    if bounds is not None:
        return list(bounds)
    sample = O.sampled_boundaries(df, key, n).orderBy("range_id").collect()
    return [r["lower_bound"] for r in sample]


def sorted_key_count(
    spark: SparkSession, input_dir: str, output_dir: str, n: int = 10, bounds: Sequence[str] | None = None
) -> DataFrame:
    """Comma tokens of the keys of ``key<TAB>value`` lines, written globally sorted."""
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    kv = R.split_key_value(FS.read_lines(spark, input_dir, recursive=True), "value")
    counts = A.count_tokens(kv, "key", "comma")
    cuts = _bounds(counts, "word", n, bounds)
    KV.write_sorted(O.range_bucket(counts, "word", cuts), output_dir, "word", "cnt", cuts)
    back = T.read_key_values(spark, output_dir, "word", "cnt")
    return O.range_bucket(back.withColumn("cnt", F.col("cnt").cast("long")), "word", cuts)


def sorted_sum(
    spark: SparkSession, input_dir: str, output_dir: str, n: int = 10, bounds: Sequence[str] | None = None
) -> DataFrame:
    """Strict 32-bit values summed per key into 64-bit totals, written globally sorted.

    Any invalid value fails the job before anything is written.
    """
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    lines = _lines(spark, input_dir)
    bad = KV.first_invalid_line(lines)
    if bad is not None:
        raise KV.InvalidValueError(f"invalid value at {bad['path']}:{bad['line_no']} ({bad['reason']})")
    totals = A.sum_by_key(R.parse_counts(R.split_key_value(lines)), "key", "value")
    cuts = _bounds(totals, "key", n, bounds)
    KV.write_sorted(O.range_bucket(totals, "key", cuts), output_dir, "key", "total", cuts)
    back = T.read_key_values(spark, output_dir, "key", "total")
    return O.range_bucket(back.withColumn("total", F.col("total").cast("long")), "key", cuts)


def line_batches(spark: SparkSession, input_dir: str, output_dir: str, n: int = 1) -> DataFrame:
    """Numbered lines of a folder with byte offsets, written as ``offset<TAB>line``."""
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    return LJ.write_line_batches(FS.read_line_batches(spark, input_dir, n), output_dir)


def _routable(spark: SparkSession, input_dir: str) -> DataFrame:
    return _lines(spark, input_dir).where(R.not_control_file("path"))


def route(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Delimited lines (control files skipped) routed by the first character of field 2."""
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    return E.route_records_job(_routable(spark, input_dir), output_dir, folder=input_dir)


def fan_out(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Routed text, plain text, SequenceFile and MapFile copies of a folder's delimited lines."""
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    return E.named_outputs_fanout_job(_routable(spark, input_dir), output_dir, folder=input_dir)


def compress(spark: SparkSession, input_dir: str, output_dir: str, codec: str | None = None) -> DataFrame:
    """The lines of a folder rewritten as compressed text and read back.

    ``codec`` is an alias or a codec class name; an unknown one fails before
    anything is written.  Parts carry the codec's extension, by which readers
    recognise it.
    """
    resolved = resolve_codec(codec)
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    T.compress_text(FS.read_lines(spark, input_dir, recursive=True), output_dir, resolved)
    return T.read_text_lines(spark, output_dir)


def merge_counts(spark: SparkSession, input_dir: str, output_dir: str, bounds: Sequence[str], source: str = "region") -> DataFrame:
    """Sum the ``word<TAB>cnt`` outputs below ``input_dir``, one ``<source>=<name>/`` folder each.

    Only these outputs are read, not what they were counted from.  Writes
    ``word<TAB>cnt`` lines to ``text/``, part ``r`` holding range ``r`` in
    order, and returns ``(word, cnt, n_<source>s, range_id)``.  A count that is
    not an integer fails the job.
    """
    T.check_output_outside_inputs(spark, output_dir, [input_dir])
    lines = spark.read.schema(f"value string, `{source}` string").option("lineSep", "\n").text(input_dir)
    count = F.substring_index("value", "\t", -1)
    valid = F.when((F.instr("value", "\t") > 0) & count.rlike(N.SIGNED_DIGITS), count.try_cast("long"))
    checked = F.coalesce(valid, F.raise_error(F.concat(F.lit("not a count: "), F.col("value"))))
    counts = lines.select(F.regexp_extract("value", "(?s)\\A(.*)\\t", 1).alias("word"), checked.alias("cnt"), source)
    # One row per word and output first, so that a word in many files of an output counts once.
    per_source = counts.groupBy("word", source).agg(F.sum("cnt").alias("cnt"))
    merged = per_source.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias(f"n_{source}s"))
    O.range_bucket(merged, "word", bounds).write.mode("overwrite").parquet(f"{output_dir}/table")
    stored = spark.read.parquet(f"{output_dir}/table")
    KV.write_sorted(stored, f"{output_dir}/text", "word", "cnt", bounds)
    return stored


def merge_word_count_outputs(spark: SparkSession, data_dir: str, split_set: str = KV.DEFAULT_SPLIT_SET) -> DataFrame:
    """Word counts of each landing region written apart, then merged from these outputs into stored ranges."""
    root = S.scratch_path(spark, "region-counts")
    counts = word_count_by_region(spark, data_dir)
    lines = counts.select("region", T.key_value_line("word", "cnt").alias("value"))
    # Rows of a region are spread over tasks by word, as one region may hold most of them.
    lines.write.partitionBy("region").option("lineSep", "\n").text(f"{root}/regions")
    bounds = O.bounds_of(KV.split_points(spark, data_dir), split_set)
    return merge_counts(spark, f"{root}/regions", f"{root}/merged", bounds).select("word", "cnt", "n_regions", "range_id")
