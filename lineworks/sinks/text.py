"""Text sinks: key/value lines, routed folders and compressed rewrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import session as S
from lineworks.functions.codecs import resolve_codec
from lineworks.functions.text import col_of
from lineworks.operators.layout import cluster_by_key
from lineworks.sources.raw_files import join_files


def _not_null(c: Column, what: str) -> Column:
    return F.coalesce(c, F.raise_error(F.lit(f"NULL {what} cannot be written as text")))


def key_value_line(key: str | Column | None, value: str | Column, sep: str = "\t") -> Column:
    """``key<sep>value`` or just the value when there is no key."""
    value = _not_null(col_of(value).cast("string"), "value")
    if key is None:
        return value
    key = _not_null(col_of(key).cast("string"), "key")
    return F.concat(key, F.lit(sep), value)


def write_key_values(
    df: DataFrame,
    path: str,
    key: str | Column | None,
    value: str | Column,
    sep: str = "\t",
    mode: str = "overwrite",
    compression: str | None = None,
) -> None:
    """Write ``key<TAB>value`` text lines, one file per partition of ``df``."""
    writer = df.select(key_value_line(key, value, sep).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", resolve_codec(compression))
    writer.option("lineSep", "\n").text(path)


def write_sorted_file(df: DataFrame, path: str, key: str, value: str | Column) -> None:
    """Write ``key<TAB>value`` lines as one file sorted by key, in place of earlier output.

    Each task sorts and writes a range of the keys, and the ranges are then
    joined in order.  ``_SUCCESS`` is only there once the file is whole.  Stores
    that can't write to places inside a file get it from a single task.
    """
    spark = df.sparkSession
    if not S.qualified(spark, path).startswith("file:"):
        write_key_values(cluster_by_key(df, key), path, key, value)
        return
    ranges = df.repartitionByRange(key).sortWithinPartitions(key).select(key_value_line(key, value).alias("value"))
    unmarked = ranges.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.option("lineSep", "\n").text(path)
    fs, folder = S.hadoop_fs(spark, path)
    parts = sorted((s.getPath().toString(), s.getLen()) for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    if len(parts) > 1:
        join_files(spark, parts, f"{path}/_joined")
        for part, _ in parts:
            fs.delete(S.hadoop_fs(spark, part)[1], False)
        fs.rename(S.hadoop_fs(spark, f"{path}/_joined")[1], S.hadoop_fs(spark, f"{path}/part-00000.txt")[1])
    S.touch(spark, f"{path}/_SUCCESS")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written text output (LF-terminated, CR kept in the value)."""
    return spark.read.option("lineSep", "\n").text(path)


def read_key_values(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read ``key<TAB>value`` output back; the value is after the *last* TAB,
    so keys that themselves contain TABs survive the round trip."""
    lines = read_text_lines(spark, path)
    return lines.select(
        F.regexp_extract("value", "(?s)\\A(.*)\\t", 1).alias(key),
        F.substring_index("value", "\t", -1).alias(value),
    )


def write_routed(
    df: DataFrame, path: str, route: str = "route", key: str = "key", value: str = "value", mode: str = "errorifexists"
) -> None:
    """Write each line once, unchanged, into ``route=<route>/`` folders.

    Rows are clustered by route and sorted by key inside every file.  Rows
    are range-partitioned on ``(route, key, line)``: the few distinct routes
    are cut into many ranges, and the line itself is a deterministic
    tiebreak, so even one key holding a third of all rows is written by many
    tasks, each producing its own file sorted by key.
    """
    out = df.select(
        _not_null(F.col(route), "route").alias(route),
        F.col(key).alias("_key"),
        _not_null(F.col(value), "value").alias("value"),
    )
    out = out.repartitionByRange(route, "_key", "value").sortWithinPartitions(route, "_key", "value")
    out.select(route, "value").write.mode(mode).partitionBy(route).option("lineSep", "\n").text(path)


def read_routed(spark: SparkSession, path: str, route: str = "route") -> DataFrame:
    """Read routed output back as ``(route, value)``; the empty route returns as ''."""
    df = spark.read.schema(f"value string, {route} string").option("lineSep", "\n").text(path)
    return df.select(F.coalesce(F.col(route), F.lit("")).alias(route), "value")


def compress_text(
    lines: DataFrame, path: str, codec: str | None = None, value: str = "value", mode: str = "overwrite"
) -> str:
    """Rewrite text lines with a codec chosen by alias or class name.

    The name is resolved before anything is written, so an unknown codec
    leaves no output.  Returns the canonical codec.
    """
    resolved = resolve_codec(codec)
    lines.select(_not_null(F.col(value), "value").alias("value")).write.mode(mode).option(
        "compression", resolved
    ).option("lineSep", "\n").text(path)
    return resolved


def check_output_outside_inputs(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Refuse an output folder that equals, contains or lies inside an input folder.

    Overwriting it would delete the input before it is read.
    """
    out = S.qualified(spark, output) + "/"
    for inp in inputs:
        src = S.qualified(spark, inp) + "/"
        if out.startswith(src) or src.startswith(out):
            raise ValueError(f"output {output!r} and input {inp!r} overlap")
