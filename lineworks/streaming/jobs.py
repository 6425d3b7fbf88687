"""Structured Streaming versions of the batch jobs.

Every job reads its input table as a file stream.  The checkpoint records which
files are done.  A micro-batch writes the keys it changed to a folder named by
its id, and overwrites that folder if it runs again after a stop, so nothing is
counted twice.  The result is the newest row of each key over all micro-batches.

A micro-batch takes many files, up to a size in bytes, because each one costs a
task per state partition and a few jobs whatever it holds.

The replay filter of ``streaming_sum_by_key`` and the per-pair counts of
``streaming_odd_occurrences`` keep one state entry per key.  Unless the session
names a state store, they use RocksDB, which keeps them on disk and not on the
heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import session as S
from lineworks.functions import numbers as N
from lineworks.functions.text import split_lines
from lineworks.plans.exports import routed
from lineworks.plans.incremental import count_batch, word_totals
from lineworks.plans.landing import LANDING
from lineworks.sinks.batches import read_batches, write_batch
from lineworks.sources import landing as L
from lineworks.sources import records as R


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would read every key before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(spark: SparkSession, path: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A Parquet table (a folder, or a single file) read as a stream of new files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    fs, jpath = S.hadoop_fs(spark, path)
    if fs.isFile(jpath):
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = str(jpath.getParent().toString())
    return reader.parquet(path)


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Take all that has arrived since the checkpoint's last run."""
    own = {} if spark.conf.get(STATE_STORE, None) else {k: spark.conf.get(k, None) for k in ROCKSDB}
    try:
        for key in own:
            spark.conf.set(key, ROCKSDB[key])
        # A query keeps the settings that it started with.
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, before in own.items():
            spark.conf.unset(key) if before is None else spark.conf.set(key, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------- landing files

def streaming_word_count_into(spark: SparkSession, source: str, root: str, folder: str = LANDING) -> DataFrame:
    """Keep word totals of a listing stream in ``root``; returns the totals."""
    stream = stream_table(spark, source).select(*L.LISTING_COLUMNS)
    _run(spark, stream.writeStream.foreachBatch(lambda b, i: count_batch(b, f"{root}/state", i, folder)), f"{root}/checkpoint")
    return word_totals(spark, f"{root}/state")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace token totals maintained while landing files stream in."""
    root = S.scratch_path(spark, "stream-word-count")
    return streaming_word_count_into(spark, f"{data_dir.rstrip('/')}/text_files.parquet", root)


def _manifest(files: DataFrame, folder: str) -> DataFrame:
    """Line and byte counts of a batch's newest files, those without lines included."""
    lines = L.decode_files(L.landing_files(files, folder)).select("path", "file_id", "modified_at", split_lines("text").alias("lines"))
    n_bytes = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + F.octet_length(line))
    return lines.select("path", "file_id", "modified_at", F.size("lines").cast("long").alias("n_lines"), n_bytes.alias("n_bytes"))


def streaming_file_manifest_into(spark: SparkSession, source: str, root: str, folder: str = LANDING) -> DataFrame:
    """Keep the manifest of a listing stream in ``root``; returns files with lines."""
    manifest = f"{root}/manifest"
    stream = stream_table(spark, source).select(*L.LISTING_COLUMNS)
    _run(spark, stream.writeStream.foreachBatch(lambda b, i: write_batch(_manifest(b, folder), manifest, i)), f"{root}/checkpoint")
    rows = read_batches(spark, manifest, "path string, file_id long, modified_at timestamp, n_lines long, n_bytes long")
    newest = rows.groupBy("path").agg(F.max(F.struct("modified_at", "file_id", "n_lines", "n_bytes")).alias("newest"))
    return newest.where(F.col("newest.n_lines") > 0).select("path", "newest.file_id", "newest.n_lines", "newest.n_bytes")


def streaming_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of current landing files, upserted by path as files stream in."""
    root = S.scratch_path(spark, "stream-manifest")
    return streaming_file_manifest_into(spark, f"{data_dir.rstrip('/')}/text_files.parquet", root)


# ---------------------------------------------------------------- key/value lines

def streaming_sum_by_key_into(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Per-key totals of valid values; replays dropped, invalid lines quarantined."""
    lines = stream_table(spark, source).select("path", "line_no", "line")
    parsed = R.split_key_value(lines, "line")
    parsed = parsed.withColumn("n", N.strict_int("value")).withColumn("reason", N.int_reason("line", "value"))
    # Replays are copies, so each output keeps state for its own lines only.
    bad = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason").dropDuplicates(["path", "line_no"])
    _run(spark, bad.writeStream.format("parquet").option("path", f"{root}/quarantine"), f"{root}/checkpoint-quarantine")
    totals = (
        parsed.where(F.col("n").isNotNull())
        .select("path", "line_no", "key", "n")
        .dropDuplicates(["path", "line_no"])
        .groupBy("key")
        .agg(F.sum(F.col("n").cast("long")).alias("total"), F.count(F.lit(1)).alias("n_values"))
    )
    stored = f"{root}/totals"
    _run(spark, totals.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, stored, i)), f"{root}/checkpoint-totals")
    rows = read_batches(spark, stored, "key string, total long, n_values long")
    newest = rows.groupBy("key").agg(F.max_by(F.struct("total", "n_values"), "batch").alias("newest"))
    return newest.select("key", "newest.total", "newest.n_values")


def streaming_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit per-key totals of valid values, maintained as key/value lines arrive."""
    root = S.scratch_path(spark, "stream-sum-by-key")
    return streaming_sum_by_key_into(spark, f"{data_dir.rstrip('/')}/kv_lines.parquet", root)


# ---------------------------------------------------------------- export lines

def streaming_route_records_into(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Append routed lines to ``route=<r>/`` folders and short lines to a quarantine."""
    rows = routed(stream_table(spark, source).select("path", "line_no", "line"))
    good = rows.where(F.col("key").isNotNull())
    bad = rows.where(F.col("key").isNull()).select("path", "line_no", "value")
    _run(spark, bad.writeStream.format("parquet").option("path", f"{root}/quarantine"), f"{root}/checkpoint-quarantine")
    _run(
        spark,
        good.writeStream.format("parquet").partitionBy("route").option("path", f"{root}/routes"),
        f"{root}/checkpoint-routes",
    )
    back = spark.read.schema("path string, line_no long, key string, value string, route string").parquet(
        f"{root}/routes"
    )
    return back.select("path", "line_no", "key", F.coalesce("route", F.lit("")).alias("route"), "value")


def streaming_route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines appended to per-route folders as they arrive, read back."""
    root = S.scratch_path(spark, "stream-routes")
    return streaming_route_records_into(spark, f"{data_dir.rstrip('/')}/csv_lines.parquet", root)


# ---------------------------------------------------------------- integer sets

def streaming_odd_occurrences_into(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Pairs seen an odd number of times so far; a pair turning even is removed."""
    members = stream_table(spark, source).select("set_id", "n").where(F.col("n").isNotNull())
    counts = members.groupBy("set_id", "n").agg(F.count(F.lit(1)).alias("cnt"))
    stored = f"{root}/pairs"
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, stored, i)), f"{root}/checkpoint")
    rows = read_batches(spark, stored, "set_id long, n int, cnt long")
    return rows.groupBy("set_id", "n").agg(F.max_by("cnt", "batch").alias("cnt")).where(F.col("cnt") % 2 == 1)


def streaming_odd_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values seen an odd number of times per set, maintained as members arrive."""
    root = S.scratch_path(spark, "stream-odd")
    return streaming_odd_occurrences_into(spark, f"{data_dir.rstrip('/')}/int_sets.parquet", root)
