"""Batch jobs that read a landing folder and write text output.

Every job takes a listing (see :mod:`lineworks.sources.landing`), the folder
to read and an output folder, writes its files and returns what it wrote,
read back from the output, so a caller sees exactly the stored result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import session as S
from lineworks.functions import codecs as K
from lineworks.functions import content as C
from lineworks.functions import paths as P
from lineworks.functions.text import split_lines
from lineworks.operators import aggregates as A
from lineworks.operators import layout as O
from lineworks.plans.landing import LANDING, listing
from lineworks.plans.tables import table
from lineworks.sinks import text as T
from lineworks.sources import landing as L


def _counts_back(spark: SparkSession, output: str) -> DataFrame:
    back = T.read_key_values(spark, output, "word", "cnt")
    return back.withColumn("cnt", F.col("cnt").cast("long"))


def write_token_counts(lines: DataFrame, output: str, how: str, n: int = 1) -> DataFrame:
    """Count tokens of lines (``value``); write ``word<TAB>cnt`` in ``n`` sorted parts and read them back.

    Equal words land in one part and every part is sorted by word bytes.
    Output is replaced on every run, so a rerun after a stop writes the same
    files.
    """
    counts = A.count_tokens(lines, "value", how)
    if n == 1:
        T.write_sorted_file(counts, output, "word", "cnt")
    else:
        T.write_key_values(O.cluster_by_key(counts, "word", n), output, "word", "cnt", mode="overwrite")
    return _counts_back(lines.sparkSession, output)


def token_count_job(files: DataFrame, output: str, how: str, folder: str = LANDING, n: int = 1) -> DataFrame:
    """Count the tokens of a landing folder and write them as :func:`write_token_counts` does."""
    return write_token_counts(L.landing_lines(files, folder), output, how, n)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace token counts of the landing tree, written and read back."""
    out = S.scratch_path(spark, "word-count")
    return token_count_job(listing(spark, data_dir), out, "whitespace")


def comma_token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma token counts of the landing tree, written and read back."""
    out = S.scratch_path(spark, "comma-token-count")
    return token_count_job(listing(spark, data_dir), out, "comma")


def sorted_token_count_job(
    files: DataFrame, splits: DataFrame, output: str, folder: str = LANDING, split_set: str = "words_50"
) -> DataFrame:
    """Whitespace counts written as one part per stored range, globally sorted."""
    spark = files.sparkSession
    bounds = O.bounds_of(splits, split_set)
    counts = O.range_bucket(A.word_count(L.landing_lines(files, folder)), "word", bounds)
    laid = O.total_order(counts, "word", "range_id", len(bounds) + 1)
    T.write_key_values(laid, output, "word", "cnt", mode="overwrite")
    return O.range_bucket(_counts_back(spark, output), "word", bounds)


def sorted_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing word counts written into the ``words_50`` ranges and read back."""
    out = S.scratch_path(spark, "sorted-word-count")
    return sorted_token_count_job(listing(spark, data_dir), table(spark, data_dir, "split_points"), out)


def sampled_sorted_token_count_job(
    files: DataFrame, output: str, n: int = 10, folder: str = LANDING, fraction: float = 0.1, max_samples: int = 1000
) -> DataFrame:
    """Whitespace counts written globally sorted into ranges sampled from the words.

    The split points come from a repeatable hash sample of the distinct words
    (at most ``max_samples``, the only rows collected), so no stored boundary
    list is needed; part ``r`` holds range ``r``.  The counts are computed
    once and stored, then laid out.
    """
    spark = files.sparkSession
    counts = A.word_count(L.landing_lines(files, folder))
    counts.write.mode("overwrite").parquet(f"{output}/_counts")
    stored = spark.read.parquet(f"{output}/_counts")
    sample = O.sampled_boundaries(stored, "word", n, fraction, max_samples).orderBy("range_id")
    bounds = [r["lower_bound"] for r in sample.collect()]
    laid = O.total_order(O.range_bucket(stored, "word", bounds), "word", "range_id", len(bounds) + 1)
    T.write_key_values(laid, f"{output}/text", "word", "cnt", mode="overwrite")
    return O.range_bucket(_counts_back(spark, f"{output}/text"), "word", bounds)


def sampled_sorted_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing word counts written into 10 ranges sampled from the words themselves."""
    out = S.scratch_path(spark, "sampled-sorted-word-count")
    return sampled_sorted_token_count_job(listing(spark, data_dir), out)


def line_batches(files: DataFrame, folder: str = LANDING, n: int = 1) -> DataFrame:
    """``(path, line_no, batch, offset, value)`` for every line of the folder.

    ``offset`` is the byte position of the line in the decompressed file (a
    dropped byte-order mark and every terminator count); ``batch`` groups
    ``n`` consecutive lines of one file.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    current = L.landing_files(files, folder).select(*L.LISTING_COLUMNS)
    decoded = L.decode_files(current).withColumn("starts", C.line_offsets("raw"))
    lines = decoded.select("path", "starts", F.posexplode(split_lines("text")).alias("line_no", "value"))
    return lines.select(
        "path",
        F.col("line_no").cast("long").alias("line_no"),
        F.floor(F.col("line_no") / F.lit(n)).cast("long").alias("batch"),
        F.get("starts", F.col("line_no")).alias("offset"),
        "value",
    )


def write_line_batches(lines: DataFrame, output: str) -> DataFrame:
    """Write numbered lines as ``offset<TAB>line`` text; keep the table too.

    The numbered lines are stored once as Parquet (``table/``) and the text
    output (``text/``) is written from that table, so the returned rows and
    the text agree and the decoding runs once.
    """
    lines.write.mode("overwrite").parquet(f"{output}/table")
    stored = lines.sparkSession.read.parquet(f"{output}/table")
    T.write_key_values(stored, f"{output}/text", "offset", "value", mode="overwrite")
    return stored


def line_batch_export(files: DataFrame, output: str, folder: str = LANDING, n: int = 1) -> DataFrame:
    """Number the lines of a landing folder and write them as :func:`write_line_batches` does."""
    return write_line_batches(line_batches(files, folder, n), output)


def line_batch_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, offset-tagged lines of the landing tree in batches of one line."""
    out = S.scratch_path(spark, "line-batches")
    return line_batch_export(listing(spark, data_dir), out)


# ---------------------------------------------------------------- compression

def compress_folder(files: DataFrame, output: str, folder: str = LANDING, codec: str | None = None) -> DataFrame:
    """Rewrite the lines of a landing folder as compressed text.

    The codec name is resolved first (unknown names raise before any write),
    and an output inside the input folder is refused.  Returns the lines read
    back from the output, where the codec is detected from the extension.
    """
    spark = files.sparkSession
    resolved = K.resolve_codec(codec)
    if (output.rstrip("/") + "/").startswith(P.as_folder(folder)):
        raise ValueError(f"output {output!r} lies inside input folder {folder!r}")
    T.compress_text(L.landing_lines(files, folder), output, resolved)
    return T.read_text_lines(spark, output)


def compress_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines rewritten with the default codec and read back."""
    out = S.scratch_path(spark, "compress-folder")
    return compress_folder(listing(spark, data_dir), out)


def codec_requests_of(requests: DataFrame) -> DataFrame:
    """``(request_id, codec, extension, valid)`` for each compression request."""
    codec = K.codec_of("codec")
    return requests.select(
        "request_id",
        codec.alias("codec"),
        K.extension_of(codec).alias("extension"),
        codec.isNotNull().alias("valid"),
    )


def codec_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's codec resolved to a canonical name and extension."""
    return codec_requests_of(table(spark, data_dir, "codec_requests"))


def _ancestors(path: str) -> F.Column:
    """Every proper ancestor folder of a path, without a trailing '/'."""
    parts = F.split(F.col(path), "/")
    return F.transform(
        F.sequence(F.lit(2), F.size(parts) - 1),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )


def compress_requests(files: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Carry out every valid request: its folder's lines rewritten with its codec.

    Requests are matched to paths first, by an equi-join on the few ancestor
    folders of each path, and only matched files are decoded, once each.  All
    requests that share a codec are
    written by one job into ``codec=<c>/request_id=<id>/`` folders.  Returns
    ``(request_id, extension, n_files, n_lines)``.
    """
    spark = files.sparkSession
    valid = codec_requests_of(requests).where("valid").join(
        requests.select("request_id", "input_dir"), "request_id"
    )
    wanted = valid.select(
        "request_id", "codec", "extension", F.regexp_replace("input_dir", "/+\\z", "").alias("folder")
    )
    current = L.landing_files(files, "/")
    folders = current.select("path", F.explode(_ancestors("path")).alias("folder"))
    asked = S.materialize(folders.join(wanted, "folder").select("request_id", "codec", "path"), "asked-paths")
    chosen = current.select(*L.LISTING_COLUMNS).join(asked.select("path").distinct(), "path", "left_semi")
    matched = L.explode_lines(L.decode_files(chosen)).join(asked, "path").select("request_id", "codec", "path", "value")
    codecs = [r["codec"] for r in wanted.select("codec").distinct().collect()]
    if len(codecs) > 1:
        # Several writes read the matched lines: decode once, spill to disk if large.
        matched = matched.persist(StorageLevel.MEMORY_AND_DISK)
    def write(codec: str) -> None:
        part = matched.where(F.col("codec") == codec).select("request_id", "value")
        part.write.mode("overwrite").partitionBy("request_id").option("compression", codec).option(
            "lineSep", "\n"
        ).text(f"{output}/codec={codec}")

    # One independent write per codec; submitted together they share the cores
    # while the slower codecs finish.
    with ThreadPoolExecutor(max_workers=max(1, len(codecs))) as pool:
        list(pool.map(write, codecs))
    n_files = matched.groupBy("request_id").agg(F.count_distinct("path").alias("n_files"))
    if codecs:
        back = spark.read.schema("value string, codec string, request_id long").option("lineSep", "\n").text(output)
        n_lines = back.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_lines"))
    else:
        n_lines = spark.createDataFrame([], "request_id long, n_lines long")
    out = wanted.select("request_id", "extension").join(n_files, "request_id", "left").join(n_lines, "request_id", "left")
    result = out.select(
        "request_id",
        "extension",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
    )
    # Store the per-request summary (one row per request) so the cached lines
    # can be released before returning.
    result.write.mode("overwrite").parquet(f"{output}/_summary")
    matched.unpersist()
    return spark.read.parquet(f"{output}/_summary")


def compress_requested_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid compression requests carried out into scratch space."""
    out = S.scratch_path(spark, "compress-requests")
    return compress_requests(listing(spark, data_dir), table(spark, data_dir, "codec_requests"), out)


# DuckDB statement of the same result, used to test the query above.
CODEC_REQUEST_VALIDATION_SQL = """
WITH s AS (
  SELECT request_id, codec, lower(regexp_extract(codec, '[^.]*$', 0)) AS short FROM codec_requests
),
c AS (
  SELECT request_id,
         CASE WHEN codec IS NULL THEN 'deflate'
              WHEN short IN ('default', 'defaultcodec', 'deflate', 'deflatecodec') THEN 'deflate'
              WHEN short IN ('gzip', 'gzipcodec') THEN 'gzip'
              WHEN short IN ('bzip', 'bzip2', 'bzip2codec') THEN 'bzip2'
              WHEN short IN ('lz4', 'lz4codec') THEN 'lz4'
              WHEN short IN ('snappy', 'snappycodec') THEN 'snappy' END AS codec
  FROM s
)
SELECT request_id, codec,
       CASE codec WHEN 'deflate' THEN '.deflate' WHEN 'gzip' THEN '.gz' WHEN 'bzip2' THEN '.bz2'
                  WHEN 'lz4' THEN '.lz4' WHEN 'snappy' THEN '.snappy' END AS extension,
       codec IS NOT NULL AS valid
FROM c
"""
