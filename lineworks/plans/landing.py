"""Queries over the landing tree: lines, manifests, counts and audits.

Each public function of the form ``name(spark, data_dir)`` runs one query on
the ``text_files`` listing of a data folder with its default parameters; the
``*_of`` functions take DataFrames and parameters and hold the logic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions import content as C
from lineworks.functions import paths as P
from lineworks.operators import aggregates as A
from lineworks.plans.tables import table
from lineworks.session import scratch_path
from lineworks.sinks.batches import read_batches, write_batch
from lineworks.sources import landing as L

LANDING = "/landing/"
VERSIONS = "path string, file_id long, modified_at timestamp"


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing of the landing tree (one row per file version)."""
    return table(spark, data_dir, "text_files").select(*L.LISTING_COLUMNS)


# ---------------------------------------------------------------- lines

def read_lines_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """``(path, line_no, value)`` of the current visible files below ``folder``."""
    return L.landing_lines(files, folder)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the current landing files, with its path and number."""
    return read_lines_of(listing(spark, data_dir))


def file_manifest_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """``(path, file_id, n_lines, n_bytes)`` for files with at least one line.

    ``n_bytes`` counts UTF-8 bytes of the decoded lines, terminators excluded.
    The aggregation is per file, and a file's lines never leave their task
    before the partial aggregate.
    """
    lines = L.landing_lines(files, folder, keep=["path", "file_id"])
    return lines.groupBy("path", "file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("value")).cast("long").alias("n_bytes"),
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and byte counts of every current landing file that has lines."""
    return file_manifest_of(listing(spark, data_dir))


def word_count_by_file_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """``(path, word, cnt)`` for the current files below ``folder``."""
    lines = L.landing_lines(files, folder)
    return A.count_tokens(lines, "value", "whitespace", by=["path"])


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, word, cnt)``: whitespace tokens counted per landing file."""
    return word_count_by_file_of(listing(spark, data_dir))


def word_count_by_region_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """``(region, word, cnt)``; the region is the path segment after ``/landing/``."""
    lines = L.landing_lines(files, folder).withColumn("region", P.segment_after("path", LANDING))
    return A.count_tokens(lines, "value", "whitespace", by=["region"])


def word_count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(region, word, cnt)``: whitespace tokens counted per region folder."""
    return word_count_by_region_of(listing(spark, data_dir))


def landing_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)`` over the whole landing tree."""
    return A.word_count(read_lines(spark, data_dir))


# ---------------------------------------------------------------- versions and audits

def latest_versions_of(files: DataFrame) -> DataFrame:
    """``(path, file_id, modified_at, n_versions, previous_file_id)`` per path.

    The current version is the newest of a path, the previous one the newest
    of the rest; both come from :func:`lineworks.sources.landing.newest_ids`,
    so no window has to hold all versions of a path in one task.
    """
    versions = files.select("path", "file_id", "modified_at")
    current = L.newest_ids(versions)
    rest = versions.join(current.select("file_id"), "file_id", "left_anti")
    previous = L.newest_ids(rest).select("path", F.col("file_id").alias("previous_file_id"))
    counts = versions.groupBy("path").agg(F.count(F.lit(1)).alias("n_versions"))
    return current.join(counts, "path").join(previous, "path", "left").select(
        "path", "file_id", "modified_at", "n_versions", "previous_file_id"
    )


def skipped_files_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """``(file_id, path, reason)`` for every listing row a folder read leaves out.

    Reasons in order: ``hidden`` (a segment below the folder starts with
    '_' or '.'), ``superseded`` (a newer version of the path exists) and
    ``empty`` (no bytes).
    """
    below = files.where(P.under_folder("path", folder)).select(
        "file_id", "path", "modified_at", F.octet_length("content").alias("size")
    )
    current = L.newest_ids(below).select("file_id", F.lit(True).alias("_current"))
    marked = below.join(current, "file_id", "left")
    reason = (
        F.when(P.hidden_below("path", folder), F.lit("hidden"))
        .when(F.col("_current").isNull(), F.lit("superseded"))
        .when(F.col("size") == 0, F.lit("empty"))
    )
    return marked.select("file_id", "path", reason.alias("reason")).where(F.col("reason").isNotNull())


def skipped_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows below the landing folder that a folder read ignores, with why."""
    return skipped_files_of(table(spark, data_dir, "text_files"))


def late_files_of(files: DataFrame) -> DataFrame:
    """Files written one or more whole days after their date folder.

    ``days_late`` counts calendar days between the folder date and the UTC
    date of ``modified_at``; the UTC date is taken from the epoch value, so
    it does not depend on the session time zone.
    """
    utc_date = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / F.lit(86_400_000_000)).cast("int"))
    dated = files.select(
        "file_id", "path", "modified_at", P.folder_date("path").alias("folder_date")
    ).where(F.col("folder_date").isNotNull())
    late = dated.withColumn("days_late", F.datediff(utc_date, F.col("folder_date")).cast("int"))
    return late.where(F.col("days_late") >= 1).select(
        "file_id", "path", "folder_date", "modified_at", "days_late"
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that arrived at least a day after their date folder."""
    return late_files_of(table(spark, data_dir, "text_files"))


def upsert_versions(files: DataFrame, root: str, batch: int) -> DataFrame:
    """Add a batch of listing rows to the versions stored below ``root``; returns the current ones.

    A version that comes with several batches counts once.
    """
    write_batch(files.select("path", "file_id", "modified_at"), root, batch)
    return latest_versions_of(read_batches(files.sparkSession, root, VERSIONS).drop("batch").distinct())


def latest_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every path, from stored versions that batches add to."""
    return upsert_versions(listing(spark, data_dir), scratch_path(spark, "file-versions"), 0)


def line_ending_profile_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """Per file: LF, CRLF and lone-CR counts, final break and byte-order mark.

    Counting uses byte-level string replacement on the raw bytes, so invalid
    UTF-8 cannot shift the counts.
    """
    current = L.landing_files(files, folder).select("path", "content")
    raw = current.select("path", C.decompressed("path", "content").alias("raw"))
    s = F.col("raw").cast("string")
    size = F.octet_length(s)

    def removed(sub: str) -> F.Column:
        return (size - F.octet_length(F.replace(s, F.lit(sub), F.lit("")))) / F.lit(len(sub))

    crlf = removed("\r\n").cast("long")
    return raw.select(
        "path",
        (removed("\n").cast("long") - crlf).alias("n_lf"),
        crlf.alias("n_crlf"),
        (removed("\r").cast("long") - crlf).alias("n_cr"),
        (F.coalesce(F.substring("raw", -1, 1).isin(b"\n", b"\r"), F.lit(False))).alias("final_break"),
        C.has_bom("raw").alias("has_bom"),
    )


def line_ending_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line terminator counts per current landing file."""
    return line_ending_profile_of(listing(spark, data_dir))


def invalid_utf8_files_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """Files whose decompressed bytes are not valid UTF-8.

    Validity is checked on the JVM; only failing files are sent to the
    helper that finds the first bad byte and counts the bad lines.
    """
    current = L.landing_files(files, folder).select("path", "file_id", "content")
    raw = current.select("path", "file_id", C.decompressed("path", "content").alias("raw"))
    bad = raw.where(~F.is_valid_utf8(F.col("raw").cast("string")))
    found = bad.select("path", "file_id", C.utf8_problems("raw").alias("p"))
    return found.select(
        "path",
        "file_id",
        F.col("p.first_bad_offset").alias("first_bad_offset"),
        F.col("p.n_bad_lines").alias("n_bad_lines"),
    )


def invalid_utf8_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current landing files holding invalid UTF-8, with the first bad offset."""
    return invalid_utf8_files_of(listing(spark, data_dir))


# ---------------------------------------------------------------- selection

def select_files(
    files: DataFrame,
    folders: Sequence[str] | DataFrame | None = None,
    glob: str | None = None,
    regex: str | None = None,
    include: bool = True,
) -> DataFrame:
    """Current files chosen by a folder list or a glob, then a path regex.

    ``folders`` selects files directly inside the folders (not in
    sub-folders); it may be a list or a one-column DataFrame of folder paths,
    which is joined on the file's parent folder so the list can be large.
    Names starting with '_' or '.' are never selected.
    """
    if (folders is None) == (glob is None):
        raise ValueError("give exactly one of folders or glob")
    chosen = files.where(P.visible_name("path"))
    if glob is not None:
        chosen = chosen.where(P.matches_glob("path", glob))
    elif isinstance(folders, DataFrame):
        parents = folders.select(F.regexp_replace(F.col(folders.columns[0]), "/+\\z", "").alias("_parent"))
        chosen = chosen.withColumn("_parent", F.regexp_extract("path", "\\A(.*)/[^/]*\\z", 1)).join(
            parents.distinct(), "_parent", "left_semi"
        ).drop("_parent")
    else:
        chosen = chosen.where(P.directly_in("path", list(folders)))
    chosen = chosen.where(P.regex_filter("path", regex, include))
    return L.current_files(chosen)


def scan_selection(
    files: DataFrame,
    folders: Sequence[str] | DataFrame | None = None,
    glob: str | None = None,
    regex: str | None = None,
    include: bool = True,
) -> DataFrame:
    """``(path, line_no, value)`` of the selected files."""
    chosen = select_files(files, folders, glob, regex, include).select(*L.LISTING_COLUMNS)
    return L.explode_lines(L.decode_files(chosen))


def path_listing_of(
    files: DataFrame,
    folders: Sequence[str] | DataFrame | None = None,
    glob: str | None = None,
    regex: str | None = None,
    include: bool = True,
) -> DataFrame:
    """``(path, file_id, modified_at, empty)`` of the selected files, unread."""
    chosen = select_files(files, folders, glob, regex, include)
    return chosen.select(
        "path", "file_id", "modified_at", (F.octet_length("content") == 0).alias("empty")
    )


def date_folders(files: DataFrame) -> DataFrame:
    """The ``/landing/<region>/<date>`` folders present in a listing."""
    parent = F.regexp_extract("path", "\\A(/landing/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\\z", 1)
    return files.select(parent.alias("folder")).where(F.col("folder") != "").distinct()


# Default selection of the registered scans: every file directly inside a
# date folder (sub-folders such as ``old/`` and ``_tmp_*`` are not read).
DEFAULT_GLOB = "/landing/*/*/*"


def dir_listing_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all files directly inside the date folders of the landing tree."""
    files = listing(spark, data_dir)
    return scan_selection(files, folders=date_folders(files))


def glob_selection_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landing files matched by ``/landing/*/*/*``."""
    return scan_selection(listing(spark, data_dir), glob=DEFAULT_GLOB)


def path_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files matched by ``/landing/*/*/*``, listed without being read."""
    return path_listing_of(listing(spark, data_dir), glob=DEFAULT_GLOB)


# DuckDB statements of the same results, used to test the queries above.
LATE_FILES_SQL = r"""
WITH t AS (
  SELECT file_id, path, modified_at,
         regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS ds
  FROM text_files
),
d AS (
  SELECT file_id, path, CAST(ds AS DATE) AS folder_date, modified_at,
         CAST(date_diff('day', CAST(ds AS DATE), CAST(timezone('UTC', modified_at) AS DATE)) AS INTEGER) AS days_late
  FROM t WHERE ds <> ''
)
SELECT * FROM d WHERE days_late >= 1
"""

SKIPPED_INPUT_FILES_SQL = r"""
WITH b AS (
  SELECT file_id, path, modified_at, octet_length(content) AS size,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS v
  FROM text_files WHERE starts_with(path, '/landing/')
),
r AS (
  SELECT file_id, path,
         CASE WHEN regexp_matches(substr(path, 10), '(^|/)[_.]') THEN 'hidden'
              WHEN v > 1 THEN 'superseded'
              WHEN size = 0 THEN 'empty' END AS reason
  FROM b
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LATEST_FILE_VERSIONS_SQL = """
WITH r AS (
  SELECT path, file_id, modified_at,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS v,
         count(*) OVER (PARTITION BY path) AS n
  FROM text_files
)
SELECT path, max(CASE WHEN v = 1 THEN file_id END) AS file_id,
       max(CASE WHEN v = 1 THEN modified_at END) AS modified_at,
       max(n)::BIGINT AS n_versions,
       max(CASE WHEN v = 2 THEN file_id END) AS previous_file_id
FROM r GROUP BY path
"""

PATH_LISTING_SQL = """
WITH r AS (
  SELECT path, file_id, modified_at, octet_length(content) = 0 AS empty,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS v
  FROM text_files
)
SELECT path, file_id, modified_at, empty FROM r
WHERE v = 1 AND regexp_matches(path, '^/landing/[^/]*/[^/]*/[^/_.][^/]*$')
"""


# ---------------------------------------------------------------- estimates

def approx_distinct_words_of(files: DataFrame, folder: str = LANDING, rsd: float = 0.01) -> DataFrame:
    """``(region, est_distinct)``: HyperLogLog++ estimate of distinct tokens per region.

    With a relative standard deviation of 1% the 5% bound is five standard
    errors; each task keeps one small sketch per region.
    """
    lines = L.landing_lines(files, folder).withColumn("region", P.segment_after("path", LANDING))
    toks = A.tokenize(lines, "value", "whitespace", keep=["region"])
    return toks.groupBy("region").agg(F.approx_count_distinct("word", rsd).cast("double").alias("est_distinct"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct whitespace tokens per region folder."""
    return approx_distinct_words_of(listing(spark, data_dir))


def approx_top_words_of(files: DataFrame, folder: str = LANDING, k: int = 100) -> DataFrame:
    """``(word, est_cnt)`` for the ``k`` most frequent tokens, counts within 0.1% of all tokens."""
    from lineworks.operators.sketches import approx_top

    toks = A.tokenize(L.landing_lines(files, folder), "value", "whitespace")
    return approx_top(toks, "word", k).select(F.col("value").alias("word"), "est_cnt")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent landing tokens with counts within 0.1% of all tokens."""
    return approx_top_words_of(listing(spark, data_dir))
