"""The landing tree: a listing of files with their bytes.

A *listing* is a DataFrame with one row per stored file version::

    file_id long, path string, modified_at timestamp, content binary

It is what a landing zone looks like when the file bytes are kept in a table
(a ``text_files`` table), and :func:`listing_from_folder` builds the same
shape from a real folder with Spark's ``binaryFile`` source.  Every job that
reads the landing tree starts from a listing, so the two kinds of input are
interchangeable.

Re-uploads put several versions of one path in the listing; the *current*
version of a path is the one with the greatest ``modified_at``, ties broken by
the greatest ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions import content as C
from lineworks.functions import paths as P
from lineworks.functions.text import split_lines
from lineworks.session import materialize
from lineworks.sources.spread import spread

DEFAULT_FOLDER = "/landing/"

LISTING_COLUMNS = ["file_id", "path", "modified_at", "content"]


def listing_from_folder(spark: SparkSession, folder: str, recursive: bool = True, compressed_only: bool = False) -> DataFrame:
    """A listing of the files below a real folder (any Hadoop file system).

    Paths start with ``folder`` exactly as given (the file system's qualified
    prefix is replaced by it), so the folder predicates of the jobs apply
    unchanged.  ``file_id`` is a stable hash of the path and modification
    time, so one version of a file always gets one id.
    """
    from lineworks.session import qualified

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if compressed_only:
        reader = reader.option("pathGlobFilter", "*{" + ",".join(C.COMPRESSED_EXTENSIONS) + "}")
    files = reader.load(folder)
    prefix = qualified(spark, folder)
    # binaryFile paths are plain (not URI-encoded) qualified paths.
    rest = F.col("path").substr(len(prefix) + 1, 2147483647)
    path = F.concat(F.lit(folder.rstrip("/")), rest)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        path.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )


def newest_ids(rows: DataFrame, by: str = "path") -> DataFrame:
    """``(path, file_id, modified_at)`` of the newest row per path.

    Newest means the greatest ``modified_at``, ties broken by the greatest
    ``file_id``.  It is computed with two hash aggregations and an equi-join
    on ``(path, modified_at)`` instead of a window partitioned by path: the
    aggregations combine before their shuffle and the join spreads a path's
    versions by their times, so a path with a great many versions is still
    split over many tasks.  Only the three small version columns move.
    """
    versions = rows.select(by, "modified_at", "file_id")
    latest = versions.groupBy(by).agg(F.max("modified_at").alias("modified_at"))
    tied = versions.join(latest, [by, "modified_at"])
    return tied.groupBy(by, "modified_at").agg(F.max("file_id").alias("file_id")).select(by, "file_id", "modified_at")


def superseded_ids(listing: DataFrame) -> DataFrame:
    """``(file_id)`` of every version that is not the newest of its path."""
    current = newest_ids(listing).select("file_id")
    return listing.select("file_id").join(current, "file_id", "left_anti")


def current_files(listing: DataFrame) -> DataFrame:
    """Only the current version of every path.

    The ids of superseded versions are stored first, so that their size is
    known when the anti join is planned.  Few ids are broadcast, and the file
    bytes stay where they are; very many make it a shuffle join.
    """
    superseded = materialize(superseded_ids(listing), "superseded")
    return listing.join(superseded, on="file_id", how="left_anti")


def select_folder(files: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Files below ``folder`` that are not housekeeping entries."""
    return files.where(P.visible_under("path", folder))


def decode_files(files: DataFrame) -> DataFrame:
    """Add ``raw`` (decompressed bytes) and ``text`` (repaired UTF-8, no BOM).

    Decoding is CPU-heavy, so the session may have the rows of small tables
    spread first (see ``sources.spread``).
    """
    raw = C.decompressed("path", "content")
    return spread(files).withColumn("raw", raw).withColumn("text", C.decoded_text("raw"))


def explode_lines(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line: ``keep`` columns plus ``line_no`` (zero-based) and ``value``."""
    keep = keep if keep is not None else ["path"]
    return decoded.select(
        *keep, F.posexplode(split_lines("text")).alias("line_no", "value")
    ).withColumn("line_no", F.col("line_no").cast("long"))


def landing_files(listing: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Current, visible files below ``folder`` (still with raw ``content``)."""
    return current_files(select_folder(listing, folder))


def landing_lines(
    listing: DataFrame, folder: str = DEFAULT_FOLDER, keep: list[str] | None = None
) -> DataFrame:
    """``(path, line_no, value)`` for every line of the current files below ``folder``."""
    files = landing_files(listing, folder).select(*LISTING_COLUMNS)
    return explode_lines(decode_files(files), keep)


def read_listing(spark: SparkSession, table_path: str) -> DataFrame:
    """A stored listing table (one row per file version)."""
    return spark.read.parquet(table_path)
