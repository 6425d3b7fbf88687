"""Reports on what the landing tree holds: space by folder, and words that tell files apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions import paths as P
from lineworks.plans.landing import LANDING, listing, word_count_by_file_of
from lineworks.plans.tables import table
from lineworks.session import materialize


def folder_usage_of(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """``(folder, n_files, size_bytes, stored_bytes, n_blocks)`` for every folder level below ``folder``, itself included.

    Only the newest version of a path counts.  A file counts in every folder
    above it; hidden, control and empty files count too.  ``stored_bytes`` is
    the size times the replication.  Only the sizes of files are shuffled, not
    their bytes.
    """
    size = F.octet_length("content").cast("long").alias("size")
    newest = F.max(F.struct("modified_at", "file_id", size, "replication", "block_size")).alias("newest")
    current = files.where(P.under_folder("path", folder)).groupBy("path").agg(newest).select("path", "newest.*")
    depth = len(folder.rstrip("/").split("/"))
    parts = F.split("path", "/", -1)
    above = F.transform(F.sequence(F.lit(depth), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    blocks = F.when((F.col("size") > 0) & (F.col("block_size") >= 1), F.ceil(F.col("size") / F.col("block_size"))).otherwise(0)
    return current.withColumn("n_blocks", blocks.cast("long")).withColumn("folder", F.explode(above)).groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size").alias("size_bytes"),
        F.sum(F.col("size") * F.col("replication")).alias("stored_bytes"),
        F.sum("n_blocks").alias("n_blocks"),
    )


def folder_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and blocks of every landing folder, to find what fills the store."""
    return folder_usage_of(table(spark, data_dir, "text_files"))


def file_keywords_of(files: DataFrame, k: int = 10, folder: str = LANDING) -> DataFrame:
    """``(path, rank, word, cnt, n_files, score)``: the ``k`` words that set each file apart most.

    The score is ``cnt * ln(N / n_files)``, rounded to 6 decimals, with ``N``
    the files that have any token and ``n_files`` those that have the word.
    Ties go by the word's bytes.
    """
    counts = materialize(word_count_by_file_of(files, folder), "file-words")
    total = counts.select("path").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    score = F.round(F.col("cnt") * F.log(F.lit(total) / F.col("n_files")), 6)
    best = F.row_number().over(Window.partitionBy("path").orderBy(F.col("score").desc(), "word"))
    scored = counts.join(spread, "word").withColumn("score", score).withColumn("rank", best)
    return scored.where(F.col("rank") <= k).select("path", "rank", "word", "cnt", "n_files", "score")


def file_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten words for each landing file by which it can be labelled and found."""
    return file_keywords_of(listing(spark, data_dir))


FOLDER_USAGE_SQL = """
WITH current AS (
  SELECT path, octet_length(content) AS size, replication, block_size FROM text_files WHERE starts_with(path, '/landing/')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1
), levels AS (
  SELECT *, string_split(path, '/') AS parts, unnest(range(2, len(string_split(path, '/')))) AS depth FROM current
)
SELECT array_to_string(parts[1:depth], '/') AS folder, count(*) AS n_files, CAST(sum(size) AS BIGINT) AS size_bytes,
  CAST(sum(size * replication) AS BIGINT) AS stored_bytes,
  CAST(sum(CASE WHEN block_size >= 1 THEN (size + block_size - 1) // block_size ELSE 0 END) AS BIGINT) AS n_blocks
FROM levels GROUP BY folder
"""
