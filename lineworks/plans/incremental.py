"""Word totals kept up to date as landing files arrive in batches.

Every batch writes three folders below one root (see ``sinks.batches``):

* ``files``: ``(path, file_id, modified_at)`` of the listing rows it took;
* ``words``: ``(file_id, word, cnt)`` of the versions it counted, so a
  replaced version's counts can be withdrawn without reading its bytes again;
* ``totals``: ``(word, delta)``, what it adds to the totals.

A batch reads only what earlier batches wrote, so running it again after a stop
gives the same folders.  The totals are the sum of all deltas.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import session as S
from lineworks.functions import paths as P
from lineworks.operators import aggregates as A
from lineworks.plans.landing import LANDING, VERSIONS, listing
from lineworks.sinks.batches import read_batches, write_batch
from lineworks.sources import landing as L

WORDS = "file_id long, word string, cnt long"
TOTALS = "word string, delta long"


def changed_versions(files: DataFrame, batch: int) -> DataFrame:
    """``(path, old, new)`` of the paths whose newest version came with ``batch``.

    ``old`` is the newest version of earlier batches, null for a new path.
    """
    version = F.struct("modified_at", "file_id", "batch")
    newest = files.where(F.col("batch") <= batch).groupBy("path").agg(
        F.max(F.when(F.col("batch") < batch, version)).alias("old"), F.max(version).alias("new")
    )
    return newest.where(F.col("new.batch") == batch)


def count_batch(files: DataFrame, root: str, batch: int, folder: str = LANDING) -> None:
    """Add the listing rows that no earlier batch took to the totals below ``root``."""
    spark = files.sparkSession
    taken = read_batches(spark, f"{root}/files", VERSIONS).where(F.col("batch") < batch)
    fresh = files.select("path", "file_id", "modified_at").join(taken.select("file_id"), "file_id", "left_anti")
    write_batch(fresh, f"{root}/files", batch)

    seen = read_batches(spark, f"{root}/files", VERSIONS).where(P.visible_under("path", folder))
    changed = S.materialize(changed_versions(seen, batch), "changed-versions")
    since = changed.agg(F.min(F.unix_seconds("new.modified_at"))).first()[0]
    if since is None:
        S.discard(changed)
        return
    # The time lets the scan skip the bytes of older files.
    content = files.select(*L.LISTING_COLUMNS).where(F.col("modified_at") >= F.timestamp_seconds(F.lit(since)))
    counted = content.join(changed.select("new.file_id"), "file_id", "left_semi")
    lines = L.explode_lines(L.decode_files(counted), keep=["file_id"])
    write_batch(A.count_tokens(lines, "value", "whitespace", by=["file_id"]), f"{root}/words", batch)

    words = read_batches(spark, f"{root}/words", WORDS)
    replaced = changed.where(F.col("old").isNotNull()).select("old.batch", "old.file_id")
    added = words.where(F.col("batch") == batch).select("word", F.col("cnt").alias("delta"))
    withdrawn = words.join(replaced, ["batch", "file_id"], "left_semi").select("word", (-F.col("cnt")).alias("delta"))
    delta = added.unionByName(withdrawn).groupBy("word").agg(F.sum("delta").alias("delta"))
    write_batch(delta.where(F.col("delta") != 0), f"{root}/totals", batch)
    S.discard(changed)


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(word, cnt)`` over the current version of every file counted so far."""
    summed = read_batches(spark, f"{root}/totals", TOTALS).groupBy("word").agg(F.sum("delta").alias("cnt"))
    return summed.where(F.col("cnt") != 0)


def finished_batches(spark: SparkSession, root: str) -> int:
    """How many batches have written their totals, the last step of each."""
    n = 0
    while S.path_exists(spark, f"{root}/totals/batch={n}/_SUCCESS"):
        n += 1
    return n


def count_up_to(files: DataFrame, cuts: list[datetime], root: str, folder: str = LANDING) -> DataFrame:
    """Count the listing in batches, each of the rows modified up to its cut.

    Rows that an earlier batch took are left out, so a rerun goes on where the
    last one stopped, and a file listed late is counted with the next batch.
    """
    spark = files.sparkSession
    for cut in sorted(cuts):
        count_batch(files.where(F.col("modified_at") <= F.lit(cut)), root, finished_batches(spark, root), folder)
    return word_totals(spark, root)


def monthly_cuts(files: DataFrame) -> list[datetime]:
    """Month starts spanned by the listing, plus one cut after its last row."""
    bounds = files.agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    cuts = []
    y, m = bounds["lo"].year, bounds["lo"].month
    while datetime(y, m, 1) <= bounds["hi"]:
        m += 1
        if m == 13:
            y, m = y + 1, 1
        cuts.append(datetime(y, m, 1))
    return cuts


def incremental_word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing word totals built up month by month, re-uploads replacing old counts."""
    files = listing(spark, data_dir)
    return count_up_to(files, monthly_cuts(files), S.scratch_path(spark, "word-totals"))
