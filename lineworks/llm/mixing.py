"""Mixing sources to target weights.

Each source's share of all words is raised to an exponent between 0 (all
sources alike) and 1 (as they come), and the results are normalised to
weights.  The exponent is bisected until the mix meets a target entropy or a
limit on repetition.

The weights are realised as passes.  A pass goes through a source's documents
in a new random order, and the last pass stops where the source's budget is
used up.  The mix is cut into blocks, and each source spreads evenly over
them, so every block has the target weights to within a document a source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.session import materialize

MAX_REPEATS = 2.0
BLOCK_WORDS = 1 << 22
#: Exponents that one pass over the sources tests at once, and how often the span between two of them is cut again.
FAN, ROUNDS = 16, 5
#: Parts of a pass whose sums are added up first, so that no task orders a whole source.
SLOT_BITS = 12


def _words_of(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def _sized(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), _words_of("text").alias("n_words"))


def _place(of_pass: Column) -> Column:
    """A document's place in the random order of a pass."""
    return F.xxhash64(F.lit("mix"), F.coalesce("doc_id", F.lit(-1)), "n_words", of_pass.cast("long"))


def _bisected(shares: DataFrame, measure: Callable[[float], Column], limit: float) -> float:
    """The least exponent whose measure, which falls as the exponent grows, is within the limit."""
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        steps = [low + (high - low) * k / FAN for k in range(FAN + 1)]
        found = shares.agg(*(measure(t).alias(f"t{k}") for k, t in enumerate(steps))).first()
        first = next((k for k, x in enumerate(found) if x is None or x <= limit), FAN)
        low, high = steps[max(0, first - 1)], steps[first]
    return high


def _repeats(t: float) -> Column:
    """How often the most repeated source is seen for each time that the least repeated one is."""
    return F.max(F.pow("share", F.lit(t - 1))) / F.min(F.pow("share", F.lit(t - 1)))


def _entropy(t: float) -> Column:
    """Entropy of the weights in bits."""
    weight = F.pow("share", F.lit(t))
    return F.log2(F.sum(weight)) - F.lit(t) * F.sum(weight * F.log2("share")) / F.sum(weight)


def source_weights(
    documents: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """A row per source: ``source, n_words, share, weight, quota``.

    The mix is as even as ``max_repeats`` allows, or has ``target_entropy``
    bits if that is given.  ``quota`` is the source's part of the budget in
    words; without a budget it is the smallest that uses every document at
    least once.  A null source is a source of its own; one without words has
    weight 0.
    """
    return _weights(_sized(documents), max_repeats, target_entropy, budget)


def _weights(sized: DataFrame, max_repeats: float, target_entropy: float | None, budget: int | None) -> DataFrame:
    sources = materialize(sized.groupBy("source").agg(F.sum("n_words").alias("n_words")), "sources")
    total = sources.agg(F.sum("n_words")).first()[0] or 1
    shares = sources.where("n_words > 0").select("source", (F.col("n_words") / total).alias("share"))
    t = _bisected(shares, _repeats, max_repeats) if target_entropy is None else _bisected(shares, _entropy, target_entropy)
    raised = F.when(F.col("n_words") > 0, F.pow(F.col("n_words") / total, F.lit(t))).otherwise(0.0)
    norm = sources.agg(F.sum(raised)).first()[0] or 1.0
    weighted = sources.select("source", "n_words", (F.col("n_words") / total).alias("share"), (raised / norm).alias("weight"))
    if budget is None:
        budget = weighted.where("weight > 0").agg(F.ceil(F.max(F.col("n_words") / F.col("weight")))).first()[0] or 0
    quota = F.round(F.col("weight") * budget).cast("long")
    # Rounding must not leave out the last document of the least repeated source.
    return weighted.withColumn("quota", F.when(F.abs(quota - F.col("n_words")) <= 1, F.col("n_words")).otherwise(quota))


def _schedule(sized: DataFrame, weights: DataFrame, block_words: int) -> DataFrame:
    weights = weights.select(F.xxhash64("source").alias("of"), F.col("n_words").alias("in_source"), "weight", "quota")
    blocks = F.lit(max(1, -(-(weights.agg(F.sum("quota")).first()[0] or 0) // block_words)))
    passes = F.when(F.col("in_source") > 0, F.ceil(F.col("quota") / F.col("in_source"))).otherwise(1)
    rows = sized.withColumn("of", F.xxhash64("source")).join(weights, "of").where(passes > 0)
    rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int"))))
    rows = rows.withColumn("place", _place(F.col("pass")))
    rows = rows.withColumn("slot", F.shiftright("place", 64 - SLOT_BITS))
    slots = rows.groupBy("of", "pass", "slot").agg(F.sum("n_words").alias("in_slot"))
    before = F.sum("in_slot").over(Window.partitionBy("of", "pass").orderBy("slot")) - F.col("in_slot")
    rows = rows.join(slots.withColumn("before", before), ["of", "pass", "slot"])
    own = F.sum("n_words").over(Window.partitionBy("of", "pass", "slot").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("at", F.col("pass") * F.col("in_source") + F.col("before") + own - F.col("n_words"))
    rows = rows.where((F.col("at") < F.col("quota")) | (F.col("in_source") == 0) | ((F.col("n_words") == 0) & (F.col("pass") == 0)))
    block = F.least(F.floor(F.col("at") / F.greatest("quota", F.lit(1)) * blocks), blocks - 1).cast("long")
    return rows.select("doc_id", "source", "n_words", "weight", "pass", block.alias("block"), "place")


def mixed_order(
    documents: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None, budget: int | None = None, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mix as a row for each use of a document.

    Returns ``doc_id, source, n_words, weight, pass, block, place``; read in
    the order of ``block, place`` it is the training order.  See
    ``source_weights`` for the parameters.  A document without words (a null
    or empty text) is used at least once and takes no budget.  Repeated rows
    are used one by one.  Other columns are not read.
    """
    sized = materialize(_sized(documents), "sized")
    return _schedule(sized, _weights(sized, max_repeats, target_entropy, budget), block_words)


def mixed_documents(documents: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """The documents with all their columns, each as often as the mix uses it."""
    sized = materialize(_sized(documents), "sized")
    order = _schedule(sized, _weights(sized, max_repeats, target_entropy, budget), BLOCK_WORDS)
    by_pass = order.groupBy("source", "pass").agg(F.max("place").alias("last"))
    uses = by_pass.groupBy(F.xxhash64("source").alias("of")).agg(F.collect_list(F.struct("pass", "last")).alias("passes"))
    uses = materialize(uses, "uses")
    own = documents.select(F.struct(*(F.col(f"`{c}`") for c in dict.fromkeys(documents.columns))).alias("row"))
    key = own.select("row", F.col("row.doc_id").cast("long").alias("doc_id"), _words_of("row.text").alias("n_words"), F.xxhash64(F.col("row.source").cast("string")).alias("of"))
    used = F.filter("passes", lambda x: (_place(x["pass"]) <= x["last"]) | ((F.col("n_words") == 0) & (x["pass"] == 0)))
    return key.join(uses, "of").select("row", F.explode(used)).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table mixed as evenly as two uses of a document allow."""
    return mixed_order(spark.read.parquet(f"{data_dir}/documents.parquet"))
