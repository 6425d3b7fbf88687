"""Benchmark items that leaked into documents.

Texts are lower-cased and cut into words at white space.  An item leaked into
a document if a window of the document with as many words as the item has a
weighted Jaccard similarity of 0.75 or more with it over five-word shingles,
each weighted by how often it occurs.

1. Windows start at shingles that an item of their size has too.  Others aren't
   needed: moving a window on until it starts at such a shingle loses none that
   it shares with the item, so the best window is among these, or is the
   document's last one.  Windows with too few such shingles go at once.
2. Windows and items get 64-bit SimHashes of their words.  Fingerprints that
   differ in at most RADIUS bits are equal in at least one of RADIUS + 1 blocks,
   and are looked up by these.  This finds passages whose parts changed places.
3. A passage with another ending can differ in more bits.  As a similar window
   lacks at most a quarter of the item's shingles, it has one of any larger
   share of them; windows and items are also joined on the rarest such share.
   So no similar pair is missed.
4. All pairs are confirmed on all their shingles.

All of it is DataFrame operations, so it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Bits in which two fingerprints may differ to be looked up as alike.
RADIUS = 11


def _words(text: Column) -> Column:
    return F.split(F.lower(text.cast("string")), r"[ \t\n\x0B\f\r]+")


def _shingles(words: str) -> Column:
    """Hash of the five words from each position on; empty for fewer words."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    ready = f"size({words}) >= {SHINGLE_WORDS}"
    return F.expr(f"if({ready}, transform(sequence(0, greatest(size({words}), {SHINGLE_WORDS}) - {SHINGLE_WORDS}), i -> xxhash64({parts})), array())")


def _simhash(words: str) -> Column:
    """64-bit fingerprint: a bit is set if more than half of the words' hashes set it."""
    hashes = f"transform({words}, x -> xxhash64(x))"
    ones = "aggregate(h, 0, (n, x) -> n + cast(shiftright(x, b) & 1 as int))"
    bits = f"aggregate(sequence(0, 63), 0L, (f, b) -> f | if(2 * {ones} > size(h), shiftleft(1L, b), 0L))"
    return F.expr(f"transform(array({hashes}), h -> {bits})[0]")


def _promising() -> Column:
    """Starts of windows that share enough shingles with items of ``n_words`` at the sorted ``places`` of a text of ``size`` words.

    A similarity of s takes s / (1 + s) of the shingles of window and item together.
    """
    window = f"(least(n_words, size) - {SHINGLE_WORDS - 1})"
    least = f"cast(ceil({SIMILARITY_PERCENT} * ({window} + n_words - {SHINGLE_WORDS - 1}) / {100 + SIMILARITY_PERCENT}) as int)"
    first = "greatest(0, least(x, size - n_words))"
    enough = f"get(places, i + {least} - 1) < {first} + {window}"
    return F.expr(f"array_distinct(transform(filter(places, (x, i) -> {enough}), x -> {first}))")


def _blocks(simhash: str) -> Column:
    """The fingerprint cut into RADIUS + 1 blocks of almost the same size, each with its number."""
    start, end = f"cast(b * 64 div {RADIUS + 1} as int)", f"cast((b + 1) * 64 div {RADIUS + 1} as int)"
    block = f"shiftrightunsigned({simhash}, {start}) & (shiftleft(1L, {end} - {start}) - 1)"
    return F.expr(f"transform(sequence(0, {RADIUS}), b -> struct(b as number, {block} as value))")


def _near_fingerprints(passages: DataFrame, items: DataFrame) -> DataFrame:
    """Windows and items of the same size whose fingerprints differ in at most RADIUS bits."""
    own = passages.select("n_words", "passage", "simhash", F.explode(_blocks("simhash")).alias("block"))
    asked = items.select("n_words", "wanted", F.col("simhash").alias("other"), F.explode(_blocks("simhash")).alias("block")).distinct()
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= RADIUS
    return own.join(asked, ["n_words", "block"]).where(near).select("n_words", "passage", "wanted")


def _rare_shingles(items: DataFrame) -> DataFrame:
    """For each item's ``wanted`` the rarest of its shingles, one more than a similar window can lack."""
    each = items.select("wanted", "n_words", "shingles").distinct().select("wanted", "n_words", F.explode("shingles").alias("shingle"))
    ranked = each.join(each.groupBy("shingle").agg(F.count("*").alias("often")), "shingle").groupBy("wanted", "n_words")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("ranked"))
    lacking = f"size(ranked) * {100 - SIMILARITY_PERCENT} div 100"
    return ranked.select("wanted", "n_words", F.explode(F.expr(f"array_distinct(slice(ranked.shingle, 1, cast({lacking} as int) + 1))")).alias("shingle"))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists of shingles."""
    both = f"aggregate(array_distinct({a}), 0, (n, x) -> n + least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))"
    return F.expr(f"{both} / (size({a}) + size({b}) - {both})")


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items found in each document.

    Returns a row per document and item: ``doc_id, item_id, first_word``
    (where the best window starts), ``n_words`` (of the item), ``distance``
    (bits in which the fingerprints differ) and ``similarity``.

    Texts and items of fewer than five words, empty or null match nothing.
    Repeated rows and rows that share an id give one row an item; null ids
    count as one id.  Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    items = benchmark.select(F.col("item_id"), F.filter(_words(F.col("text")), lambda x: x != "").alias("words"))
    items = items.select("item_id", "words", F.size("words").alias("n_words"), _shingles("words").alias("shingles"), _simhash("words").alias("simhash"))
    items = materialize(items.where(F.size("shingles") > 0).distinct().withColumn("wanted", F.xxhash64("shingles")), "items")
    anchors = items.select(F.explode("shingles").alias("shingle"), "n_words").distinct()
    anchors = materialize(anchors, "anchors")

    words = documents.select(F.col("doc_id"), _words(F.col("text")).alias("words"))
    found = words.select("doc_id", F.size("words").alias("size"), F.posexplode(_shingles("words")).alias("pos", "shingle")).join(anchors, "shingle")
    places = found.groupBy("doc_id", "size", "n_words").agg(F.sort_array(F.collect_list("pos")).alias("places"))
    spots = materialize(places.select("doc_id", F.explode(_promising()).alias("first_word"), "n_words").distinct(), "spots")

    texts = documents.select(F.col("doc_id"), "text").alias("d").join(spots.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")))
    texts = texts.select("d.doc_id", "first_word", "n_words", F.slice(_words(F.col("text")), F.col("first_word") + 1, F.col("n_words")).alias("words"))
    windows = materialize(texts.withColumns({"shingles": _shingles("words"), "simhash": _simhash("words")}).drop("words"), "windows")

    # Equal windows of many documents are compared once.
    passages = windows.select("n_words", "shingles", "simhash").distinct().withColumn("passage", F.xxhash64("shingles"))
    passages = materialize(passages, "passages")
    pairs = passages.select("n_words", "passage", F.explode(F.array_distinct("shingles")).alias("shingle"))
    pairs = pairs.join(_rare_shingles(items), ["n_words", "shingle"]).select("n_words", "passage", "wanted")
    pairs = pairs.union(_near_fingerprints(passages, items)).distinct()
    asked = items.select("item_id", "n_words", "wanted", F.col("shingles").alias("asked"), F.col("simhash").alias("other"))
    near = passages.join(pairs, ["n_words", "passage"]).join(asked, ["n_words", "wanted"]).withColumn("similarity", _similarity("shingles", "asked"))
    near = near.where(F.col("similarity") * 100 >= SIMILARITY_PERCENT)
    near = near.select("item_id", "n_words", "shingles", "similarity", F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))).alias("distance"))
    near = windows.select("doc_id", "first_word", "n_words", "shingles").join(near, ["n_words", "shingles"])
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("first"), "n_words", "distance")).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.first")).alias("first_word"), "best.n_words", "best.distance", "best.similarity"
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that no benchmark item leaked into."""
    leaked = materialize(leaked_items(documents, benchmark).select("doc_id").distinct(), "leaked")
    return documents.join(leaked, documents["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
