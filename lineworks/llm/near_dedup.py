"""Near-duplicate documents by b-bit MinHash.

Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
document stands for the set of its distinct five-word shingles.  Documents
whose sets have a Jaccard similarity of 0.75 or more are linked, and linked
documents form groups.

1. Documents with equal sets collapse to one node, however many there are.
2. Each node gets 512 minima.  Four of the first 128 make a band key, so two
   nodes of similarity 0.75 share at least one of the 32 keys except five times
   in a million.  Only the low two bits of each minimum are kept beside the
   keys; they pack into 16 longs.
3. Every bucket of nodes with the same key draws a leader.  Pairs of a node
   and a leader whose packed bits agree too little for 0.75, after taking off
   the matches that two bits give by chance, go.  The three closest leaders
   of each node are confirmed on the full shingle sets, and a distributed
   union-find joins them.  A large group of copies thus costs three pairs a
   node.
4. Where a bucket still holds several groups, the packed bits tell which of
   them may be linked.  The nodes of such groups are compared on their full
   shingle sets, in blocks, so no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.asked_rows import likely_asked, surely_not_asked
from lineworks.llm.byte_words import mixed, shingle_sets
from lineworks.llm.similar_groups import by_bits, by_sets, similar_groups
from lineworks.session import discard, materialize

SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
MINIMA = 512
BITS = 2
PACKED = MINIMA * BITS // 64
#: Lanes of packed bits that must agree: four standard deviations under what a similarity of 0.75 gives.
LEAST_MATCHES = 380

_RANDOM = np.random.default_rng(75)
_FLIP = _RANDOM.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)
_TIMES = _RANDOM.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_BAND = _RANDOM.integers(0, 2**64, (3, BANDS), dtype=np.uint64) | np.uint64(1)

_SIGNED = "doc_id long, n_shingles long, set_id long, keys array<long>, " + ", ".join(f"bits{i} long" for i in range(PACKED))


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full(MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(out, ((short[at : at + 1024] ^ _FLIP) * _TIMES).min(axis=1), out=out)
    return out


def set_id(found: np.ndarray) -> int:
    """One number for a whole set of shingles."""
    return int(mixed(np.sum(mixed(found), keepdims=True, dtype=np.uint64) + np.uint64(len(found))).view(np.int64)[0])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, least = [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            ids.append(set_id(found) if len(found) else None)
            least.append(minima(found))
        least = np.array(least, np.uint32).reshape(-1, MINIMA)
        pairs = np.ascontiguousarray(least[:, : BANDS * BAND_ROWS]).view(np.uint64).reshape(-1, BANDS, 2)
        keys = mixed(pairs[:, :, 0] * _BAND[0] + pairs[:, :, 1] * _BAND[1] + _BAND[2]).view(np.int64)
        low = np.packbits(np.stack([least & 1, least >> 1 & 1], 2).astype(np.uint8).reshape(len(least), -1), axis=1)
        packed = np.ascontiguousarray(low).view(np.int64).reshape(-1, PACKED)
        keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), keys]
        columns += [pa.array(packed[:, i]) for i in range(PACKED)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "keys", *(f"bits{i}" for i in range(PACKED))])


def _matches(a: str, b: str) -> Column:
    """Lanes of two bits that agree between two packed signatures."""
    pairs = F.lit(0x5555555555555555)
    total = F.lit(MINIMA)
    for i in range(PACKED):
        differ = F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))
        total = total - F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(pairs))
    return total


def _alike(a: str, b: str) -> Column:
    """False only where sizes or packed bits rule out the asked similarity."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(n, m) >= SIMILARITY_PERCENT * F.greatest(n, m)) & (_matches(a, b) >= LEAST_MATCHES)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text has the set of shingles that is asked for; another row may have the same document id."""
    for batch in batches:
        ids = [set_id(found) if len(found) else None for found in shingle_sets(batch.column(1))]
        yield batch.filter(pa.array([x == y for x, y in zip(ids, batch.column(0).to_pylist())], pa.bool_()))


def _texts(docs: DataFrame, nodes: DataFrame, ids: DataFrame) -> DataFrame:
    """A text for each of the asked nodes, more where rows repeat."""
    asked = materialize(nodes.join(ids.distinct(), "set_id").select("set_id", F.col("first_doc").alias("doc_id")), "asked")
    texts = likely_asked(docs, "doc_id", asked.select("doc_id")).alias("d").join(asked.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id"))).select("set_id", "text")
    return materialize(texts.mapInArrow(_own, "set_id long, text string"), "texts")


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
            both = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * both >= SIMILARITY_PERCENT * (len(one) + len(other) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of nodes whose full shingle sets are similar enough."""
    pairs = materialize(pairs, "pairs")
    texts = _texts(docs, nodes, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")))
    one, other = texts.toDF("a", "a_text"), texts.toDF("b", "b_text")
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "a_text", "b_text")
    links = materialize(both.mapInArrow(_confirmed, "a long, b long").distinct(), "links")
    discard(pairs, texts)
    return links


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (smallest ``doc_id`` of the group) and
    ``kept`` (true for the document that gives the group its id).

    A text of one to four words has one shingle, the whole text.  A null text,
    an empty one and one of white space have none, are linked with nothing and
    kept.  Rows that repeat an id get their own results, all marked alike.
    Null ids count as greater than any id.  Other columns are not read.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = materialize(docs.mapInArrow(_signed, _SIGNED), "signatures")
    bits = [f"bits{i}" for i in range(PACKED)]
    nodes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), *(F.first(c).alias(c) for c in ("n_shingles", "keys", *bits))
    )
    nodes = materialize(nodes, "nodes")
    rows = materialize(signed.select("doc_id", "n_shingles", "set_id"), "rows")
    discard(signed)
    groups = similar_groups(
        nodes, ["n_shingles", *bits], _alike, _matches, lambda pairs: _links(docs, nodes, pairs),
        F.array(*bits), by_bits(MINIMA - LEAST_MATCHES),
        lambda ids: _texts(docs, nodes, ids).dropDuplicates(["set_id"]), by_sets(shingle_sets, SIMILARITY_PERCENT),
    )
    found = nodes.select("set_id", "first_doc").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    found = found.withColumn("root", F.coalesce("root", "set_id"))
    ids = found.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    found = materialize(found.join(ids, "root").select("set_id", "component_id"), "groups")
    discard(nodes)
    out = rows.join(found, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns; of equal rows with the same id one stays."""
    ids = near_duplicates(documents).groupBy("doc_id").agg(F.count_if("kept").alias("n"))
    # Most ids have one row that is kept, and those documents needn't be shuffled.
    others = materialize(ids.where("n != 1"), "not-kept-once")
    key = documents["doc_id"].cast("long")
    likely = likely_asked(documents, key, others.select("doc_id"))

    def matched(ids: DataFrame, how: str) -> DataFrame:
        return likely.join(ids, likely["doc_id"].cast("long").eqNullSafe(ids["doc_id"]), how)

    once = surely_not_asked(documents, key, others.select("doc_id")).unionByName(matched(others, "left_anti"))
    return once.unionByName(matched(others.where("n > 1"), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
