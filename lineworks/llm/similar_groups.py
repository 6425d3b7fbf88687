"""Groups of similar nodes, from band keys, packed bits and full sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.components import components
from lineworks.session import discard, materialize

#: Leaders of its buckets that a node is first compared with.
CLOSEST = 3
#: Nodes of a block, and bytes of their texts; a longer text is a block of its own.
BLOCK_NODES, BLOCK_BYTES = 512, 2 << 20
#: Blocks that meet with no more nodes than this are compared many at a time, MEETINGS at most.
FEW_NODES, MEETINGS = 8, 256

#: Tells which of some nodes of a block are similar to one of them, by their numbers.
Similar = Callable[[int, np.ndarray], np.ndarray]


class NodeTest(NamedTuple):
    """A test of similarity: ``block`` prepares it for one block, ``pairs`` applies it to pairs of nodes.

    Pairs are given by their lower and higher numbers, in the order of the lower ones.
    """

    block: Callable[[pa.StructArray], Similar]
    pairs: Callable[[pa.StructArray, np.ndarray, np.ndarray], np.ndarray]


def by_bits(least: int) -> NodeTest:
    """Test of packed pairs of bits, of which at most ``least`` may differ."""

    def packed(nodes: pa.StructArray) -> np.ndarray:
        return nodes.field("bits").flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)

    def close(differ: np.ndarray) -> np.ndarray:
        differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
        return np.bitwise_count(differ).sum(axis=1, dtype=np.int64) <= least

    def prepared(nodes: pa.StructArray) -> Similar:
        bits = packed(nodes)
        return lambda one, others: close(bits[others] ^ bits[one])

    def pairs(nodes: pa.StructArray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        bits = packed(nodes)
        return close(bits[low] ^ bits[high])

    return NodeTest(prepared, pairs)


def by_sets(sets: Callable[[pa.Array], Iterator[np.ndarray]], percent: int) -> NodeTest:
    """Test of the Jaccard similarity of the full sets, none of them empty, that ``sets`` makes of texts."""

    def prepared(nodes: pa.StructArray) -> Similar:
        found = list(sets(nodes.field("text")))
        sizes = np.array([len(x) for x in found])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        codes = np.unique(np.concatenate(found), return_inverse=True)[1]
        marked = np.zeros(len(codes), np.int32)

        def similar(one: int, others: np.ndarray) -> np.ndarray:
            own, first = codes[starts[one] : ends[one]], others[0]
            marked[own] = 1
            both = np.add.reduceat(marked[codes[starts[first] :]], starts[first:] - starts[first])[others - first]
            marked[own] = 0
            return 100 * both >= percent * (sizes[one] + sizes[others] - both)

        return similar

    def pairs(nodes: pa.StructArray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        asked = np.union1d(low, high)
        coming = zip(asked.tolist(), sets(nodes.field("text").take(pa.array(asked))))
        held: dict[int, np.ndarray] = {}
        keep = np.zeros(len(low), bool)
        for i, (one, other) in enumerate(zip(low.tolist(), high.tolist())):
            while other not in held:
                held.update([next(coming)])
            for done in [x for x in held if x < one]:
                del held[done]
            both = np.sort(np.concatenate([held[one], held[other]]))
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep[i] = 100 * shared >= percent * (len(both) - shared)
        return keep

    return NodeTest(prepared, pairs)


def _few(meetings: pa.ListArray, test: NodeTest) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of groups with similar nodes where few nodes meet, and which meetings those are."""
    blocks = meetings.flatten()
    nodes = blocks.flatten()
    block_of = np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
    of_block = np.repeat(np.arange(len(meetings)), meetings.value_lengths().to_numpy())
    sizes = np.bincount(of_block[block_of], minlength=len(meetings))
    starts = np.cumsum(sizes) - sizes
    few = sizes <= FEW_NODES
    low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in range(2, FEW_NODES + 1):
        for numbers, side in zip(np.triu_indices(size, 1), (low, high)):
            side.append((starts[sizes == size][:, None] + numbers).ravel())
    low, high = np.concatenate(low), np.concatenate(high)
    of = nodes.field("of").to_numpy()
    # Where two blocks meet, each has met itself elsewhere.
    alone = (meetings.value_lengths().to_numpy() == 1)[of_block[block_of[low]]]
    asked = np.flatnonzero((of[low] != of[high]) & (alone | (block_of[low] != block_of[high])))
    asked = asked[np.argsort(low[asked], kind="stable")]
    low, high = low[asked], high[asked]
    found = test.pairs(nodes, low, high) if len(low) else np.zeros(0, bool)
    return np.stack([of[low[found]], of[high[found]]], axis=1), few


def _bridges(test: NodeTest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of groups with similar nodes, of one block or of two; of many nodes no more than it takes to join the groups."""

    def bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, many = [np.zeros((0, 2), np.int64)], []
            for at in range(0, len(batch), MEETINGS):
                found, few = _few(batch.column(0).slice(at, MEETINGS), test)
                pairs.append(found)
                many += (at + np.flatnonzero(~few)).tolist()
            for blocks in (batch.column(0)[i] for i in many):
                nodes = pa.concat_arrays([block.values for block in blocks.values])
                of = nodes.field("of").to_numpy()
                group = np.unique(of, return_inverse=True)[1]
                if group.max() == 0:
                    continue
                similar = test.block(nodes)
                second = len(blocks.values[0]) if len(blocks.values) > 1 else 0
                for one in range(second or len(nodes)):
                    first = second or one + 1
                    others = first + np.flatnonzero(group[first:] != group[one])
                    if len(others):
                        others = others[similar(one, others)]
                    if len(others):
                        others = others[np.unique(group[others], return_index=True)[1]]
                        pairs.append(np.stack([np.full(len(others), of[one]), of[others]], axis=1))
                        group[np.isin(group, group[others])] = group[one]
            pairs = np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return bridges


def _joining(nodes: DataFrame, size: Column, test: NodeTest) -> DataFrame:
    """Pairs ``a, b`` of groups ``of`` that meet in a ``cell`` and have similar nodes there.

    A cell is cut into blocks of about size 1, those of its largest group apart
    from the others.  Each block of the others meets every block in a task's
    memory.  So no cell is a task of its own, a large group isn't compared with
    itself, and a pair of nodes only becomes a row if it joins two groups.
    """
    groups = nodes.groupBy("cell", "of").agg(F.sum(size).alias("size"))
    cells = groups.groupBy("cell").agg(F.max(F.struct("size", "of")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("groups"))
    cells = cells.where("groups > 1").select(
        "cell", F.col("main.of").alias("main"), F.ceil("main.size").alias("of_main"), F.ceil(F.col("size") - F.col("main.size") + 1e-6).alias("of_rest")
    )
    part = F.expr("if(of = main, pmod(xxhash64(set_id), of_main), of_main + pmod(xxhash64(set_id), of_rest))")
    cut = materialize(nodes.join(cells, "cell").withColumn("part", part).drop("main"), "cut")
    blocks = cut.groupBy("cell", "of_main", "of_rest", "part").agg(F.collect_list(F.struct(*(c for c in nodes.columns if c != "cell"))).alias("block"))
    blocks = blocks.select("*", F.explode(F.expr("sequence(if(part < of_main, of_main, 0L), of_main + of_rest - 1)")).alias("other"))
    met = blocks.groupBy("cell", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).agg(F.collect_list("block").alias("blocks"))
    joining = materialize(met.select("blocks").mapInArrow(_bridges(test), "a long, b long"), "joining")
    discard(cut)
    return joining


def similar_groups(
    nodes: DataFrame,
    marks: list[str],
    alike: Callable[[str, str], Column],
    matches: Callable[[str, str], Column],
    confirmed: Callable[[DataFrame], DataFrame],
    bits: Column,
    near: NodeTest,
    texts: Callable[[DataFrame], DataFrame],
    same: NodeTest,
) -> DataFrame:
    """Join similar nodes that share a key.

    ``nodes`` has ``set_id``, ``keys`` (an array) and the columns ``marks``,
    from which ``alike`` rules out pairs and ``matches`` tells how close the
    others are; both take the aliases of the two sides.  ``confirmed`` returns
    the pairs ``a, b`` that are similar.  ``near`` is ``alike`` for blocks of
    nodes with their ``bits``.  ``same`` confirms links in blocks of nodes with
    their texts, which ``texts`` adds to a table of ``set_id``.  Returns
    ``node, root`` as ``components`` does.

    First each node meets the closest of its buckets' leaders, which takes a
    fixed number of pairs a node.  Where a bucket then still holds several
    groups, those that ``near`` ties to each other form a cell, and all pairs
    of nodes of different groups of a cell are tested, so no link between two
    groups is lost.
    """
    entries = nodes.select("set_id", F.explode("keys").alias("key"))
    # Flipping the bits of an id by its key gives every bucket a leader of its own choice.
    flip = F.xxhash64("key")
    buckets = entries.groupBy("key").agg(F.min(F.col("set_id").bitwiseXOR(flip)).alias("least"), F.count("*").alias("n"))
    buckets = buckets.where("n > 1").select("key", F.col("least").bitwiseXOR(flip).alias("leader"))
    shared = materialize(entries.join(materialize(buckets, "buckets"), "key"), "shared")

    own = nodes.select("set_id", *marks)
    pairs = shared.where("set_id != leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    pairs = pairs.join(own.alias("x"), F.col("a") == F.col("x.set_id")).join(own.alias("y"), F.col("b") == F.col("y.set_id"))
    closest = F.slice(F.sort_array(F.collect_list(F.struct(matches("x", "y"), "a")), asc=False), 1, CLOSEST)
    pairs = pairs.where(alike("x", "y")).groupBy("b").agg(closest.alias("closest")).select(F.explode("closest.a").alias("a"), "b")
    links = confirmed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = components(links)

    of_set = groups.select(F.col("node").alias("set_id"), F.col("root").alias("of"))
    of_leader = groups.select(F.col("node").alias("leader"), F.col("root").alias("of_leader"))
    placed = shared.join(of_set, "set_id", "left").join(of_leader, "leader", "left")
    placed = placed.select("key", "set_id", F.coalesce("of", "set_id").alias("of"), F.coalesce("of_leader", "leader").alias("of_leader"))
    placed = materialize(placed, "placed")
    placed = materialize(placed.join(placed.where("of != of_leader").select("key").distinct(), "key"), "open")
    discard(shared)
    marked = placed.join(nodes.select("set_id", bits.alias("bits")), "set_id").select(F.col("key").alias("cell"), "set_id", "of", "bits")
    ties = _joining(marked, F.lit(1 / BLOCK_NODES), near)
    if ties.isEmpty():
        return groups

    cells = placed.select("set_id", "of").distinct().join(components(ties).toDF("of", "root"), "of", "left")
    cells = materialize(cells.select(F.coalesce("root", "of").alias("cell"), "set_id", "of"), "cells")
    cells = cells.join(cells.groupBy("cell").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("cell"), "cell")
    asked = cells.join(texts(cells.select("set_id")), "set_id").select("cell", "set_id", "of", "text")
    more = _joining(asked, F.lit(1 / BLOCK_NODES) + F.octet_length("text") / BLOCK_BYTES, same)
    return groups if more.isEmpty() else components(links.unionByName(more))
