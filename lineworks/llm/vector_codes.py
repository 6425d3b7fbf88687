"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so codebooks, errors and ties are exact and
don't depend on how rows are spread over tasks.  Vectors are cut into equal
parts, and every part position has a codebook of its own, fitted by rounds of
assigning parts to entries and moving entries to the mean of their parts.

The nearest entry is found in a GNAT, a tree over the entries of a codebook.
Each node has split points and keeps, for every split point and child, the
range of distances between that split point and the child's entries.  The
distance of a query to a split point then rules out whole children: those whose
range lies further from it than the best entry so far.  Distances are rounded
outwards, a child goes only if all of its entries are strictly further, and
entries are compared by integer squared distance, ties to the lower index, so
the result is that of comparing all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.session import materialize

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Split points of a tree node; a node of no more entries than this has no children.
SPLITS = 4
#: Scaled components of a greater size could overflow the sums of squares.
LARGEST = 2**26

_SUM = "part int, entry int, place int, total long, n long"
_CODED = "vec_id long, label long, codes array<int>, error long"


@dataclass
class Node:
    """Split points of a tree over the rows of a codebook, and the children around them."""

    splits: np.ndarray
    children: list[Node | None] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer squared distances between all rows of ``a`` and of ``b``."""
    return np.stack([np.square(a - row).sum(axis=1) for row in b], axis=1)


def _below(squared: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(squared.astype(float)), -np.inf)


def _above(squared: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(squared.astype(float)), np.inf)


def _spread_out(entries: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Split points far from each other, the first entry among them."""
    chosen = [0]
    nearest = _squared(entries[of], entries[of[:1]])[:, 0]
    while len(chosen) < SPLITS:
        chosen.append(int(np.argmax(nearest)))
        if nearest[chosen[-1]] == 0:
            return np.array(chosen[:-1])
        nearest = np.minimum(nearest, _squared(entries[of], entries[of[chosen[-1:]]])[:, 0])
    return np.array(chosen)


def tree(entries: np.ndarray, of: np.ndarray | None = None) -> Node:
    """The tree over the rows ``of`` of ``entries``, all of them by default."""
    of = np.arange(len(entries)) if of is None else of
    if len(of) <= SPLITS:
        return Node(of)
    chosen = _spread_out(entries, of)
    rest = np.setdiff1d(np.arange(len(of)), chosen)
    if len(chosen) == 1:  # all entries are equal
        return Node(of)
    node = Node(of[chosen], [], np.full((len(chosen),) * 2, np.inf), np.full((len(chosen),) * 2, -np.inf))
    distances = _squared(entries[of[rest]], entries[node.splits])
    nearest = distances.argmin(axis=1)
    for child in range(len(chosen)):
        inside = nearest == child
        node.children.append(tree(entries, of[rest[inside]]) if inside.any() else None)
        if inside.any():
            node.low[:, child] = _below(distances[inside].min(axis=0))
            node.high[:, child] = _above(distances[inside].max(axis=0))
    return node


def nearest(queries: np.ndarray, entries: np.ndarray, root: Node) -> tuple[np.ndarray, np.ndarray]:
    """For each query the index of the nearest entry, the lowest of those equally near, and its squared distance."""
    index = np.full(len(queries), len(entries))
    best = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Node, asking: np.ndarray) -> None:
        distances = _squared(queries[asking], entries[node.splits])
        for entry, distance in zip(node.splits, distances.T):
            better = (distance < best[asking]) | ((distance == best[asking]) & (entry < index[asking]))
            best[asking[better]], index[asking[better]] = distance[better], entry
        low, high = _below(distances), _above(distances)
        for child, below in enumerate(node.children):
            if below is not None:
                least = np.maximum(low - node.high[:, child], node.low[:, child] - high).max(axis=1)
                open_ = np.nextafter(least, -np.inf) <= _above(best[asking])
                if open_.any():
                    visit(below, asking[open_])

    if len(queries):
        visit(root, np.arange(len(queries)))
    return index, best


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of scaled components, rounded down."""
    scaled = np.floor(np.float64(SCALE) * vectors.flatten().to_numpy(zero_copy_only=False))
    if len(scaled) != width * len(vectors):
        raise ValueError(f"vectors must all have {width} components")
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return scaled.astype(np.int64).reshape(len(vectors), width)


Codebooks = list[np.ndarray]


def _summed(codebooks: Codebooks, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums and counts of the parts nearest to each entry, a fixed number of rows a task."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [tree(book) for book in codebooks]
        totals = np.zeros((len(codebooks), len(codebooks[0]), width // len(codebooks)), np.int64)
        counts = np.zeros(totals.shape[:2], np.int64)
        for batch in batches:
            vectors = _integers(batch.column("embedding"), width)
            for part, queries in enumerate(np.split(vectors, len(codebooks), axis=1)):
                index, _ = nearest(queries, codebooks[part], trees[part])
                np.add.at(totals[part], index, queries)
                counts[part] += np.bincount(index, minlength=len(counts[part]))
        part, entry, place = (x.ravel() for x in np.indices(totals.shape, np.int32))
        used = counts[part, entry] > 0
        columns = [part, entry, place, totals.ravel(), counts[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in columns], ["part", "entry", "place", "total", "n"])

    return summed


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and holds neither nulls nor infinities nor NaN."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.coalesce(bad, F.lit(False)))


def fitted(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """A codebook for every part position of the usable ``vectors`` (``vec_id, embedding``), none if there are no vectors.

    Codebooks start as the parts of the vectors with the smallest ids.  Each
    round moves every entry to the mean of the parts nearest to it, rounded
    down; an entry without parts stays.  A round sends one row per entry and
    component to the driver, whatever the number of vectors.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return []
    width = len(first.column("embedding")[0])
    if width % parts:
        raise ValueError(f"{width} components can't be cut into {parts} equal parts")
    start = _integers(first.column("embedding").combine_chunks(), width)
    codebooks = [part.copy() for part in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_summed(codebooks, width), _SUM)
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        for part, entry, place, total, n in sums.collect():
            codebooks[part][entry, place] = total // n
    return codebooks


def coded(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vec_id, label``, the ``codes`` of the parts and the summed squared ``error`` of each usable vector."""
    width = sum(book.shape[1] for book in codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [tree(book) for book in codebooks]
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.split(_integers(batch.column("embedding"), width), len(codebooks), axis=1)
            found = [nearest(queries, book, root) for queries, book, root in zip(parts, codebooks, trees)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.int32)
            codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), len(codebooks)).cast(pa.list_(pa.int32()))
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, error], ["vec_id", "label", "codes", "error"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(code, _CODED)


def digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Codes of ``vectors`` (``vec_id, embedding, label``) under codebooks fitted to all of them.

    Returns ``vec_id``; ``code``, two hex digits a part; ``error``, the squared
    distance to the coded vector; ``label_error``, the sum of errors over the
    label, nulls together; ``codebooks_sha256``.  Vectors that are null, empty
    or hold nulls or non-finite components are left out.  Repeated rows are
    coded each, a null id comes after all others, and other columns are
    ignored.  Vectors of different lengths, or too large for exact sums, are
    errors.
    """
    kept = usable(vectors.select("vec_id", F.col("embedding").cast("array<double>"), "label"))
    codebooks = fitted(kept)
    codes = materialize(coded(kept, codebooks), "codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    hexed = F.lower(F.array_join(F.transform("codes", lambda x: F.lpad(F.hex(x), 2, "0")), ""))
    joined = codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
