"""Document quality by a factorisation machine.

The features of a text are its hashed words, each occurrence weighted by one
over their number; figures on its structure; and a constant.  Besides a weight,
each feature has a short vector, and the dot product of two vectors weighs the
pair of their features.  All pairs are summed in linear time, as half of the
square of the sum less the sum of the squares.

Training reads a sample of at most SAMPLE labelled documents and runs on the
driver; scoring is a pass over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.byte_words import IS_SPACE, LOWER, chunks, hashes, runs
from lineworks.llm.quality_rules import character_classes, repeated_words
from lineworks.session import materialize

BUCKETS = 1 << 15
FACTORS = 4
SAMPLE = 8000
HELD_OUT_FOLDS = 5
THRESHOLD = 0.3

_SCORED = "doc_id long, held_out boolean, score double, predicted int"


@dataclass
class Machine:
    """Weights (first column) and vectors of all features: hashed words, then structure figures."""

    values: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    def score(self, words: np.ndarray, rows: np.ndarray, structure: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        structure = np.clip((structure - self.mean) / self.scale, -4, 4)
        return 1 / (1 + np.exp(-np.clip(self.bias + _pairs(self.values, words, rows, structure)[0], -30, 30)))


def _pairs(values: np.ndarray, words: np.ndarray, rows: np.ndarray, structure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of weights and pairs for each row, and the summed vectors."""
    share = 1 / np.maximum(np.diff(rows), 1)[:, None]
    dense = values[BUCKETS:]
    found = values[words]
    sums, squares = (_row_sums(x, rows) for x in (found, found[:, 1:] ** 2))
    sums = sums * share + structure @ dense
    squares = squares * share**2 + structure**2 @ dense[:, 1:] ** 2
    return sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2, sums


def _row_sums(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows) - 1, x.shape[1]))
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        out[full] = np.add.reduceat(x, rows[full], axis=0)
    return out


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed words of consecutive texts, each text's range of them, and its structure figures."""
    for _, _, data, bounds in chunks(texts):
        starts, ends, rows = runs(~IS_SPACE[data], bounds)
        classes = character_classes(data, bounds).astype(float)
        n, size = np.maximum(np.diff(rows), 1), np.maximum(classes.sum(axis=1), 1)
        repeated = repeated_words(hashes(data, starts, ends), rows) / n
        lines = np.diff(np.searchsorted(np.flatnonzero(data == 10), bounds)) + 1
        figures = [*(classes / size[:, None]).T, repeated, np.log(n), np.log(size / n), np.log(n / lines), np.ones(len(n))]
        words = (hashes(LOWER[data], starts, ends) & np.uint64(BUCKETS - 1)).astype(np.uint16)
        yield words, rows, np.stack(figures, axis=1)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, figures = [], []
        for found, rows, structure in features(batch.column(1)):
            words += [found[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]
            figures += structure.tolist()
        columns = [batch.column(0), pa.array(words, pa.binary()), pa.array(figures, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["quality", "words", "structure"])


def fit(labelled: DataFrame, rounds: int = 12, rate: float = 0.1, batch: int = 64) -> Machine:
    """Train on ``labelled`` (``quality, text``), which fits the driver.

    Logistic loss and Adagrad steps.  Without rows of either label the score
    is the share of label 1, or one half without any rows.
    """
    rows = labelled.select(F.col("quality").cast("long"), F.col("text").cast("string")).mapInArrow(_extracted, "quality long, words binary, structure array<double>")
    rows = rows.collect()
    target = np.array([r[0] for r in rows], float)
    words = [np.frombuffer(r[1], np.uint16) for r in rows]
    structure = np.array([r[2] for r in rows], float) if rows else np.zeros((0, len(next(features(pa.array([""])))[2][0])))
    random = np.random.default_rng(1)
    values = random.normal(0, 0.05, (BUCKETS + structure.shape[1], 1 + FACTORS))
    values[:, 0] = 0
    share = (target.sum() + 1) / (len(target) + 2)
    mean, scale = (structure.mean(axis=0), np.maximum(structure.std(axis=0), 1e-3)) if rows else (np.zeros(structure.shape[1]),) * 2
    scale = np.maximum(scale, 1e-3)
    machine = Machine(values, float(np.log(share / (1 - share))), mean, scale)
    if len(set(target)) < 2:
        values[:] = 0
        return machine
    structure = np.clip((structure - mean) / scale, -4, 4)
    past = np.full(values.shape, 1e-6)
    for _ in range(rounds):
        order = random.permutation(len(target))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            bounds = np.concatenate([[0], np.cumsum([len(words[i]) for i in own])])
            found, here = np.concatenate([words[i] for i in own]), structure[own]
            total, sums = _pairs(values, found, bounds, here)
            wrong = (1 / (1 + np.exp(-np.clip(machine.bias + total, -30, 30))) - target[own])[:, None] / len(own)
            sums[:, 0] = 1
            n = np.maximum(np.diff(bounds), 1)[:, None]
            step = np.zeros_like(values)
            # A pair's gradient is x times the summed vectors less the feature's own part.
            by_word = np.repeat(wrong * sums / n, np.diff(bounds), axis=0)
            own_part = np.repeat(wrong / n**2, np.diff(bounds), axis=0) * values[found]
            own_part[:, 0] = 0
            for k in range(values.shape[1]):
                step[:BUCKETS, k] = np.bincount(found, by_word[:, k] - own_part[:, k], BUCKETS)
            dense = here.T @ (wrong * sums)
            dense[:, 1:] -= (here**2).T @ wrong * values[BUCKETS:, 1:]
            step[BUCKETS:] = dense
            past += step**2
            values -= rate * step / np.sqrt(past) * (step != 0)
    return machine


def scored(documents: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [machine.score(*x) for x in features(batch.column(2))]
            found = np.concatenate(found) if found else np.zeros(0)
            columns = [batch.column(0), batch.column(1), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = documents.select(F.col("doc_id").cast("long"), _held_out("doc_id").alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(score, _SCORED)


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a machine trained on their labels.

    ``labels`` has ``doc_id, quality``.  A fifth of the ids, by their CRC-32,
    is held out from training.  Of the others at most SAMPLE are used, those
    with the least hashes.  Null ids and labels are not learned from; repeated
    rows count as often as they occur.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("quality")).where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~_held_out("doc_id"))
    sample = materialize(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE), "sample")
    labelled = documents.select(F.col("doc_id").cast("long"), F.col("text")).join(F.broadcast(sample), "doc_id")
    return scored(documents, fit(labelled))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from ``labels``."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
