"""A byte-level language model by context-tree weighting.

A text is its lower-cased (A-Z) words, a space after each, and an end mark.
Each byte is eight binary choices.  For every choice there is a tree of
contexts, the up to six bytes before it; a node mixes the Krichevsky-Trofimov
estimate from its own counts with the mix of its longer contexts, so all
depths take part, weighted by how well they coded the training texts.  Contexts
run on across words, so the order of words counts.

Nothing that grows with the corpus goes to one place.  The deepest levels are
built in groups of contexts that end in the same four bytes, the next ones in
groups that end in the same two; either has at most 2**24 entries for one
ending.  The most frequent words and byte sequences, a fixed number (FREQUENT),
are looked up in memory; the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.byte_words import IS_SPACE, LOWER, chunks, hashes, runs
from lineworks.session import discard, materialize

#: Bytes of context, and of the endings by which the lower and the upper levels are grouped.
DEPTH, LOWER_ENDING, UPPER_ENDING = 6, 4, 2
END = b"\n"
_START = b" ".rjust(DEPTH, b"\0")
HELD_OUT_FOLDS, HELD_OUT = 7, 2
#: So many words and byte sequences are looked up in memory.
FREQUENT = 1 << 18
#: Endings share a group until it has about so many entries.
GROUP = 1 << 17

_WORDS = "hash long, n long"
_GRAMS = "gram long, n long"
_NODES = "node long, zeros long, ones long, coded double"
_STATES = "node long, sure double, left double, one double"


def _end_hash() -> np.ndarray:
    return hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words, and how often training texts have them."""
    end = _end_hash().view(np.int64)
    for batch in batches:
        held_out = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, data, bounds in chunks(batch.column(1)):
            data, learned = LOWER[data], ~held_out[first:last]
            starts, ends, rows = runs(~IS_SPACE[data], bounds)
            found, which = np.unique(hashes(data, starts, ends), return_inverse=True)
            n = np.bincount(which, np.repeat(learned, np.diff(rows)), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(end), pa.array([int(learned.sum())])], ["hash", "n"])


def _contexts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text with its context as one number, and each text's range of them.

    The coded byte is in the lowest eight bits, the nearest byte before it in
    the next eight, and so on.
    """
    sizes = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    flat = np.append(data, 32)[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]
    flat[bounds[1:] - 1] = 32
    texts = bounds[rows]
    n = len(texts) - 1
    places = np.column_stack([np.repeat(texts[:-1, None], DEPTH, axis=1), texts[1:]]).ravel()
    flat = np.insert(flat, places, np.tile(np.frombuffer(_START + END, np.uint8), n)).astype(np.int64)
    texts = texts + np.arange(n + 1)
    at = np.arange(texts[-1]) + np.repeat(np.arange(1, n + 1) * DEPTH, np.diff(texts))
    grams = flat[at]
    for k in range(1, DEPTH + 1):
        grams |= flat[at - k] << 8 * k
    return grams, texts


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct bytes with their contexts, and how often training texts have them."""
    for batch in batches:
        held_out = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, data, bounds in chunks(batch.column(1)):
            data = LOWER[data]
            grams, texts = _contexts(data, *runs(~IS_SPACE[data], bounds))
            found, which = np.unique(grams, return_inverse=True)
            n = np.bincount(which, np.repeat(~held_out[first:last], np.diff(texts)), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["gram", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, for x of at least one half."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class _Level:
    """The nodes of one depth: their counts, how well they and their longer contexts code, and the way down."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> None:
        self.keys, self.of = np.unique(keys, return_inverse=True)
        self.zeros, self.ones = (np.bincount(self.of, x, len(self.keys)) for x in (zeros, ones))
        own = coded(self.zeros, self.ones)
        self.coded = own if below is None else np.logaddexp(own, np.bincount(self.of, below, len(self.keys))) - np.log(2)
        self.weight = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - self.coded)

    def mixed(self, sure: np.ndarray, left: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add this depth to the mix: what is settled, the weight left for longer contexts, the probability of a one."""
        own = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        # A context never met in training leaves the estimate as it is.
        one = np.where(self.zeros + self.ones > 0, sure + left * own, one)
        return sure + left * self.weight * own, left * (1 - self.weight), one


def _shorter(level: _Level, depth: int, last: int) -> list[_Level]:
    """The level of a depth and those of shorter contexts, down to the last."""
    levels = [level]
    for k in range(depth - 1, last - 1, -1):
        level = levels[-1]
        levels.append(_Level(level.keys & (1 << 8 * (k + 1)) - 1, level.zeros, level.ones, level.coded))
    return levels


def _subtree(grams: np.ndarray, n: np.ndarray) -> tuple[list[_Level], np.ndarray]:
    """Levels from the longest context to the lower ending, and the bits coded."""
    coded_byte = grams & 255
    place = np.arange(7, -1, -1)
    bits = coded_byte[:, None] >> place & 1
    prefix = (256 | coded_byte)[:, None] >> place + 1
    keys = ((grams >> 8)[:, None] << 8 | prefix).ravel()
    times = np.repeat(n, 8)
    return _shorter(_Level(keys, times * (bits.ravel() == 0), times * bits.ravel()), DEPTH, LOWER_ENDING), bits


def _nodes(level: _Level, keys: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"node": keys, "zeros": level.zeros.astype(np.int64), "ones": level.ones.astype(np.int64), "coded": level.coded})


def _upper(group: pd.DataFrame) -> list[_Level]:
    """Levels between the lower and the upper ending, from the nodes of the lower one."""
    keys = group["node"].to_numpy() & (1 << 8 * LOWER_ENDING) - 1
    first = _Level(keys, group["zeros"].to_numpy(), group["ones"].to_numpy(), group["coded"].to_numpy())
    return _shorter(first, LOWER_ENDING - 1, UPPER_ENDING)


def _mixed(levels: list[_Level], mix: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Carry the mix from the nodes of the shortest context to those of the longest."""
    mix = levels[-1].mixed(*mix)
    for longer, shorter in zip(levels[-2::-1], levels[:0:-1]):
        mix = longer.mixed(*(x[shorter.of] for x in mix))
    return mix


def _grouped(table: DataFrame, column: str, ending: int, rows: int) -> GroupedData:
    """Rows by the last bytes of their contexts; small endings share a group."""
    context = F.shiftright(column, 8).bitwiseAND(F.lit((1 << 8 * ending) - 1))
    return table.groupBy(F.pmod(F.xxhash64(context), F.lit(rows // GROUP + 1)).alias("ending"))


def byte_model(grams: DataFrame) -> DataFrame:
    """Train on ``gram, n`` and return ``gram, n, score``.

    ``gram`` is a byte with its context, ``score`` the decimal logarithm of the
    byte's probability.  Those with n = 0 are scored but not learned from.
    """
    size = grams.count()

    def lower_nodes(group: pd.DataFrame) -> pd.DataFrame:
        level = _subtree(group["gram"].to_numpy(), group["n"].to_numpy())[0][-1]
        return _nodes(level, level.keys)

    def upper_nodes(group: pd.DataFrame) -> pd.DataFrame:
        level = _upper(group)[-1]
        return _nodes(level, level.keys & 0xFFFF)

    nodes = materialize(_grouped(grams, "gram", LOWER_ENDING, size).applyInPandas(lower_nodes, _NODES), "nodes")
    n_nodes = nodes.count()
    # At most 256 * 255 rows: a nearest byte and the bits coded so far.
    top = _grouped(nodes, "node", UPPER_ENDING, n_nodes).applyInPandas(upper_nodes, _NODES).groupBy("node")
    top = top.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("coded")).toPandas()
    near = _Level(*(top[x].to_numpy() for x in ("node", "zeros", "ones", "coded")))
    root = _Level(near.keys & 255, near.zeros, near.ones, near.coded)
    shape = np.ones(len(root.keys))
    state = near.mixed(*(x[root.of] for x in root.mixed(0 * shape, shape, shape / 2)))
    known = near.keys

    def upper_states(group: pd.DataFrame) -> pd.DataFrame:
        levels = _upper(group)
        at = np.searchsorted(known, levels[-1].keys & 0xFFFF)
        sure, left, one = (x[levels[0].of] for x in _mixed(levels, tuple(x[at] for x in state)))
        return pd.DataFrame({"node": group["node"], "sure": sure, "left": left, "one": one})

    def score(group: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        levels, bits = _subtree(group["gram"].to_numpy(), group["n"].to_numpy())
        states = states.sort_values("node")
        one = _mixed(levels, tuple(states[x].to_numpy() for x in ("sure", "left", "one")))[2][levels[0].of].reshape(-1, 8)
        return pd.DataFrame({"gram": group["gram"], "n": group["n"], "score": np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=1)})

    states = materialize(_grouped(nodes, "node", UPPER_ENDING, n_nodes).applyInPandas(upper_states, _STATES), "states")
    scored = _grouped(grams, "gram", LOWER_ENDING, size).cogroup(_grouped(states, "node", LOWER_ENDING, size))
    model = materialize(scored.applyInPandas(score, _GRAMS + ", score double"), "byte-model")
    discard(nodes, states)
    return model


def _frequent(table: DataFrame, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the at most FREQUENT rows with the highest n, by key."""
    often = table.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    least = often["n"][often["count"].cumsum() <= FREQUENT].min() if len(often) else 0
    rows = table.where(F.col("n") >= (F.lit(int(least)) if least == least else F.lit(None))).select(key, F.col(value).alias("value")).toPandas().sort_values(key)
    return rows[key].to_numpy(), rows["value"].to_numpy()


def _looked_up(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted keys have each asked one, and whether they do."""
    if not len(keys):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return at, keys[at] == asked


def _lists(values: np.ndarray, keep: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The kept values of each row."""
    bounds = np.concatenate([[0], np.cumsum(keep)])[rows]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[keep]))


def _sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[rows])


def text_scores(documents: DataFrame) -> DataFrame:
    """How probable each text is under models of the other texts.

    The models learn from all documents but the seventh of the ids that their
    CRC-32 holds out.  Returns per row ``doc_id``; ``held_out``; ``n_tokens``
    (words and the end); ``n_known`` (those that training texts have);
    ``train_tokens`` (in all training texts); ``base_score``, from word counts
    with one added to each; and ``score``, from the context tree.  Both are
    decimal logarithms.

    A null or empty text is an end alone.  A null id is never held out;
    repeated rows are learned from and scored one by one.  Other columns are
    not read.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    docs = documents.select(F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"), F.col("text").cast("string"), F.col("doc_id").cast("long"))
    words = docs.select("held_out", "text").mapInArrow(_counted, _WORDS).groupBy("hash").agg(F.sum("n").alias("n"))
    words = materialize(words, "words")
    grams = docs.select("held_out", "text").mapInArrow(_byte_counts, _GRAMS).groupBy("gram").agg(F.sum("n").alias("n"))
    grams = materialize(grams, "grams")
    model = byte_model(grams)
    discard(grams)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    keys, counts = _frequent(words, "hash", "n")
    known_grams, gram_scores = _frequent(model, "gram", "score")
    whole = total + distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        end = _end_hash()
        for batch in batches:
            for first, last, data, bounds in chunks(batch.column(1)):
                data = LOWER[data]
                starts, ends, rows = runs(~IS_SPACE[data], bounds)
                coded_bytes, texts = _contexts(data, starts, ends, rows)
                tokens = np.insert(hashes(data, starts, ends), rows[1:], end[0]).view(np.int64)
                rows = rows + np.arange(len(rows))
                at, known = _looked_up(keys, tokens)
                own = [np.where(known, x[at] if len(keys) else 0, 0) for x in (counts > 0, np.log10((counts + 1) / whole))]
                at, scored = _looked_up(known_grams, coded_bytes)
                own_score = _sums(np.where(scored, gram_scores[at] if len(known_grams) else 0.0, 0.0), texts)
                ids = pa.array(np.arange(row, row + last - first))
                row += last - first
                columns = [ids, batch.column(2)[first:last], batch.column(0)[first:last], pa.array(np.diff(rows)), *(pa.array(_sums(x, rows)) for x in own)]
                columns += [pa.array(own_score), _lists(tokens, ~known, rows), _lists(coded_bytes, ~scored, texts)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "words", "grams"])

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, words array<long>, grams array<long>"
    found = materialize(docs.mapInArrow(score, schema), "partly-scored-texts")
    per_word = words.select("hash", (F.col("n") > 0).cast("long").alias("known"), F.log10((F.col("n") + 1) / F.lit(whole)).alias("base"))
    rest = found.select("row", F.explode("words").alias("hash")).join(per_word, "hash").groupBy("row")
    rest = rest.agg(F.sum("known").alias("known"), F.sum("base").alias("base"))
    coded_rest = found.select("row", F.explode("grams").alias("gram")).join(model.select("gram", F.col("score").alias("coded")), "gram")
    coded_rest = coded_rest.groupBy("row").agg(F.sum("coded").alias("coded"))

    def plus(a: str, b: str) -> Column:
        return (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)

    return found.drop("words", "grams").join(rest, "row", "left").join(coded_rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "known"), F.lit(total).cast("long").alias("train_tokens"), plus("base_score", "base"), plus("score", "coded")
    )


def document_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of the ``documents`` table."""
    return text_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
