"""Quality rules: fixed limits, then divergence from the language's usual text.

Every text gives two histograms: the classes of its characters, and the
common words of its language with one more bin for all other words.  Their
references are the same histograms over all texts of the language, so they
need no word lists.  A text of unknown language is held against the language
whose common words it comes closest to.  A document whose Jensen-Shannon distance to either
reference is above its limit is rejected.  Short texts fill a histogram by
chance, so the limits widen as the text gets shorter, and texts of under 50
words never get that far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineworks.llm.byte_words import IS_SPACE, chunks, hashes, mixed, runs
from lineworks.session import materialize

MIN_WORDS = 50
#: A word is common in a language if it makes up at least 1 / COMMON of its words, so there are at most COMMON.
COMMON = 256
#: The references of so many languages, those with the most words, are held in memory; any others are joined to their documents.
LANGUAGES = 1000
#: Words that a language must have in other texts before it alone is what a text is compared with, and to be compared with others' texts.
ENOUGH_WORDS = 8 * MIN_WORDS
#: Largest distances, and what a text of one word may have beyond; that share shrinks with the root of the word count.
CLASS_LIMIT, CLASS_SLACK = 0.14, 1.0
WORD_LIMIT, WORD_SLACK = 0.20, 2.2
#: How much more a word missing in the other texts of a language weighs in that slack than one missing in the text.
REFERENCE_SLACK = 6

HELD_WORDS = 500_000

# Classes of bytes: other ASCII, a-z, A-Z, 0-9, white space, sentence marks, first byte of a longer character.
CLASSES = 7
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[IS_SPACE] = 4
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 5
_CLASS[192:] = 6
_INNER = np.zeros(256, bool)
_INNER[128:192] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

_COUNTED = "lang string, word long, n long"
_JUDGED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double, base_failed boolean, kept boolean"
)
_TOTAL, _FIRST_CLASS = 0, 1

#: Counts of character classes, hashes of common words, and their counts with that of all other words.
Reference = tuple[np.ndarray, np.ndarray, np.ndarray]


def row_counts(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many true marks each row has."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))


def character_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row's characters by class."""
    kinds = _CLASS[data]
    kinds[_INNER[data]] = CLASSES
    return np.stack([row_counts(kinds == k, bounds) for k in range(CLASSES)], axis=1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and character classes, counted by language over some 500,000 words at a time."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names, codes = langs.dictionary.to_pylist() + [None], langs.indices.fill_null(len(langs.dictionary)).to_numpy()
        found, of, classes, held = [], [], np.zeros((len(names), CLASSES), np.int64), 0
        for first, last, data, bounds in chunks(batch.column(1)):
            starts, ends, rows = runs(~IS_SPACE[data], bounds)
            found.append(hashes(data, starts, ends))
            of.append(np.repeat(codes[first:last], np.diff(rows)))
            np.add.at(classes, codes[first:last], character_classes(data, bounds))
            held += len(starts)
            if held >= HELD_WORDS or last == len(batch):
                found, of = np.concatenate(found), np.concatenate(of)
                for code in np.flatnonzero(classes.any(axis=1)):
                    words, n = np.unique(found[of == code], return_counts=True)
                    words = np.concatenate([[_TOTAL], np.arange(CLASSES) + _FIRST_CLASS, words.view(np.int64)])
                    n = np.concatenate([[n.sum()], classes[code], n])
                    yield pa.RecordBatch.from_arrays([pa.array([names[code]] * len(n), pa.string()), pa.array(words), pa.array(n)], ["lang", "word", "n"])
                found, of, held = [], [], 0
                classes[:] = 0


def _reference(counts_of: dict[int, int]) -> Reference:
    total = counts_of.pop(_TOTAL, 0)
    classes = np.array([counts_of.pop(k + _FIRST_CLASS, 0) for k in range(CLASSES)], float)
    words = np.array(sorted(counts_of), np.int64)
    counts = np.array([counts_of[w] for w in words.tolist()], float)
    return classes, words, np.append(counts, total - counts.sum())


def language_references(documents: DataFrame) -> tuple[dict[str | None, Reference], DataFrame | None]:
    """For each language the counts of its character classes and of its common words, by hash.

    The first result has the LANGUAGES languages with the most words, and
    under None the whole corpus.  The second has the counts of all
    others as ``lang, reference``, or is None if there are no others.
    """
    counts = documents.select("lang", "text").mapInArrow(_counted, _COUNTED).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "word-counts")
    whole = counts.groupBy("word").agg(F.sum("n").alias("n")).select(F.lit(None).cast("string").alias("lang"), "word", "n")
    totals = counts.where((F.col("word") == _TOTAL) & (F.col("n") > 0)).select("lang", F.col("n").alias("total"))
    corpus = totals.agg(F.sum("total")).first()[0] or 0
    totals = totals.where(F.col("lang").isNotNull())
    largest = totals.orderBy(F.desc("total"), "lang").limit(LANGUAGES + 1).collect()
    held = [r.lang for r in largest[:LANGUAGES]]
    enough = (F.col("n") * COMMON >= F.col("total")) | F.col("word").between(_TOTAL, CLASSES)
    common = counts.join(totals, "lang").where(enough).select("lang", "word", "n")
    rows = common.where(F.col("lang").isin(held)).collect()
    rows += whole.withColumn("total", F.lit(corpus)).where(enough).select("lang", "word", "n").collect()
    found: dict[str | None, dict[int, int]] = {None: {}}
    for lang, word, n in rows:
        found.setdefault(lang, {})[word] = n
    others = None
    if len(largest) > LANGUAGES:
        others = common.where(~F.col("lang").isin(held)).groupBy("lang").agg(F.collect_list(F.struct("word", "n")).alias("reference"))
        others = materialize(others, "language-references")
    return {lang: _reference(counts_of) for lang, counts_of in found.items()}, others


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) between rows of counts; ``q`` may be a single row for all of ``p``."""
    p, q = (x / np.maximum(x.sum(axis=-1, keepdims=True), 1) for x in (p, q))
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1) + np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip(apart / 2, 0, 1))


def repeated_words(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words of each row that lie in three-word windows which the row has twice or more."""
    n = len(words)
    covered = np.zeros(n + 2, bool)
    if n >= 3:
        row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
        window = mixed(words[:-2] + np.uint64(3) * mixed(words[1:-1] + np.uint64(5) * mixed(words[2:] + row[2:])))
        at = np.flatnonzero(row[:-2] == row[2:])
        order = at[np.argsort(window[at])]
        same = window[order][1:] == window[order][:-1]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            covered[twice + k] = True
    return row_counts(covered[:n], rows)


def _repeated_lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lines of each row that have a word and equal an earlier line of it."""
    starts, ends, rows = runs(data != 10, bounds)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    word_at = np.append(np.flatnonzero(~IS_SPACE[data]), len(data))
    full = word_at[np.searchsorted(word_at, starts)] < ends if len(starts) else np.zeros(0, bool)
    keys = mixed(hashes(data, starts, ends) + row.astype(np.uint64))[full]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(row[full][again], minlength=len(rows) - 1)


def _apart(words: np.ndarray, rows: np.ndarray, classes: np.ndarray, reference: Reference, inside: bool) -> np.ndarray:
    """Class distance, word distance and words of the reference, for each row of words.

    A row that is ``inside`` the reference is taken out of it first.  Nothing
    speaks against a row if no words are left.
    """
    usual, common, counts = reference
    at = np.searchsorted(common, words)
    at[np.append(common, 0)[at] != words] = len(common)
    n, bins = len(rows) - 1, len(common) + 1
    own = np.bincount(np.repeat(np.arange(n), np.diff(rows)) * bins + at, minlength=n * bins).reshape(-1, bins)
    usual, counts = (np.maximum(x - y, 0) if inside else np.broadcast_to(x, y.shape) for x, y in ((usual, classes), (counts, own)))
    others = counts.sum(axis=1)
    return np.stack([*(np.where(others > 0, d, 0) for d in (distance(classes, usual), distance(own, counts))), others])


def _closest(words: np.ndarray, rows: np.ndarray, classes: np.ndarray, references: list[Reference]) -> np.ndarray:
    """The figures of the reference with the least word distance, for each row."""
    found = np.stack([_apart(words, rows, classes, reference, False) for reference in references])
    return found[found[:, 1].argmin(axis=0), :, np.arange(len(rows) - 1)].T


def _distances(lang: str | None, words: np.ndarray, rows: np.ndarray, classes: np.ndarray, held: dict, own: dict) -> np.ndarray:
    """How far texts of one language are from the usual, and how many words that is known from.

    With few words in other texts of the language, the closest other language
    counts too, the more the fewer there are.
    """
    others = [found for other, found in held.items() if other not in (None, lang) and found[2].sum() >= ENOUGH_WORDS]
    reference = own.get(lang) if lang is not None else None
    if reference is None:
        return _closest(words, rows, classes, others) if others else _apart(words, rows, classes, held[None], True)
    found = _apart(words, rows, classes, reference, True)
    weight = np.minimum(1, found[2] / ENOUGH_WORDS)
    if others and (weight < 1).any():
        found = weight * found + (1 - weight) * _closest(words, rows, classes, others)
    return found


def _figures(langs: pa.Array, texts: pa.Array, held: dict, own: dict) -> dict[str, np.ndarray]:
    """The counts, the distances and the verdicts of some texts; ``own`` has the references of their languages."""
    langs, columns = np.array(langs.to_pylist(), object), []
    for first, last, data, bounds in chunks(texts):
        starts, ends, rows = runs(~IS_SPACE[data], bounds)
        words, classes = hashes(data, starts, ends), character_classes(data, bounds)
        far = np.zeros((3, last - first))
        for lang in set(langs[first:last]):
            these = langs[first:last] == lang
            here = words[np.repeat(these, np.diff(rows))].view(np.int64)
            far[:, these] = _distances(lang, here, np.append(0, np.cumsum(np.diff(rows)[these])), classes[these], held, own)
        letters = classes.sum(axis=1) - classes[:, 4]
        columns.append([np.diff(rows), letters, row_counts(_SYMBOL[data], bounds), _repeated_lines(data, bounds), repeated_words(words, rows), *far])
    names = [x.split()[0] for x in _JUDGED.split(", ")[1:8]] + ["known_from"]
    out = dict(zip(names, (np.concatenate(x) for x in zip(*columns)))) if columns else {x: np.zeros(0, np.int64) for x in names}
    n = out["n_words"]
    out["base_failed"] = (n < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * n)
    spread = np.sqrt(1 / np.maximum(n, 1) + REFERENCE_SLACK / np.maximum(out.pop("known_from"), 1))
    near = (out["class_distance"] <= CLASS_LIMIT + CLASS_SLACK * spread) & (out["word_distance"] <= WORD_LIMIT + WORD_SLACK * spread)
    out["kept"] = ~out["base_failed"] & near
    return out


def _plain(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))


def _with_references(documents: DataFrame, judge: Callable[[pa.RecordBatch, dict, dict], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """What judge makes of batches of documents and the references of their languages."""
    references, others = language_references(_plain(documents))
    at, lang_at = len(documents.columns), documents.columns.index("lang")

    def with_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield judge(batch, references, references)

    def with_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {}
            for row, lang in enumerate(batch.column(lang_at).to_pylist()):
                if lang not in own and batch.column(at)[row].is_valid:
                    own[lang] = _reference({x["word"]: x["n"] for x in batch.column(at)[row].as_py()})
            yield judge(batch.select(range(at)), references, own)

    if others is None:
        return documents.mapInArrow(with_held, schema)
    is_held = F.col("lang").isNull() | F.col("lang").isin([x for x in references if x is not None])
    rare = documents.where(~is_held).alias("d").join(others.alias("o"), F.col("d.lang") == F.col("o.lang"), "left").select("d.*", "o.reference")
    return documents.where(is_held).mapInArrow(with_held, schema).unionAll(rare.mapInArrow(with_joined, schema))


def judged(documents: DataFrame) -> DataFrame:
    """What the rules find in each document.

    Returns per row ``doc_id``; ``n_words``; ``word_chars`` (characters in
    words); ``n_symbols``; ``n_dup_lines`` (lines with a word that equal an
    earlier line); ``n_repeat_words`` (words in three-word windows that the
    text has twice or more); ``class_distance`` and ``word_distance``, 0 to 1;
    ``base_failed`` (under 50 words, or over half of them repeated) and
    ``kept`` (no rule broken).

    A null text has no words and fails.  A text is compared with the other texts
    of its language, so it can't vouch for itself; where these have few words,
    the closest other language counts too.  A text of null language takes the
    closest of the LANGUAGES largest.
    Repeated rows are judged alike.  Columns other than ``doc_id``, ``lang`` and
    ``text`` are not read.
    """

    def judge(batch: pa.RecordBatch, held: dict, own: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | _figures(batch.column(1), batch.column(2), held, own))

    return _with_references(_plain(documents), judge, _JUDGED)


def passing(documents: DataFrame) -> DataFrame:
    """The rows of documents that break no rule, with all their columns; odd input is judged as in ``judged``."""
    lang, text = documents.columns.index("lang"), documents.columns.index("text")

    def keep(batch: pa.RecordBatch, held: dict, own: dict) -> pa.RecordBatch:
        return batch.filter(pa.array(_figures(batch.column(lang), batch.column(text), held, own)["kept"]))

    return _with_references(documents, keep, documents.schema)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over the ``documents`` table."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
