"""Token ids of a corpus as flat binary files.

A part has two files: the ids as unsigned integers without any header (16 bits
where the vocabulary allows, else 32), and a row of three 64-bit integers per
document: its id and the range of its tokens in the part.  Parts are in the
order of ``doc_id``.  Each part's base, the number of tokens before it, is a
prefix sum over the parts' sizes, so a token's place in the whole corpus is
known without reading another part.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineworks.llm.byte_words import IS_SPACE, LOWER, chunks, hashes, runs
from lineworks.llm.shared_files import new_file, open_file
from lineworks.session import scratch_path

END_ID = 2
#: Stands for a null document id in the files.
NO_ID = -(2**63)
#: Distinct words whose ids a Python worker keeps, some 30 bytes each; beyond them it starts anew.
KNOWN_PIECES = 1_000_000
READ_IDS = 1 << 21

_WRITTEN = "ids string, docs string, width long, n_docs long, n_tokens long"
_READ = "doc_id long, start long, n_tokens long, ids binary"


class WordEncoder:
    """Encodes texts, each distinct word once.

    For tokenizers that ignore case, and that split at white space and between
    a letter and a following comma or full stop; a piece's ids then don't
    depend on its neighbours.  Pieces are known by a 64-bit hash.

    Functions sent to executors by value get new globals in every task, so the
    known pieces live in a module of the Python worker's own and serve its
    later tasks too.
    """

    def __init__(self, vocabulary: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.store = sys.modules.setdefault("_encoded_pieces", types.ModuleType("_encoded_pieces"))
        self.end_id = end_id
        if getattr(self.store, "of", None) != (hash(vocabulary), end_id):
            self.store.of = hash(vocabulary), end_id
            self._forget()

    def _forget(self) -> None:
        """Start with the end id alone, at the first place of the pool of ids."""
        self.store.keys, self.store.pool = np.zeros(0, np.uint64), np.array([self.end_id], np.uint32)
        self.store.first, self.store.count = np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def _places(self, keys: np.ndarray, piece: Callable[[int], str]) -> np.ndarray:
        """Where the store has each of the sorted keys; ``piece`` gives the text of one that it lacks."""
        store = self.store
        at = np.searchsorted(store.keys, keys)
        new = np.flatnonzero(np.append(store.keys, np.uint64(0))[at] != keys) if len(store.keys) else np.arange(len(keys))
        if not len(new):
            return at
        if len(store.keys) and len(store.keys) + len(new) > KNOWN_PIECES:
            self._forget()
            return self._places(keys, piece)
        found = [e.ids for e in self.tokenizer.encode_batch_fast([piece(i) for i in new.tolist()], add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.uint32, len(found))
        first = len(store.pool) + np.cumsum(count) - count
        store.pool = np.append(store.pool, np.fromiter(chain.from_iterable(found), np.uint32))
        store.keys, store.count = np.insert(store.keys, at[new], keys[new]), np.insert(store.count, at[new], count)
        store.first = np.insert(store.first, at[new], first.astype(np.uint32))
        return np.searchsorted(store.keys, keys)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive texts, the end id after each, and the number of ids of each text."""
        for _, _, data, bounds in chunks(texts):
            # Lower-casing first leaves fewer pieces, but could make the string of a special token.
            if not np.any((data[:-1] == ord("<")) & (data[1:] == ord("|"))):
                data = LOWER[data]
            marks = np.flatnonzero((data == ord(",")) | (data == ord(".")))
            marks = marks[marks >= 2]
            before = data[marks - 1]
            accented = (data[marks - 2] == 0xC3) & (before != 0x97) & (before != 0xB7)
            starts, ends, rows = runs(~IS_SPACE[data], bounds, marks[(before >= 97) & (before <= 122) | accented])
            keys, example, which = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
            at = self._places(keys, lambda i: data[starts[example[i]] : ends[example[i]]].tobytes().decode())
            first = np.insert(self.store.first[at][which].astype(np.int64), rows[1:], 0)
            count = np.insert(self.store.count[at][which].astype(np.int64), rows[1:], 1)
            total = np.cumsum(count)
            ids = self.store.pool[np.repeat(first - total + count, count) + np.arange(total[-1])]
            yield ids, np.diff(total[rows[1:] + np.arange(len(rows) - 1)], prepend=0)


def read_vocabulary(tokenizer_file: str) -> str:
    """The contents of a tokenizer's file; a tokenizer that tells upper from lower case is an error."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_str(vocabulary)
    if tokenizer.encode("Ab").ids != tokenizer.encode("ab").ids:
        raise ValueError(f"{tokenizer_file} tells upper from lower case")
    return vocabulary


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode documents and write their ids below ``folder``, which all executors share.

    Every document is followed by ``end_id``.  A null or empty text gives the
    end id alone.  Null document ids come first; rows that repeat an id are
    written one after the other, in the order of a hash of their text.  Only
    ``doc_id`` and ``text`` are read.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    width = 2 if max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1) <= 2**16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = WordEncoder(vocabulary, end_id), np.dtype(f"<u{width}")
        ids, rows, total = None, [], 0
        for batch in batches:
            names = batch.column(0).fill_null(NO_ID).to_numpy()
            for found, counts in encoder.encode(batch.column(1)):
                if ids is None:
                    ids_path, ids = new_file(folder, ".ids")
                ids.write(found.astype(kind).tobytes())
                ends = total + np.cumsum(counts)
                rows.append(np.stack([names[: len(counts)], ends - counts, ends], axis=1))
                names, total = names[len(counts) :], int(ends[-1])
        if ids is not None:
            ids.close()
            docs_path, docs = new_file(folder, ".docs")
            docs.write(np.concatenate(rows).astype("<i8").tobytes())
            docs.close()
            values = ids_path, docs_path, width, sum(map(len, rows)), total
            yield pa.RecordBatch.from_pylist([dict(zip(("ids", "docs", "width", "n_docs", "n_tokens"), values))])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = ["doc_id", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # One row per part, so the driver holds as many rows as there are tasks; tasks return in the order of their ranges.
    parts = [tuple(x) for x in rows.mapInArrow(write, _WRITTEN).collect()]
    bases = accumulate((x[-1] for x in parts), initial=0)
    table = documents.sparkSession.createDataFrame([(i, base, *x) for i, (base, x) in enumerate(zip(bases, parts))], f"part int, base long, {_WRITTEN}")
    table.coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_token_files``.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` (with the end id) and ``ids`` (little-endian unsigned 32-bit
    integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            with open_file(part["docs"]) as docs, open_file(part["ids"]) as ids:
                table = np.frombuffer(docs.read(), "<i8").reshape(-1, 3)
                first = 0
                while first < len(table):
                    last = max(first + 1, int(np.searchsorted(table[:, 2], table[first, 1] + READ_IDS, "right")))
                    low, high = int(table[first, 1]), int(table[last - 1, 2])
                    ids.seek(low * part["width"])
                    found = np.frombuffer(ids.read((high - low) * part["width"]), f"<u{part['width']}").astype("<u4")
                    bounds = np.append(table[first:last, 1], high) - low
                    payload = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(bounds * 4), pa.py_buffer(found)])
                    names = pa.array(table[first:last, 0], mask=table[first:last, 0] == NO_ID)
                    counts = pa.array(np.diff(bounds))
                    columns = [names, pa.array(table[first:last, 1] + part["base"]), counts, payload.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartitionByRange(max(1, parts.count()), "part").mapInArrow(read, _READ)


def encoded(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents to new token files and describe them as read back.

    Returns ``doc_id, start, n_tokens, ids_crc32``.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "tokens")
    write_token_files(documents, folder, tokenizer_file)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the ``documents`` table; the tokenizer is in the folder that TOKENIZER_DIR names."""
    return encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
