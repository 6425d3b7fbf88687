"""Numbered lines of text files of any size.

Spark cuts a large file into blocks that different tasks read.  Each task
numbers the lines of its block and adds up their bytes; sums over the earlier
blocks of the file then turn these into line numbers and byte offsets in the
file.  Files are cut at LF, so a stretch without one must fit in a task's memory,
and lone CRs inside it end lines as well.

Compressed files can't be cut; :func:`lineworks.sources.files.read_line_batches`
reads them whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.content import compression_of
from lineworks.session import materialize
from lineworks.sources.files import decoded_path, path_below

# Ship these functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMBERED = "path string, block long, file_size long, line_no long, offset long, after long, value binary"
_MARK_BYTES = 3


def _in_block(values: np.ndarray, first: np.ndarray, before: int) -> np.ndarray:
    """Sums of the values before each row, restarting where ``first`` is set; ``before`` was summed up earlier."""
    total = np.cumsum(values) - values
    starts = np.flatnonzero(first)
    base = np.full(len(values), -before)
    base[starts[0] if len(starts) else len(values) :] = np.repeat(total[starts], np.diff(np.append(starts, len(values))))
    return total - base


def _lines_of(records: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lines of LF-terminated records, the record of each, and its bytes with terminator."""
    size = pc.binary_length(records).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    returns = pc.count_substring(records, b"\r").to_numpy(zero_copy_only=False)
    if not returns.any():
        return records, np.arange(len(records)), size
    lines, of, sizes = [], [], []
    for i, record in enumerate(records.to_pylist()):
        found = record.removesuffix(b"\r").split(b"\r") if returns[i] else [record]
        lines += found
        of += [i] * len(found)
        sizes += [len(x) + 1 for x in found]
        sizes[-1] += record.endswith(b"\r")
    return pa.array(lines, pa.binary()), np.array(of), np.array(sizes)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their number and offset in the block that the task reads them from."""
    last, line_no, offset = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lines, of, size = _lines_of(batch.column("value"))
        path, block, file_size = (batch.column(name).take(pa.array(of)) for name in ("path", "block", "file_size"))
        codes, starts = path.dictionary_encode().indices.to_numpy(), block.to_numpy()
        first = np.append(last != (path[0], block[0]), (codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1]))
        ones = np.ones(len(size), np.int64)
        numbers, offsets = _in_block(ones, first, line_no), _in_block(size, first, offset)
        last, line_no, offset = (path[-1], block[-1]), int(numbers[-1]) + 1, int(offsets[-1] + size[-1])
        columns = [path, block, file_size, pa.array(numbers), pa.array(offsets), pa.array(offsets + size), lines]
        yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _NUMBERED.split(", ")])


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, line_no, offset, value)`` for every line of the plain text files below a folder.

    ``line_no`` counts from zero; ``offset`` is the position of the line's
    first byte in the file, where a byte-order mark counts too.  Lines end at
    LF, CRLF or a lone CR.  Paths start with ``folder`` as given.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    records = raw.where(compression_of("_metadata.file_path").isNull()).select(
        decoded_path().alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), F.col("value").cast("binary").alias("value"),
    )
    lines = materialize(records.mapInArrow(_numbered, _NUMBERED), "numbered-lines")

    blocks = lines.groupBy("path", "block", "file_size").agg((F.max("line_no") + 1).alias("lines"), F.max("after").alias("bytes"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    # The reader drops a byte-order mark and counts an end for a last line without one.
    mark = F.when(F.col("file_size") - F.sum("bytes").over(whole) >= _MARK_BYTES - 1, _MARK_BYTES).otherwise(0)
    sums = blocks.select(
        "path", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        (F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) + mark).alias("bytes_before"),
    )
    # One row per block: broadcast, so that the lines of a block aren't gathered in one task.
    return lines.join(F.broadcast(sums), ["path", "block"]).select(
        path_below(spark, folder).alias("path"),
        (F.col("line_no") + F.col("lines_before")).alias("line_no"),
        (F.col("offset") + F.col("bytes_before")).alias("offset"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )
