"""Turning stored file bytes into text.

Spark has no built-in expression that inflates gzip, bzip2 or zlib bytes, so
decompression is an Arrow UDF.  It only receives the bytes of compressed
files: plain files are passed as NULL and keep their bytes on the JVM side.
A batch can hold thousands of files, so results go back a few megabytes at a
time.  Everything after decompression (byte-order mark, UTF-8 repair,
line splitting) is built-in expressions.
"""

from __future__ import annotations

import bz2
import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from lineworks.functions.text import col_of

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None
if cloudpickle is not None:
    # Ship these functions by value, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compression formats recognised by file extension.
COMPRESSED_EXTENSIONS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "zlib"}

BOM = bytes.fromhex("EFBBBF")

#: Bytes of files whose results go back to Spark together.
PIECE_BYTES = 4 << 20


def compression_of(path: str | Column) -> Column:
    """The compression format implied by the path's extension, or NULL."""
    path = col_of(path)
    out = F.lit(None).cast("string")
    for ext, fmt in COMPRESSED_EXTENSIONS.items():
        out = F.when(path.endswith(ext), F.lit(fmt)).otherwise(out)
    return out


def _inflate_one(fmt: str | None, data: bytes | None) -> bytes | None:
    if fmt is None or data is None:
        return None
    if fmt == "gzip":
        # wbits 16+MAX_WBITS reads a gzip member; loop for concatenated members.
        return _inflate_members(data, 16 + zlib.MAX_WBITS)
    if fmt == "zlib":
        return _inflate_members(data, zlib.MAX_WBITS)
    if fmt == "bzip2":
        return bz2.decompress(data)
    raise ValueError(f"unknown compression format {fmt!r}")


def _inflate_members(data: bytes, wbits: int) -> bytes:
    out = []
    while data:
        d = zlib.decompressobj(wbits)
        out.append(d.decompress(data))
        out.append(d.flush())
        data = d.unused_data
    return b"".join(out)


@arrow_udf(BinaryType())
def _inflate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for formats, contents in batches:
        out, size = [], 0
        for fmt, data in zip(formats, contents):
            out.append(_inflate_one(fmt.as_py(), data.as_py()))
            size += len(out[-1] or b"")
            if size >= PIECE_BYTES:
                yield pa.array(out, pa.binary())
                out, size = [], 0
        yield pa.array(out, pa.binary())


# Keeps the optimizer from copying the step into every expression that reads its result.
_inflate = _inflate.asNondeterministic()


def decompressed(path: str | Column, content: str | Column) -> Column:
    """The file's bytes after decompression chosen by its extension."""
    path, content = col_of(path), col_of(content)
    fmt = compression_of(path)
    inflated = _inflate(fmt, F.when(fmt.isNotNull(), content))
    return F.when(fmt.isNull(), content).otherwise(inflated)


def has_bom(raw: str | Column) -> Column:
    """True when the bytes start with the UTF-8 byte-order mark."""
    return F.substring(col_of(raw), 1, 3) == F.lit(BOM)


def decoded_text(raw: str | Column) -> Column:
    """UTF-8 text of raw bytes: a leading byte-order mark dropped and every
    invalid sequence replaced by U+FFFD."""
    raw = col_of(raw)
    body = F.when(has_bom(raw), raw.substr(F.lit(4), F.lit(2147483647))).otherwise(raw)
    return F.make_valid_utf8(body.cast("string"))


_LINE_END = re.compile(rb"\r\n|\r|\n")


def _line_starts_one(data: pa.Buffer | None) -> np.ndarray | None:
    if data is None:
        return None
    codes = np.frombuffer(data, np.uint8)
    ends = codes == 10
    # A CR ends a line unless an LF follows, which then does.
    ends |= (codes == 13) & ~np.append(ends[1:], False)
    starts = np.append(3 if codes[:3].tobytes() == BOM else 0, np.flatnonzero(ends) + 1)
    return starts[starts < len(codes)]


@arrow_udf(ArrayType(LongType()))
def line_offsets(raw: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Byte offset of every line start in the raw (decompressed) bytes.

    Offsets count a leading byte-order mark and the bytes of every line
    terminator; they index the same lines as ``split_lines(decoded_text)``
    because UTF-8 repair never creates or removes CR or LF bytes.
    """
    for files in raw:
        out, size = [], 0
        for data in files:
            data = data.as_buffer()
            out.append(_line_starts_one(data))
            size += data.size if data else 0
            if size >= PIECE_BYTES:
                yield pa.array(out, pa.list_(pa.int64()))
                out, size = [], 0
        yield pa.array(out, pa.list_(pa.int64()))


def _utf8_problems_one(data: bytes | None) -> dict | None:
    if data is None:
        return None
    try:
        data.decode("utf-8")
        return None
    except UnicodeDecodeError as err:
        first = err.start
    bad_lines = 0
    for line in _LINE_END.split(data):
        try:
            line.decode("utf-8")
        except UnicodeDecodeError:
            bad_lines += 1
    return {"first_bad_offset": first, "n_bad_lines": bad_lines}


@pandas_udf(StructType([StructField("first_bad_offset", LongType()), StructField("n_bad_lines", LongType())]))
def utf8_problems(raw: pd.Series) -> pd.DataFrame:
    """First invalid byte position and number of lines holding invalid UTF-8.

    Returns a NULL struct for valid input.  Callers pass only the bytes that
    ``is_valid_utf8`` rejected, so valid files never cross into Python.
    """
    rows = [_utf8_problems_one(d) for d in raw]
    return pd.DataFrame(
        {
            "first_bad_offset": [r["first_bad_offset"] if r else None for r in rows],
            "n_bad_lines": [r["n_bad_lines"] if r else None for r in rows],
        }
    )
