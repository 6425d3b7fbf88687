"""Words, lines and shingles of Arrow text columns as NumPy arrays.

A word is a run of bytes other than ASCII white space.  Texts are handled in
chunks of a few megabytes whatever the size of an Arrow batch; a longer text
is a chunk of its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SHINGLE_WORDS = 5

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20260101)
_OF_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_OF_PLACE = _RANDOM.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is many times faster than the hash table of ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, row after the last, bytes, byte bounds of each row).

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def runs(inside: np.ndarray, bounds: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, cut at row bounds and before ``cuts``, and each row's range of runs."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1] if cuts is None else np.concatenate([bounds[1:-1], cuts])
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    up, down = _powers(_BASE, _SEGMENT), _powers(pow(_BASE, -1, 2**64), _SEGMENT)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        scale = up[: high - low] if high - low <= _SEGMENT else _powers(_BASE, high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_OF_BYTE[data[low:high]] * scale, out=total[1:])
        out[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mixed(out + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's five-word shingles, repeats included, and each row's range of them.

    A row of one to four words has one shingle, the whole sequence.
    """
    n = len(words)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total[: max(0, n - k)] += words[k:] * _OF_PLACE[k]
    counts = np.diff(bounds)
    whole = np.maximum(counts - SHINGLE_WORDS + 1, 0)
    keep = np.ones(n, bool)
    for k in range(1, SHINGLE_WORDS):
        keep[bounds[1:][counts >= k] - k] = False
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        at = bounds[row]
        total[at] = np.sum(words[at : bounds[row + 1]] * _OF_PLACE[: counts[row]], dtype=np.uint64) + np.uint64(counts[row])
        keep[at] = True
        whole[row] = 1
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(whole)])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its lower-cased five-word shingles."""
    for _, _, data, bounds in chunks(texts):
        data = LOWER[data]
        starts, ends, rows = runs(~IS_SPACE[data], bounds)
        found, at = shingles(hashes(data, starts, ends), rows)
        for low, high in zip(at[:-1], at[1:]):
            yield distinct(found[low:high])
