"""Vectorised work on Arrow batches of text: flat bytes, words and fast hashes.

A batch's strings are one byte buffer with row offsets, so numpy handles all
of them at once. Work goes through chunks of half a megabyte (a longer text is
a chunk of its own), which bounds a task's memory by its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes taken at once; hashes and counts of a chunk take some forty times as much memory.
CHUNK_BYTES = 500_000
BATCH_OPTION = "spark.sql.execution.arrow.maxRecordsPerBatch"
_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Hand Python functions ``most`` rows at a time, or fewer if the session says so.

    A batch is held by Spark and by Python at once, so with long texts the
    usual ten thousand rows take much of an executor's memory. Results must be
    written before this ends.
    """
    before = spark.conf.get(BATCH_OPTION)
    if not 0 < int(before) <= most:
        spark.conf.set(BATCH_OPTION, str(most))
    try:
        yield
    finally:
        spark.conf.set(BATCH_OPTION, before)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a one-to-one map, the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeded(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(_GOLDEN))


_BYTE_VALUES = seeded(256, 1)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets): UTF-8 bytes of some rows, nulls as empty.

    A chunk has ``size`` bytes at most, unless one text has more.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


class Substrings:
    """Hashes of any substrings of a byte buffer, each in constant time.

    Equal strings always have equal hashes. Different ones share a 64-bit hash
    by chance only.
    """

    def __init__(self, data: np.ndarray):
        size = max(len(data) + 1, CHUNK_BYTES + 1)
        self._powers, self._inverse = _powers(1 << (size - 1).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


#: Bytes that stand between words of letters and digits: all other ASCII ones.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each row's first word.

    Words are runs without bytes flagged in ``between``, which is ASCII white
    space unless given. The third array has one more entry than there are rows.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # a row's edge cuts a word that touches it on both sides
    cuts = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def join_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's words joined by one space: the bytes, the words' new starts, the rows' offsets."""
    size = ends - starts + 1
    last = first[1:][np.diff(first) > 0] - 1
    size[last] -= 1
    edges = np.concatenate([[0], np.cumsum(size)])
    joined = np.full(edges[-1], 0x20, np.uint8)
    length = ends - starts
    shift = np.cumsum(length) - length  # from a word's letters to those of all words before it
    letters = np.arange(int(length.sum()))
    joined[letters + np.repeat(edges[:-1] - shift, length)] = data[letters + np.repeat(starts - shift, length)]
    return joined, edges[:-1], edges[first]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; all others stay."""
    return _LOWER[data]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's set of word shingles as sorted distinct 64-bit hashes.

    Words are lower-cased in ASCII. A row of fewer words than ``size`` has one
    shingle, its whole sequence; a row without words has none.
    """
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets)
    hashes = Substrings(data).hashes(starts, ends)
    factors = seeded(size, 2) | np.uint64(1)
    runs = max(0, len(hashes) - size + 1)
    combined = np.zeros(runs, np.uint64)
    for k in range(size):
        combined += hashes[k : k + runs] * factors[k]
    combined = mix(combined)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(combined[a : b - size + 1]))
        elif b > a:
            short = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
