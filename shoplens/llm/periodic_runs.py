"""Runs in texts: stretches of words that repeat with some period at least three times.

Short periods are found directly, by comparing the words with themselves some
places on. For longer ones, each power of two Q has a synchronising set:
places picked by the hashes of their contexts, the smallest of every window.
Equal stretches of text have equal picks, so a run with a period from Q to 2Q
holds a picked place that is followed, exactly one period later, by a picked
one with the same context. Such pairs propose the periods; chains of them,
extended word by word, are the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.text_batches import Substrings, chunks, join_words, mix, seeded, words

SHORTEST = 24
REPEATS = 3
#: Periods below this are found directly, the others by synchronising sets. A power of two.
SHORT_PERIODS = 8
_FACTOR = seeded(1, 12)[0] | np.uint64(1)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of contexts made of two parts."""
    return mix(left * _FACTOR + right)


def _least(starts: np.ndarray, ends: np.ndarray, period: np.ndarray | int) -> np.ndarray:
    return ends - starts >= np.maximum(SHORTEST, REPEATS * period)


def short_runs(ids: np.ndarray, period: int) -> Runs:
    """Stretches in which words ``period`` apart are equal, with no regard to smaller periods."""
    same = np.zeros(max(len(ids) - period, 0) + 2, np.int8)
    same[1:-1] = ids[period:] == ids[:-period]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2] + period
    long = _least(starts, ends, period)
    return starts[long], ends[long], np.full(long.sum(), period)


def synchronising_set(contexts: np.ndarray, window: int) -> np.ndarray:
    """Places whose context has the smallest hash in some window, the leftmost of equal ones.

    ``window`` is a power of two.
    """
    if len(contexts) < window:
        return np.zeros(0, np.int64)
    places = np.uint64((1 << len(contexts).bit_length()) - 1)
    least = contexts & ~places | np.arange(len(contexts), dtype=np.uint64)
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    picked = np.zeros(len(contexts), bool)
    picked[(least & places).astype(np.int64)] = True
    return np.flatnonzero(picked)


def _pairs(places: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each place with the next one of equal context; also all places that have such a partner."""
    keys = contexts[places]
    order = np.argsort(keys, kind="stable")
    equal = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    a, b = places[order[equal]], places[order[equal + 1]]
    return a, b, np.union1d(a, b)


def _extended(ids: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch around the given one that keeps the period."""
    while end < len(ids):
        ahead = ids[end : end + period]
        other = np.flatnonzero(ahead != ids[end - period : end - period + len(ahead)])
        if len(other):
            end += int(other[0])
            break
        end += len(ahead)
    while start > 0:
        back = ids[max(start - period, 0) : start]
        other = np.flatnonzero(back != ids[start - len(back) + period : start + period])
        if len(other):
            start -= len(back) - 1 - int(other[-1])
            break
        start -= len(back)
    return start, end


def _chains(ids: np.ndarray, a: np.ndarray, b: np.ndarray, scale: int, context: int) -> Iterator[tuple[int, int, int]]:
    """Runs through pairs of equal contexts whose distance is from ``scale`` to twice that."""
    period = b - a
    fitting = (period >= scale) & (period < 2 * scale)
    a, period = a[fitting], period[fitting]
    order = np.lexsort((a, period))
    a, period = a[order], period[order]
    new = np.ones(len(a), bool)
    new[1:] = (period[1:] != period[:-1]) | (np.diff(a) > context)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(a)) - 1 if len(a) else first
    starts, ends, period = a[first], a[last] + period[first] + context, period[first]
    # a run reaches less than a window beyond its outermost picks
    near = _least(starts - scale // 2, ends + scale // 2, period)
    for start, end, p in zip(starts[near].tolist(), ends[near].tolist(), period[near].tolist()):
        start, end = _extended(ids, start, end, p)
        if end - start >= max(SHORTEST, REPEATS * p):
            yield start, end, p


def find_runs(ids: np.ndarray, row_starts: np.ndarray) -> Runs:
    """All runs of a sequence of numbered words: start, end and smallest period, by start and period.

    ``ids`` holds several rows, parted by numbers that occur nowhere else;
    ``row_starts`` says where each row begins, with the total length at the end.
    """
    found = [short_runs(ids, p) for p in range(1, SHORT_PERIODS) if len(ids) > p]
    places = np.arange(len(ids))  # of the words still looked at
    kept, lengths = ids, np.diff(row_starts)
    hashes, scale = {1: ids}, SHORT_PERIODS
    while lengths.max(initial=0) >= REPEATS * scale:
        # rows too short for this scale and all later ones go
        long = lengths >= REPEATS * scale
        if not long.all():
            mask = np.repeat(long, lengths)
            kept, places, lengths = kept[mask], places[mask], lengths[long]
            hashes = {width: h[mask[: len(h)]] for width, h in hashes.items()}
        for width in (scale // 2, scale):
            while max(hashes) < width:
                half = max(hashes)
                h = hashes[half]
                hashes = {half: h, 2 * half: _joined(h[:-half], h[half:])}
        half, whole = hashes[scale // 2], hashes[scale]
        n = len(kept) - 3 * scale // 2 + 1
        contexts = _joined(whole[:n], half[scale : scale + n])
        a, b, repeated = _pairs(synchronising_set(contexts, scale // 2), contexts)
        runs = list(_chains(kept, a, b, scale, 3 * scale // 2))
        # a context must be as long as the period: the longer ones need longer contexts
        n = len(kept) - 2 * scale + 1
        repeated = repeated[repeated < n]
        if len(repeated):
            longer = np.zeros(n, np.uint64)
            longer[repeated] = _joined(whole[repeated], whole[repeated + scale])
            a, b, _ = _pairs(repeated, longer)
            runs += _chains(kept, a, b, scale, 2 * scale)
        if runs:
            start, end, period = np.array(runs).T
            found.append((places[start], places[end - 1] + 1, period))
        scale *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # a stretch found with several periods is a run of the smallest
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def runs_of_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and the text without the repeats."""
    starts, ends, first = words(data, offsets)
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    row_starts = first + np.arange(rows + 1)  # a mark after each row
    ids = np.empty(row_starts[-1], np.uint64)
    ids[np.arange(len(starts)) + row] = Substrings(data).hashes(starts, ends)
    ids[row_starts[1:] - 1] = seeded(rows, 13)
    start, end, period = find_runs(ids, row_starts)

    home = np.searchsorted(row_starts, start, side="right") - 1
    edges = np.searchsorted(home, np.arange(rows + 1)).astype(np.int32)
    columns = [pa.array(x.astype(np.int64)) for x in (start - row_starts[home], end - start, period)]
    runs = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))

    repeats = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.flatnonzero(np.cumsum(repeats)[np.arange(len(starts)) + row] == 0)
    text, _, text_offsets = join_words(data, starts[kept], ends[kept], np.searchsorted(kept, first))
    buffers = [None, pa.py_buffer(text_offsets.astype(np.int64)), pa.py_buffer(text)]
    return runs, pa.Array.from_buffers(pa.large_string(), rows, buffers).cast(pa.string())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text with one period left of each.

    A run is a longest stretch of words with some smallest period that has at
    least ``SHORTEST`` words and ``REPEATS`` periods. Words are parted by ASCII
    white space. ``documents`` has doc_id and text; other columns are ignored.
    Returns doc_id, ``runs`` (start, length and period in words, by start and period)
    and ``collapsed``: the words that no run contains after its first period,
    joined by one space. NULL and empty texts have no runs and collapse to an
    empty text. Repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch["text"]):
                columns = [batch["doc_id"].slice(first, end - first), *runs_of_rows(data, offsets)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
