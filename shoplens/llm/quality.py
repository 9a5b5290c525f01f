"""Quality scores of documents from statistics of their text.

A gradient-boosted classifier learns from labelled documents how counts of
letters, marks, words, repeats and lines go with quality, and then scores
every text without shuffling it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.boosted_trees import BoostedTrees, fit
from shoplens.llm.text_batches import Substrings, chunks, words

#: Labelled documents to learn from, at most.
EXAMPLES = 20_000
#: Bytes and rows taken at once; the numbers of a chunk take some forty times its bytes.
CHUNK_BYTES, ROWS = 250_000, 500


def _kinds() -> np.ndarray:
    """Byte classes: a row of 256 flags for each."""
    b = np.arange(256)
    chars = [chr(x) for x in range(128)] + [""] * 128
    is_ = lambda test: np.array([bool(x) and test(x) for x in chars])
    return np.stack([
        is_(str.isupper), is_(str.islower), is_(str.isdigit), b >= 128, b == 10, is_(str.isspace),
        is_(lambda x: x in ".,;:"), is_(lambda x: x in "!?"), is_(lambda x: x in "#$%&*@^~+=<>\\"),
        is_(lambda x: x in "|/_-"), is_(lambda x: x in "\"'()[]{}"),
    ])


_KINDS = _kinds()
COLUMNS = len(_KINDS) + 12


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row's run of hashes, how many are distinct and how often the commonest occurs."""
    distinct, most = np.zeros(len(first) - 1), np.zeros(len(first) - 1)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            some = np.sort(hashes[a:b])
            edges = np.flatnonzero(some[1:] != some[:-1])
            distinct[i] = len(edges) + 1
            most[i] = np.diff(edges, prepend=-1, append=b - a - 1).max()
    return distinct, most


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of numbers for each text of a chunk; empty texts have zeros."""
    size = np.diff(offsets)
    per = np.maximum(size, 1)
    shares = [_sums(kind[data], offsets) / per for kind in _KINDS]
    starts, ends, first = words(data, offsets)
    n = np.diff(first)
    hashes = Substrings(data).hashes(starts, ends)
    distinct, most = _repeats(hashes, first)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    again[first[:-1][first[:-1] < len(again)]] = False
    double = np.concatenate([data[1:] == data[:-1], [False]]) & (_KINDS[7] | _KINDS[8] | _KINDS[9])[data]
    upper = _KINDS[0][data[starts]] & _KINDS[0][data[np.maximum(ends - 1, starts)]] if len(starts) else np.zeros(0, bool)
    marked = ~(_KINDS[0] | _KINDS[1] | _KINDS[3])[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    length = ends - starts
    lines = _sums(data == 10, offsets) + 1
    words_per = np.maximum(n, 1)
    more = [
        np.log1p(size), np.log1p(n), _sums(length, first) / words_per,
        np.sqrt(np.maximum(_sums(length**2, first) / words_per - (_sums(length, first) / words_per) ** 2, 0)),
        distinct / words_per, distinct / np.sqrt(words_per), most / words_per, _sums(again, first) / words_per,
        _sums(double, offsets) / per, _sums(upper, first) / words_per, _sums(marked, first) / words_per, n / lines,
    ]
    return np.stack([*shares, *more], axis=1)


def learn(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> BoostedTrees:
    """Fit the classifier to labelled documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and quality (1
    good, 0 bad; rows with NULLs teach nothing). At most ``examples`` labels
    are used, a fixed pseudo-random choice; their texts' statistics, some
    hundred bytes each, are all that reaches the driver.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(examples)
    )
    # the limit above bounds the broadcast side
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch["text"], CHUNK_BYTES):
                rows = statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(rows), pa.list_(pa.float64())), batch["quality"].slice(first, end - first), batch["doc_id"].slice(first, end - first)],
                    ["row", "quality", "doc_id"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = known.select("text", F.col("quality").cast("int"), "doc_id").mapInArrow(run, f"row array<double>, quality int, doc_id {kind}").toPandas()
    found = found.assign(order=[tuple(x) for x in found["row"]]).sort_values(["doc_id", "quality", "order"])
    rows = np.array(found["row"].tolist(), float).reshape(-1, COLUMNS)
    return fit(rows, found["quality"].to_numpy(float))


def scores(texts: pd.Series, model: BoostedTrees) -> np.ndarray:
    """The texts' scores, worked out for a few at a time."""
    out = np.zeros(len(texts))
    for at in range(0, len(texts), ROWS):
        some = pa.array(texts.iloc[at : at + ROWS], pa.string())
        for first, end, data, offsets in chunks(some, CHUNK_BYTES):
            out[at + first : at + end] = model.score(statistics(data, offsets))
    return out


def score(documents: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """The documents with a column ``quality_score`` from 0 to 1, higher for better.

    Every row is kept and whole texts are scored; a NULL text counts as empty
    and is scored as such. A column named quality_score is replaced.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(texts, model))

    return documents.withColumn("quality_score", scored(F.col(text)))
