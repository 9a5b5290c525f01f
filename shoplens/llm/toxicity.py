"""Toxicity scores of documents by sparse logistic regression on their word sequences.

Single words, pairs of neighbours and pairs with one word between them are
hashed into buckets. The weights are learned online by FTRL-proximal updates:
each bucket has its own learning rate, and a penalty keeps the weight of every
bucket at zero that doesn't earn its place. The few others fit into a small
table that every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text_batches import NOT_ALPHANUMERIC, Substrings, chunks, lower_ascii, mix, seeded, words

BUCKETS = 1 << 20
#: Labelled documents to learn from, at most.
EXAMPLES = 20_000
PASSES = 4


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and bucket of every word, pair and pair with a gap; a row may repeat a bucket."""
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets, NOT_ALPHANUMERIC)
    hashes = Substrings(data).hashes(starts, ends)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    rows, found = [row], [hashes]
    for gap, salt in zip((1, 2), seeded(2, 7)):
        whole = row[gap:] == row[:-gap]
        rows.append(row[gap:][whole])
        found.append(mix(hashes[:-gap] * (salt | np.uint64(1)) + hashes[gap:])[whole])
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class Ftrl:
    """Follow-the-regularised-leader: sums of gradients and of their squares by bucket."""

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    gradients: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    squares: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    bias: float = 0.0
    seen: float = 0.0

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.gradients[at]
        step = (self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / step, 0.0)

    def learn(self, found: np.ndarray, label: int) -> None:
        """Update with one document: its distinct buckets and whether it is toxic."""
        weights = self.weights(found)
        error = _chance(self.bias + weights.sum()) - label
        rates = (np.sqrt(self.squares[found] + error**2) - np.sqrt(self.squares[found])) / self.rate
        self.gradients[found] += error - rates * weights
        self.squares[found] += error**2
        self.seen += error**2
        self.bias -= self.rate * error / (self.smoothing + np.sqrt(self.seen))


def _chance(evidence: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(evidence, -40, 40)))


@dataclass
class ToxicWords:
    """The learned bias, and the buckets with a weight."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each row's chance of being toxic; a bucket counts once however often a row has it."""
        table = np.zeros(BUCKETS)
        table[self.buckets] = self.weights
        row, found = features(data, offsets)
        weighty = table[found] != 0
        pairs = np.unique(row[weighty] * BUCKETS + found[weighty])
        evidence = np.bincount(pairs // BUCKETS, table[pairs % BUCKETS], len(offsets) - 1)
        return _chance(self.bias + evidence)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in chunks(batch["text"]):
            row, found = features(data, offsets)
            pairs = np.unique(row * BUCKETS + found)
            edges = np.searchsorted(pairs // BUCKETS, np.arange(end - first + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array((pairs % BUCKETS).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["place"].slice(first, end - first), batch["toxic"].slice(first, end - first), lists],
                ["place", "toxic", "buckets"],
            )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [
        (bucket_list.values.to_numpy(), label)
        for batch in batches for bucket_list, label in zip(batch["buckets"], batch["toxic"].to_pylist())
    ]
    model = Ftrl()
    for _ in range(PASSES):
        for found, label in examples:
            model.learn(found, label)
    weights = model.weights(np.arange(BUCKETS))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), pa.array(np.append(weights[used], model.bias))], ["bucket", "weight"]
    )


def learn(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicWords:
    """Fit the weights to labelled documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and toxic (1 or 0;
    rows with NULLs teach nothing). At most ``examples`` labels are used, a
    fixed pseudo-random choice. Online learning takes one document after the
    other, so one task gets their buckets; the driver gets the weights only.
    Without any example every score is one half.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id", "toxic").limit(examples)
    )
    # the limit above bounds the broadcast side
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "place", "toxic")
    found = (
        known.mapInArrow(_examples, "place long, toxic int, buckets array<int>")
        .repartition(1).sortWithinPartitions("place", "toxic", "buckets")
        .mapInArrow(_train, "bucket long, weight double").toPandas()
    )
    bias = found.loc[found["bucket"] < 0, "weight"].sum()
    found = found[found["bucket"] >= 0]
    return ToxicWords(bias, found["bucket"].to_numpy(), found["weight"].to_numpy())


def score(documents: DataFrame, model: ToxicWords, text: str = "text") -> DataFrame:
    """The documents with a column ``toxicity`` from 0 to 1.

    Every row is kept and whole texts are scored; a NULL text counts as empty.
    A column named toxicity is replaced.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for first, end, data, offsets in chunks(pa.array(texts, pa.string())):
            out[first:end] = model.score(data, offsets)
        return pd.Series(out)

    return documents.withColumn("toxicity", scored(F.col(text)))
