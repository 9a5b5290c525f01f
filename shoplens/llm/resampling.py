"""Drawing documents that resemble a target text, by importance resampling.

Texts are bags of hashed word n-grams. A bucket's gain says how much more
frequent it is in the target than in the corpus. Documents are drawn without
replacement, with a chance that grows with the mean gain of their features:
each gets its weight plus a fixed pseudo-random (Gumbel) number, and the
highest sums win.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.span_crc import crc32_spans
from shoplens.llm.text_batches import NOT_ALPHANUMERIC, chunks, join_words, lower_ascii, words
from shoplens.sources.tables import keep


def features(
    data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the features' buckets, and each row's first feature (one more at the end)."""
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets, NOT_ALPHANUMERIC)
    if longest > 1:
        length = ends - starts
        data, starts, _ = join_words(data, starts, ends, first)
        ends = starts + length
    left = np.diff(first)
    for n in range(1, longest + 1):
        row = np.repeat(np.arange(len(left)), left)
        word = np.arange(len(starts))[first[row] + np.arange(len(row)) - (np.cumsum(left) - left)[row]]
        yield (
            crc32_spans(data, starts[word], ends[word + n - 1]) % np.uint32(buckets),
            np.concatenate([[0], np.cumsum(left)]),
        )
        left = np.maximum(left - 1, 0)


def _counter(longest: int, buckets: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"]):
                for found, _ in features(data, offsets, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return count


def count_features(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How often each bucket occurs in all whole texts; NULL texts have no features."""
    counts = texts.select("text").mapInArrow(_counter(longest, buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row a bucket at most
        total[r.bucket] = r.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares in the target and the corpus, in thousandths."""
    size = len(corpus)
    ratio = (target + 1) * float(corpus.sum() + size) / ((corpus + 1) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """The documents' doc_id, n_words, n_features and weight: the floored mean gain of their features.

    A text without features, also an empty or NULL one, weighs 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in chunks(batch["text"]):
                total = np.zeros((3, end - begin), np.int64)
                for size, (found, first) in enumerate(features(data, offsets, longest, len(gain)), 1):
                    sums = np.concatenate([[0], np.cumsum(gain[found])])
                    n = np.diff(first)
                    if size == 1:
                        total[0] = n
                    total[1] += n
                    total[2] += np.diff(sums[first])
                weight = total[2] // np.maximum(total[1], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, end - begin), *map(pa.array, total[:2]), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 20,
    longest: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents, those like the target texts more often.

    Returns every document's doc_id, n_words, n_features, weight, score and
    rank. Only documents of at least ``shortest`` words are drawn; the rank
    counts from 1 by falling score, equal scores by doc_id, and is NULL for a
    document that isn't drawn. Repeated rows are documents of their own. Other
    columns are ignored.
    """
    gain = gains(count_features(documents, longest, buckets), count_features(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = keep(
        weigh(documents, gain, longest)
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    )
    enough = F.col("n_words") >= shortest
    # scores are whole numbers in a narrow range: places follow from how many documents have each
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where(enough).groupBy("score").count().select(
        "score", F.coalesce(F.sum("count").over(better), F.lit(0)).alias("before"), F.sum("count").over(Window.partitionBy()).alias("all")
    )
    equal = Window.partitionBy("score", enough).orderBy("doc_id")
    place = F.when(enough, F.col("before") + F.row_number().over(equal))
    drawn = F.floor(F.col("all") * percent / 100)
    return scored.join(levels, "score", "left").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank")
    )
