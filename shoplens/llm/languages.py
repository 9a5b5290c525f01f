"""Language identification by n-gram filters with one bit per language.

Each language's frequent n-grams go into a Bloom filter. The filters are laid
side by side: a slot holds a bit for every language, so combining an n-gram's
few slots tells at once all languages that have it. A text's language is the
one whose filter holds most of its n-grams, after taking off the share that a
filter of that fill claims by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text_batches import chunks, lower_ascii, mix, seeded

NGRAM = 4
PROBES = 3
UNDETERMINED = "und"


def ngrams(data: np.ndarray) -> np.ndarray:
    """The bytes from each place on, packed into one number; short at the end."""
    padded = np.concatenate([data, np.zeros(NGRAM, np.uint8)])
    grams = np.zeros(len(data), np.uint32)
    for k in range(NGRAM):
        grams |= padded[k : k + len(data)].astype(np.uint32) << np.uint32(8 * k)
    return grams


@dataclass
class NgramFilters:
    """Bloom filters of several languages, sliced by bit: word w of a slot has languages 64w on."""

    languages: list[str]
    slots: np.ndarray  # (slots, words) of unsigned 64-bit
    mistakes: np.ndarray  # by language, the chance that its filter claims a foreign n-gram

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> NgramFilters:
        languages = sorted(grams)
        most = max([len(x) for x in grams.values()], default=1)
        size = 1 << int(np.ceil(np.log2(max(1024, 8 * most))))
        slots = np.zeros((size, -(-len(languages) // 64) or 1), np.uint64)
        mistakes = np.zeros(len(languages))
        for k, name in enumerate(languages):
            bit = np.uint64(1 << (k % 64))
            for at in cls._places(grams[name], size):
                slots[at, k // 64] |= bit
            mistakes[k] = np.mean(slots[:, k // 64] & bit != 0) ** PROBES
        return cls(languages, slots, mistakes)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        hashed = mix(grams.astype(np.uint64) + seeded(1, 5)[0])
        for k in range(PROBES):
            yield ((hashed >> np.uint64(20 * k)) & np.uint64(size - 1)).astype(np.int64)

    def holders(self, grams: np.ndarray, word: int = 0) -> np.ndarray:
        """For each n-gram, the bits of all languages (of one word) whose filters hold it."""
        column = self.slots[:, word]
        found = None
        for at in self._places(grams, len(self.slots)):
            found = column[at] if found is None else found & column[at]
        return found

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's likeliest language (its place in the list) and that one's share of the evidence."""
        rows = len(offsets) - 1
        inner = np.maximum(np.diff(offsets) - NGRAM + 1, 0)  # n-grams that lie wholly in a row
        grams = ngrams(lower_ascii(data))
        held = np.zeros((len(self.languages), rows))
        for word in range(self.slots.shape[1]):
            masks = self.holders(grams, word)
            for k in range(64 * word, min(len(self.languages), 64 * word + 64)):
                bits = (masks >> np.uint64(k % 64)).astype(np.uint8) & 1
                sums = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])
                held[k] = sums[offsets[:-1] + inner] - sums[offsets[:-1]]
        real = (held - inner * self.mistakes[:, None]) / (1 - np.minimum(self.mistakes[:, None], 0.99))
        real = np.maximum(real, 0) + 1e-9
        best = real.argmax(axis=0)
        return best, real[best, np.arange(rows)] / real.sum(axis=0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's n-grams by language with the number of texts or chunks that have them."""
    for batch in batches:
        names = np.array(batch["lang"].to_pylist(), object)
        for first, end, data, offsets in chunks(batch["text"]):
            grams = ngrams(lower_ascii(data))
            row = np.repeat(np.arange(end - first), np.diff(offsets))
            whole = np.arange(len(data)) + NGRAM <= offsets[1:][row]
            for name in set(names[first:end]):
                found, n = np.unique(grams[whole & (names[first:end] == name)[row]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def learn(examples: DataFrame, texts: int = 2000, grams: int = 20_000) -> NgramFilters:
    """Filters of each language's most frequent n-grams.

    ``examples`` has text and lang; rows where either is NULL teach nothing.
    Learning takes a fixed pseudo-random sample of at most ``texts`` texts a
    language, and keeps ``grams`` n-grams of each, the only data that reaches
    the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", "text")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts)
        .select("lang", "text")
    )
    counts = sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= grams).toPandas()
    return NgramFilters.build({k: x["gram"].to_numpy(np.uint32) for k, x in top.groupby("lang")})


def identify(documents: DataFrame, filters: NgramFilters) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score.

    ``documents`` has doc_id and text; other columns are ignored. A text that
    is NULL or has no letter gets ``und`` and score 0, as does every text if
    no language was learned. Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNDETERMINED], object)
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
            if filters.languages:
                for first, end, data, offsets in chunks(batch["text"]):
                    best[first:end], score[first:end] = filters.predict(data, offsets)
            best[~letters], score[~letters] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
