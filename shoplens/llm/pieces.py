"""SentencePiece encoding and decoding of merge-type vocabularies.

Text is cut into characters, and an agenda holds every adjacent pair that
forms a known piece, best score first (leftmost among equals). The best pair
is merged and its new neighbours join the agenda, until no pair is left.
Characters without a piece fall back to their bytes. Pieces never span a
space inside, so each word is encoded once and remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.word_cache import WordCache

SPACE = "▁"
#: Whole texts of each Arrow batch that are also encoded with the sentencepiece library.
CHECKED_PER_BATCH = 2
#: Words between runs of the space mark; a run goes with the word after it.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _merge_long(word: str, costs: dict[str, float]) -> list[str]:
    """Merge by an agenda kept as a heap, for words where a scan would be slow."""
    parts = list(word)
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = [(costs[a + b], i, a + b) for i, (a, b) in enumerate(zip(word, word[1:])) if a + b in costs]
    heapq.heapify(agenda)
    while agenda:
        _, i, pair = heapq.heappop(agenda)
        j = after[i]
        if not parts[i] or j >= n or parts[i] + parts[j] != pair:
            continue  # one of its parts has been merged since
        parts[i], parts[j] = pair, ""
        k = after[i] = after[j]
        if k < n:
            before[k] = i
        for left, right in ((i, k), (before[i], i)):
            if left >= 0 and right < n and (longer := parts[left] + parts[right]) in costs:
                heapq.heappush(agenda, (costs[longer], left, longer))
    return [x for x in parts if x]


class PieceModel:
    """A merge-type sentencepiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        library = self.library = SentencePieceProcessor(model_file=path)
        self.size = size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        plain = [i for i in range(size) if not any(f(i) for f in special)]
        self._ids = {pieces[i]: i for i in plain}
        self._costs = {pieces[i]: -library.get_score(i) for i in plain}
        self._bytes = {int(pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        if any(SPACE in x.lstrip(SPACE) for x in self._ids):
            raise ValueError(f"{path}: pieces with a space inside can't be encoded word by word")
        if len(self._bytes) != 256 or any(c not in self._ids for x in self._ids for c in x):
            raise ValueError(f"{path}: the model lacks byte fallback or single characters")
        self._written = [b""] * size
        for i in plain:
            self._written[i] = pieces[i].replace(SPACE, " ").encode()
        for value, i in self._bytes.items():
            self._written[i] = bytes([value])
        self._tables()
        self._cache = WordCache(self._checked_words)

    def _tables(self) -> None:
        """Ids of characters, and of what each pair of pieces merges into, as sorted arrays."""
        single = sorted((ord(x), i) for x, i in self._ids.items() if len(x) == 1)
        self._characters, self._character_ids = np.array(single, np.int64).T.copy()
        pairs = sorted(
            (self._ids[x[:k]] * self.size + self._ids[x[k:]], i)
            for x, i in self._ids.items()
            for k in range(1, len(x))
            if x[:k] in self._ids and x[k:] in self._ids
        )
        self._pairs, self._merged = np.array(pairs, np.int64).T.copy()
        self._cost_of = np.full(self.size + 1, np.inf)
        for x, i in self._ids.items():
            self._cost_of[i] = self._costs[x]

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or the vocabulary's size if none."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._merged[at], self.size)

    def _checked_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The words' ids, compared with the library's both ways."""
        found = self._encode_words(words)
        # the library puts a space before each text; a lone space can't be given to it
        some = [(x[1:].replace(SPACE, " "), ids) for x, ids in zip(words, found) if x != SPACE]
        theirs = self.library.encode([x for x, _ in some], num_threads=1)
        texts = self.library.decode(theirs, num_threads=1)
        for (word, ids), other, text in zip(some, theirs, texts):
            if list(ids) != other or self.decode(ids) != text:
                raise ValueError(f"the encoding or decoding differs from the library's for {word[:200]!r}")
        return found

    def _encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        out: list = [None] * len(words)
        lengths = np.array([len(x) for x in words])
        for shortest, longest in ((0, 8), (8, 12), (12, 20), (20, 64)):
            rows = np.flatnonzero((lengths > shortest) & (lengths <= longest))
            for some in np.array_split(rows, len(rows) // 20_000 + 1):
                if len(some):
                    self._encode_short([words[i] for i in some], some, longest, out)
        for i in np.flatnonzero(lengths > 64):
            parts = _merge_long(words[i], self._costs)
            out[i] = tuple(chain.from_iterable(self._ids_of(x) for x in parts))
        return out

    def _encode_short(self, words: list[str], rows: np.ndarray, width: int, out: list) -> None:
        """Merge the best pair of every word at once, until no word has one.

        Each word is a row of ids, filled up with the vocabulary's size. The
        agenda has a row a word too: the cost of merging each neighbour pair.
        Characters without a piece get ids beyond the vocabulary's size.
        """
        none, columns = self.size, np.arange(width)
        lengths = np.array([len(x) for x in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        at = np.minimum(np.searchsorted(self._characters, codes), len(self._characters) - 1)
        ids = np.full((len(words), width + 1), none, np.int64)
        ids[:, :-1][columns < lengths[:, None]] = np.where(
            self._characters[at] == codes, self._character_ids[at], none + 1 + codes
        )
        merged = np.full((len(words), width + 1), none, np.int64)
        merged[:, :-1] = self._merges(ids[:, :-1], ids[:, 1:])
        agenda = self._cost_of[merged]
        while len(rows):
            best = agenda.argmin(axis=1)
            every = np.arange(len(rows))
            going = agenda[every, best] < np.inf
            if not going.all():
                for i, row in zip(rows[~going].tolist(), ids[~going].tolist()):
                    found = row[: row.index(none)]
                    out[i] = tuple(found) if max(found) < none else tuple(
                        chain.from_iterable([x] if x < none else self._ids_of(chr(x - none - 1)) for x in found)
                    )
                rows, ids, merged, agenda, best = (x[going] for x in (rows, ids, merged, agenda, best))
                every = every[: len(rows)]
            ids[every, best] = merged[every, best]
            for table in (ids, merged, agenda):  # close the gap after the merged pair
                moved = table[:, 1:].copy()
                np.copyto(table[:, :-1], moved, where=columns > best[:, None])
            for place in (best, best - 1):
                real = np.flatnonzero(place >= 0)
                k = place[real]
                merged[real, k] = self._merges(ids[real, k], ids[real, k + 1])
                agenda[real, k] = self._cost_of[merged[real, k]]

    def _ids_of(self, part: str) -> list[int]:
        known = self._ids.get(part)
        return [known] if known is not None else [self._bytes[b] for b in part.encode()]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The texts' ids, as the sentencepiece library gives them without sampling."""
        words = [_WORDS.findall(self.library.normalize(x)) if x else [] for x in texts]
        known = self._cache.results(set().union(*words))
        return [list(chain.from_iterable([known[x] for x in some])) for some in words]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        text = b"".join([self._written[i] for i in ids])
        return text.removeprefix(b" ").decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def model(path: str) -> PieceModel:
    """The file's model, kept for a Python process's next tasks."""
    return PieceModel(path)


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text into piece ids and decode it again.

    ``documents`` has doc_id and text; other columns are ignored. A NULL text
    counts as empty and has no ids. Repeated rows give repeated results.
    ``vocabulary`` is a merge-type sentencepiece model file that every
    executor can read.

    Returns doc_id, n_tokens, ids (decimal, joined by commas) and decoded.
    Every word that is encoded anew is also encoded and decoded with the
    sentencepiece library, as are each Arrow batch's first texts as a whole,
    and a difference ends the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(vocabulary)
        numbers = [str(i) for i in range(pieces.size)]
        for batch in batches:
            texts = batch["text"]
            for first in range(0, len(texts), 256):
                some = [x or "" for x in texts.slice(first, 256).to_pylist()]
                ids = pieces.encode(some)
                for text, own in zip(some[: CHECKED_PER_BATCH * (first == 0)], ids):
                    if pieces.library.encode(text) != own or pieces.library.decode(own) != pieces.decode(own):
                        raise ValueError(f"the encoding or decoding differs from the library's for {text[:200]!r}")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, 256),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([",".join([numbers[i] for i in x]) for x in ids]),
                        pa.array([pieces.decode(x) for x in ids]),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids string, decoded string"
    )
