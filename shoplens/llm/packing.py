"""Packing of documents into training sequences of power-of-two lengths.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest allowed as fit, then one for each binary digit of the
rest. Every piece is a sequence of its own, so no sequence crosses documents
and none needs padding; a trainer draws each batch from one length's bucket.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LENGTH = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k.json"
#: White space of this length is left to the slower tokenizers library; tiktoken fails on somewhat more.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)
PIECES = "doc_id long, start long, length long, bucket int, doc_tokens long, tokens binary"


_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder:
    """A byte-level tokenizer file as a function from texts to packed ids."""

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        symbols = byte_symbols()
        file = json.loads(Path(path).read_text("utf-8"))
        special = self._special = {x["content"]: x["id"] for x in file["added_tokens"]}
        if any(x[k] for x in file["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
        longest_first = sorted(special, key=len, reverse=True)
        self._added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        ranks = {
            bytes(symbols[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special
        }
        self._encode = tiktoken.Encoding(
            "byte_bpe", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def __call__(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self._added is None or not self._added.search(text):
            return array("I", self._encode(text)).tobytes()
        ids = array("I")
        for part in self._added.split(text):
            ids.extend([self._special[part]] if part in self._special else self._encode(part))
        return ids.tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The file's tokenizer, kept for a Python process's next tasks."""
    return Encoder(path)


def binary_cuts(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Power-of-two lengths, longest first, that add up to n."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(documents: DataFrame, vocabulary: str, longest: int = MAX_LENGTH, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut every document's tokens into sequences of power-of-two lengths.

    ``documents`` has doc_id and text; other columns are ignored. A NULL text
    counts as empty and gives one sequence, the end mark alone; repeated rows
    are packed as often as they occur. ``vocabulary`` is a byte-level
    tokenizer file that every executor can read; where a text holds one of its
    added tokens, that has its own id. ``longest`` is a power of two.

    Returns one row per sequence: sequence_id (unique), bucket (the binary
    logarithm of its length), doc_id, start (the document's tokens before
    it), length, doc_tokens (with the end mark) and tokens (little-endian
    unsigned 32-bit ids). Nothing is shuffled: written partitioned by bucket,
    each length is a folder of equal sequences.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    mark = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, names = encoder(vocabulary), [x.split()[0] for x in PIECES.split(", ")]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = encode(text.as_py() or "") + mark
                n, start = len(tokens) // 4, 0
                for length in binary_cuts(n, longest):
                    rows.append((doc_id, start, length, length.bit_length() - 1, n, tokens[4 * start : 4 * (start + length)]))
                    start += length
                    size += length
                    if size > 1_000_000:
                        yield _as_batch(rows, names)
                        rows, size = [], 0
            if rows:
                yield _as_batch(rows, names)

    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [_ARROW[x.split()[1]] for x in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
