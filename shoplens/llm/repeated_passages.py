"""Removal of long strings that occur more than once in a corpus.

The method is prefix doubling on a suffix array, with three savings that keep
it exact. Positions are ranked by fingerprints of what follows, as pairs of
ranks of two halves; ranks are refined at growing lengths, and a position
leaves as soon as its rank is unique. The savings:

* Only anchors start. Every string of the wanted length has one, chosen by its
  own bytes, so equal strings have equal anchors at equal offsets.
* Neighbouring starts with one anchor form a run. If the bytes that a run spans
  occur again, all its starts are settled at once.
* Equal texts, and then equal spans, go on as one, so large groups of copies
  cost a row.

Starts next to a difference are what is left; they are ranked in blocks that
halve down to single starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.text_batches import Substrings, chunks
from shoplens.sources.tables import keep, shared_dir

#: Starts that share a rank in each later round: blocks, then single starts.
BLOCKS = (16, 1)
RUN = ["anchor", "offset", "starts", "span"]


def text_key(text: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of starts of ``length``-byte strings that have one anchor.

    The anchor is the place, among those whose next half-length bytes lie in
    the string, where these bytes have the smallest hash.
    """
    half = length // 2
    window = length - half + 1
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return dict.fromkeys(["row", "first", *RUN], empty)
    strings = Substrings(data)
    starts = np.arange(len(data) - half + 1)
    ranks = strings.hashes(starts, starts + half)
    bits = np.uint64(len(data).bit_length())
    order = (ranks >> bits << bits) | starts.astype(np.uint64)  # equal hashes: the first
    blocks = np.full(-(-len(order) // window) * window, np.uint64(2**64 - 1))
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, window)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    anchors = np.minimum(after[:n], before[window - 1 : window - 1 + n]) & np.uint64((1 << int(bits)) - 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    places = np.flatnonzero(np.arange(n) + length <= offsets[1:][row])
    if not len(places):
        return dict.fromkeys(["row", "first", *RUN], empty)
    anchor = anchors[places].astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(places) != 1)))
    first, last = places[new], places[np.append(new[1:], len(places)) - 1]
    anchor, row = anchor[new], row[first]
    return {
        "row": row, "first": first - offsets[row], "anchor": ranks[anchor].view(np.int64), "offset": anchor - first,
        "starts": last - first + 1, "span": strings.hashes(first, last + length).view(np.int64),
    }


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, copies = batch["key"].to_numpy(), batch["copies"].to_numpy()
            for begin, end, data, offsets in chunks(batch["text"]):
                found = anchor_runs(data, offsets, length)
                row = found.pop("row")
                found |= {"key": keys[begin:end][row], "copies": copies[begin:end][row]}
                yield pa.RecordBatch.from_pydict({k: pa.array(found[k], pa.int64()) for k in ["key", "first", *RUN, "copies"]})

    return run


def _ranked(length: int, block: int):
    """Rank pairs of blocks of starts: the halves of the bytes that all the block's strings share."""
    shared = length - block + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"].to_pylist()
            for begin, end, data, offsets in chunks(batch["text"]):
                some = [(i, x["first"], x["offset"], x["starts"], x["copies"]) for i in range(begin, end) for x in runs[i]]
                row, first, offset, starts, copies = np.array(some, np.int64).T
                near, far = (offset - starts + 1) // block, offset // block  # distances to the anchor, in blocks
                many = far - near + 1
                each = np.repeat(np.arange(len(some)), many)
                at = near[each] + np.arange(len(each)) - np.repeat(np.cumsum(many) - many, many)
                anchor = first[each] + offset[each]
                lowest = np.maximum(first[each], anchor - at * block - block + 1)
                highest = np.minimum(first[each] + starts[each] - 1, anchor - at * block)
                place = offsets[row[each] - begin] + anchor - at * block
                strings = Substrings(data)
                head = strings.hashes(place, place + shared // 2)
                tail = strings.hashes(place + shared // 2, place + shared)
                columns = {
                    "key": batch["key"].to_numpy()[row[each]], "first": lowest, "offset": anchor - lowest,
                    "starts": highest - lowest + 1, "copies": copies[each], "head": head.view(np.int64), "tail": tail.view(np.int64),
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(x, pa.int64()) for k, x in columns.items()})

    return run


def _distinct_texts(documents: DataFrame, length: int) -> DataFrame:
    """The texts of ``length`` bytes or more, each once: key, text, n_bytes, copies.

    They are stored in buckets of ``key``, so that the later joins on it move
    what is joined and not the texts.
    """
    spark = documents.sparkSession
    text = documents.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = (
        text.where(F.octet_length("text") >= length).groupBy("key")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        .withColumn("n_bytes", F.octet_length("text").cast("long"))
    )
    name = f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.write.bucketBy(buckets, "key").option("path", f"{shared_dir(spark)}/{name}").saveAsTable(name, format="parquet", compression="zstd")
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its name only; the rows stay in the shared folder
    return stored


def repeated_strings(documents: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Where strings of ``length`` bytes that also start elsewhere lie.

    ``documents`` has text. Returns (texts, places): the distinct texts that
    are long enough to hold such strings as (key, text), and (key, first, end)
    byte ranges that together cover all their repeated strings. ``key`` is
    ``text_key``.

    A text that occurs several times repeats as a whole, so it has one range,
    and its copies only count as such where other texts are compared with it.
    The keys to join with are stored first, which lets Spark split the rows of
    a very frequent one over several tasks.
    """
    texts = _distinct_texts(documents, length)
    kinds = ", ".join(f"{x} long" for x in ["key", "first", *RUN, "copies"])
    runs = texts.select("key", "text", "copies").mapInArrow(_runs(length), kinds)
    shared = F.count(F.lit(1)).alias("n"), F.min("copies").alias("least")
    repeated = keep(runs.groupBy("anchor").agg(*shared).where("n > 1 and least = 1").select("anchor"))
    runs = keep(runs.join(repeated, "anchor", "left_semi"))

    spans = keep(runs.groupBy(*RUN).agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "first")).alias("one")))
    again = spans.where("copies > 1").select(*RUN)
    settled = runs.where("copies = 1").join(again, RUN, "left_semi").select(
        "key", "first", (F.col("first") + F.col("starts") - 1 + length).alias("end")
    )
    # a span that occurs once may still share strings with others of its anchor
    mixed = keep(spans.groupBy("anchor").agg(*shared).where("n > 1 and least = 1").select("anchor"))
    open_ = spans.join(mixed, "anchor", "left_semi").select("one.key", "one.first", "offset", "starts", "copies")

    for block in BLOCKS:
        by_text = open_.groupBy("key").agg(F.collect_list(F.struct("first", "offset", "starts", "copies")).alias("runs"))
        ranked = keep(texts.select("key", "text").join(by_text, "key").mapInArrow(
            _ranked(length, block), ", ".join(f"{x} long" for x in ("key", "first", "offset", "starts", "copies", "head", "tail"))
        ))
        pairs = keep(ranked.groupBy("head", "tail").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least"))
                     .where("n > 1 and least = 1").select("head", "tail"))
        open_ = ranked.join(pairs, ["head", "tail"], "left_semi").drop("head", "tail")
    single = open_.where("copies = 1").select("key", "first", (F.col("first") + length).alias("end"))
    whole = texts.where("copies > 1").select("key", F.lit(0).cast("long").alias("first"), F.col("n_bytes").alias("end"))
    return texts.select("key", "text"), whole.unionByName(settled).unionByName(single)


def merged(ranges: np.ndarray) -> np.ndarray:
    """Sorted ranges (first, end) with those that overlap or touch joined."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    ends = np.maximum.accumulate(ranges[:, 1])
    new = np.flatnonzero(np.append(True, ranges[1:, 0] > ends[:-1]))
    return np.stack([ranges[new, 0], ends[np.append(new[1:], len(ranges)) - 1]], axis=1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, places in zip(batch["key"].to_pylist(), batch["text"], batch["places"]):
            data = text.as_py().encode()
            places = places.values
            ranges = merged(np.stack([places.field("first").to_numpy(), places.field("end").to_numpy()], axis=1))
            edges = [0, *ranges.ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((key, kept, len(data) - len(kept), len(ranges)))
        if rows:
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
            names = ["key", "kept", "n_removed", "n_spans"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def as_text(kept: Column) -> Column:
    """Kept bytes as text, without what is left of characters that were cut in two."""

    @F.pandas_udf(T.StringType())
    def whole(some: pd.Series) -> pd.Series:
        return some.map(lambda x: bytes(x).decode("utf-8", "ignore"))

    return whole(kept)


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each text that holds a repeated string.

    Texts are taken as UTF-8 bytes, and NULL as empty. Every byte is removed
    that a string of ``length`` bytes covers which also starts anywhere else,
    in the same text or another; overlaps count, strings never cross texts,
    and all are judged on the input. So repeated rows of that length vanish
    wholly, and shorter texts never change.

    Returns a row for each distinct text that changes: key (``text_key``),
    kept (bytes), n_removed, and n_spans (maximal removed runs).
    """
    if length < 2 * BLOCKS[0]:
        raise ValueError(f"strings must have {2 * BLOCKS[0]} bytes at least")
    return without_places(*repeated_strings(documents, length))


def without_places(texts: DataFrame, places: DataFrame) -> DataFrame:
    """What is left of the texts that have places, as ``remove_repeats`` returns it."""
    by_text = places.groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("places"))
    return texts.join(by_text, "key").mapInArrow(_cut, "key long, kept binary, n_removed long, n_spans long")
