"""Near-duplicate documents by MinHash over word shingles.

One permutation gives a whole signature: the shingles' hashes fall into bins,
each bin keeps its smallest, and an empty bin borrows from bins drawn for it
(optimal densification). Runs of bins form bands, and texts that agree in a
band share a bucket. A bucket proposes a star, its members against one centre,
so pairs grow with the members and not with their square. Each proposed pair
is confirmed on the full shingle sets. Members that the stars leave in different
groups are then all compared, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.text_batches import chunks, mix, rows_at_once, seeded, shingle_sets
from shoplens.operators.components import connected_components
from shoplens.sources.tables import ensure_checkpoint_dir, keep

#: 40 bands of 6 bins: a pair at a similarity of 0.8 misses every band 5 times in a million.
BANDS, ROWS = 40, 6
_BINS = BANDS * ROWS
#: Shingles that are compared at once, where each text counts as ``TEXT`` more.
CELL, TEXT = 500_000, 1000
#: Texts that a Python function gets at once; more would only take memory.
BATCH_ROWS = 1_000


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """For each bin, the order in which it looks to the others when empty."""
    return np.argsort(seeded(_BINS * _BINS, 7).reshape(_BINS, _BINS), axis=1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bins for each set of sorted hashes; empty sets have zeros."""
    edges = np.arange(_BINS, dtype=np.uint64) * np.uint64(2**64 // _BINS)
    out, empty = np.zeros((len(sets), _BINS), np.uint64), np.zeros((len(sets), _BINS), bool)
    for i, some in enumerate(sets):
        if len(some):
            at = np.searchsorted(some, edges)
            empty[i] = at == np.append(at[1:], len(some))
            out[i] = some[np.minimum(at, len(some) - 1)]
    full, donors = ~empty, _donors()
    row, column = np.nonzero(empty)
    for k in range(_BINS):
        if not len(row):
            break
        donor = donors[column, k]
        found = full[row, donor]
        out[row[found], column[found]] = out[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return out


def _sketch(size: int):
    factors = seeded(ROWS, 3) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch["text"]):
                sets = shingle_sets(data, offsets, size)
                rows = signatures(sets).reshape(-1, BANDS, ROWS)
                bands = mix((rows * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                keys = [[x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)] for x in sets]
                keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(keys[:, 0]),
                        pa.array(keys[:, 1]),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "key", "key2", "bands"],
                )

    return run


def _linked(size: int, percent: int):
    @F.pandas_udf(T.BooleanType())
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for first in range(0, len(left), 200):
            sets = []
            for side in (left, right):
                sets.append([
                    x for *_, data, offsets in chunks(pa.array(side.iloc[first : first + 200], pa.string()))
                    for x in shingle_sets(data, offsets, size)
                ])
            for a, b in zip(*sets):
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    return linked


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets have in common."""
    both = np.zeros((len(sets), len(sets)), np.float32)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.cumsum(np.diff(column[order], prepend=-1) != 0) - 1
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [first, first + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[some], column[some] - first] = 1
        both += holds @ holds.T
    return both.astype(np.int64)


def _joined(size: int, percent: int):
    """Compare all texts of a cell: (component, smallest component that its links reach here)."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [x for *_, data, offsets in chunks(pa.array(cell["text"], pa.string())) for x in shingle_sets(data, offsets, size)]
        many, both = np.array([len(x) for x in sets]), overlaps(sets)
        linked = 100 * both >= percent * (many[:, None] + many - both)
        np.fill_diagonal(linked, True)
        component = reached = cell["component"].to_numpy()
        while True:
            nearer = np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1)
            if (nearer == reached).all():
                break
            reached = nearer
        return pd.DataFrame({"left": component, "right": reached})[component != reached].drop_duplicates()

    return run


def _cells(grouped: DataFrame) -> DataFrame:
    """Deal each bucket's members into cells so that any two of different components meet in one.

    ``grouped`` has bucket, member and component. A large bucket's members are
    dealt into blocks, and each two blocks are a cell, except that blocks of
    the bucket's largest component don't meet each other.
    """
    weight = F.sum(F.col("member.n_shingles") + TEXT)
    parts = grouped.groupBy("bucket", "component").agg(weight.alias("weight"))
    buckets = parts.groupBy("bucket").agg(F.sum("weight").alias("all"), F.max(F.struct("weight", "component")).alias("main"))
    one = F.col("all") <= CELL
    blocks = lambda x: F.ceil(2 * x / CELL)
    buckets = buckets.where("all > main.weight").select(
        "bucket", F.col("main.component").alias("main"),
        F.when(one, 1).otherwise(blocks(F.col("all") - F.col("main.weight"))).alias("others"),
        F.when(one, 0).otherwise(blocks(F.col("main.weight"))).alias("mains"),
    )
    drawn, in_main = F.xxhash64("member.node"), (F.col("mains") > 0) & (F.col("component") == F.col("main"))
    block = F.when(in_main, F.col("others") + F.pmod(drawn, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(drawn, "others"))
    meets = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    dealt = grouped.join(buckets, "bucket").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
    return dealt.where("block <> other or others + mains = 1").select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "member.node", "component"
    )


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    ``documents`` has doc_id and text; other columns are ignored. Words are
    runs without ASCII white space, with A to Z in lower case; a text's set
    has its distinct runs of ``size`` words, or its whole sequence if it has
    fewer. A text that is NULL or has no words links with nothing. Rows that
    share a doc_id count as one document, and rows without one link with
    nothing but equal sets.

    Returns a row for each row of ``documents``: doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links, its own included)
    and kept (whether that is its own).

    Equal sets are compared once, so large groups of copies cost a row each.
    After the first stars, large buckets that still hold several groups propose
    further stars with other centres, until a round links nothing new. Whatever
    is then left in different groups of a bucket is compared pair by pair, so
    every two texts that share a bucket are linked if they are similar enough.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = texts.mapInArrow(
        _sketch(size), "doc_id long, n_shingles long, key long, key2 long, bands array<long>"
    )
    with rows_at_once(spark, BATCH_ROWS):
        rows = keep(rows, 10_000)
    set_key = ["n_shingles", "key", "key2"]
    nodes = rows.where(F.col("n_shingles") > 0).groupBy(*set_key).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = keep(nodes.where(F.col("node").isNotNull()), 10_000)
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    member = F.struct("node", "n_shingles")
    shared = banded.groupBy("bucket").agg(F.min(member).alias("centre"), F.max("node").alias("high")).where("centre.node < high")
    members = banded.join(shared.select("bucket", "centre"), "bucket").select("bucket", member.alias("member"), "centre")
    members = keep(members, 400_000)
    candidates = members.select("member.node").distinct()
    texts = texts.join(candidates, F.col("doc_id") == F.col("node")).select("node", "text").distinct().checkpoint()
    # a checkpoint and not a kept table: texts compress so well that their file size would mislead a broadcast
    texts = texts.coalesce(texts.count() // 5_000 + 1)
    linked = _linked(size, percent)

    def confirmed(stars: DataFrame) -> DataFrame:
        """The links among (member, centre) pairs; sets of too different size need no look."""
        few, many = (f("member.n_shingles", "centre.n_shingles") for f in (F.least, F.greatest))
        pairs = stars.where((F.col("member.node") != F.col("centre.node")) & (100 * few >= percent * many)).select(
            F.greatest("member.node", "centre.node").alias("left"), F.least("member.node", "centre.node").alias("right")
        )
        left = texts.select(F.col("node").alias("left"), F.col("text").alias("left_text"))
        right = texts.select(F.col("node").alias("right"), F.col("text").alias("right_text"))
        linked_pairs = keep(pairs.distinct()).join(left, "left").join(right, "right").where(linked("left_text", "right_text"))
        with rows_at_once(spark, BATCH_ROWS):
            return keep(linked_pairs.select("left", "right"))

    links = confirmed(members)
    groups = connected_components(links, "left", "right")
    members = members.where("member.node <> centre.node")  # the first centres have met all others
    turn = 0
    while True:
        turn += 1
        grouped = members.join(groups, F.col("member.node") == F.col("node"), "left").select(
            "bucket", "member", F.coalesce("component", "member.node").alias("component")
        )
        # another centre each time, drawn by hash
        draw = F.struct(F.xxhash64("member.node", "bucket", F.lit(turn)), "member", "component")
        centres = grouped.groupBy("bucket").agg(
            F.min("component").alias("first"), F.max("component").alias("last"), F.min(draw).alias("drawn"),
            F.sum(F.col("member.n_shingles") + TEXT).alias("weight"),
        ).where((F.col("first") < F.col("last")) & (F.col("weight") > CELL)).select("bucket", "drawn.member", "drawn.component").toDF("bucket", "centre", "centre_component")
        new = confirmed(grouped.join(centres, "bucket").where("component != centre_component"))
        if new.isEmpty():
            break
        links = links.unionByName(new)
        groups = connected_components(links, "left", "right")
    cells = _cells(grouped).join(texts, "node").groupBy("bucket", "low", "high")
    with rows_at_once(spark, BATCH_ROWS):
        new = keep(cells.applyInPandas(_joined(size, percent), "left long, right long"))
    if not new.isEmpty():
        groups = connected_components(links.unionByName(new), "left", "right")
    found = nodes.select(*set_key, "node").join(groups, "node", "left").select(
        *set_key, F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", *set_key).join(found, set_key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
