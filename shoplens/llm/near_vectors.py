"""Near duplicates among embeddings, by a forest of random-projection trees.

Every tree splits each label's vectors again and again at the median of a
random direction. Vectors close to a cut go to both sides, so close pairs
seldom part. Pairs are compared within the leaves only; with many trees nearly
every close pair shares a leaf somewhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.components import connected_components
from shoplens.sources.tables import ensure_checkpoint_dir

#: Levels that a cell grows at once, and its vectors that set the cuts.
LEVELS, SAMPLE = 4, 300
#: Vectors that are compared at once with as many others, where a cell can't be split.
BLOCK = 2000
#: Half the overlap at a cut, in standard deviations of the projections.
SPILL = 0.15
_CELL = ["label", "size", "cell"]


def _unit(embeddings: pd.Series) -> np.ndarray:
    """The embeddings as rows of length 1, in double precision."""
    rows = np.stack(embeddings.to_numpy()).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _directions(cell: int, size: int) -> np.ndarray:
    return np.random.default_rng(cell & (2**63 - 1)).normal(size=(2**LEVELS - 1, size))


def _sides(at: np.ndarray, limit: float, margin: float) -> tuple[np.ndarray, np.ndarray]:
    return at <= limit + margin, at > limit - margin


def _cuts(sample: pd.DataFrame) -> pd.DataFrame:
    """The cuts of one cell's subtree, from a bounded sample of its vectors.

    They are NULL if the parts would keep more than half of the cell's pairs.
    """
    first = sample.iloc[0]
    projected = _unit(sample["embedding"]) @ _directions(int(first["cell"]), int(first["size"])).T
    cuts, inside = np.zeros((2**LEVELS - 1, 2)), [np.ones(len(sample), bool)]
    for k in range(2**LEVELS - 1):
        at = projected[inside[k], k] if inside[k].any() else np.zeros(1)
        cuts[k] = np.median(at), SPILL * at.std()
        inside += [inside[k] & x for x in _sides(projected[:, k], *cuts[k])]
    pairs = sum(x.mean() ** 2 for x in inside[2**LEVELS - 1 :])
    return pd.DataFrame([{**{k: first[k] for k in _CELL}, "cuts": cuts.ravel() if pairs <= 0.5 else None}])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _places(cell: pd.Series, embedding: pd.Series, cuts: pd.Series) -> pd.Series:
    """The leaves of its cell's subtree that each vector goes to."""
    out: list = [None] * len(cell)
    for name, rows in cell.groupby(cell).indices.items():
        vectors, limits = _unit(embedding.iloc[rows]), cuts.iloc[rows[0]].reshape(-1, 2)
        projected = vectors @ _directions(int(name), vectors.shape[1]).T
        inside = [np.ones(len(rows), bool)]
        for k in range(2**LEVELS - 1):
            inside += [inside[k] & x for x in _sides(projected[:, k], *limits[k])]
        leaves = np.stack(inside[2**LEVELS - 1 :], axis=1)
        for row, some in zip(rows, leaves):
            out[row] = np.flatnonzero(some).tolist()
    return pd.Series(out, dtype=object)


def _compare(threshold: float):
    """Links within a leaf, or between two blocks of one: (node, links not counted in an earlier leaf, smallest node reached here)."""

    def run(leaf: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(leaf["embedding"])
        linked = np.zeros((len(leaf), len(leaf)), bool)
        for i in range(0, len(leaf), 1024):
            linked[i : i + 1024] = unit[i : i + 1024] @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if leaf["low"].iloc[0] != leaf["high"].iloc[0]:
            block = leaf["block"].to_numpy()
            linked &= block[:, None] != block
        some = np.flatnonzero(linked.any(axis=1))
        leaf, linked = leaf.iloc[some], linked[np.ix_(some, some)]
        if not len(leaf):
            return pd.DataFrame({"node": [], "links": [], "reached": []})
        node, own = leaf["node"].to_numpy(), int(leaf["cell"].iloc[0])
        reached = node
        while True:
            nearer = np.minimum(np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1), reached)
            if (nearer == reached).all():
                break
            reached = nearer
        earlier = [(i, x) for i, cells in enumerate(leaf["cells"]) for x in cells if x < own]
        if earlier:
            row, cell = np.array(earlier).T
            names, column = np.unique(cell, return_inverse=True)
            shared = np.zeros((len(leaf), len(names)), np.float32)
            shared[row, column] = 1
            linked &= shared @ shared.T == 0
        return pd.DataFrame({"node": node, "links": linked @ leaf["copies"].to_numpy(), "reached": reached})

    return run


def near_duplicates(
    vectors: DataFrame, threshold: float, trees: int = 6, leaf: int = 1000
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; other
    columns are ignored. Cosines are in double precision. A row links with
    nothing if its vec_id, label or embedding is NULL or its embedding is
    zero or has NULL or non-finite parts. Embeddings of different lengths are
    never compared. Rows with equal embeddings are compared once, all count.

    Returns a row for each row of ``vectors``: vec_id, n_links (other rows
    linked directly), component_id (the smallest vec_id reachable by links,
    its own included) and kept (whether that is its own).

    Every cell over ``leaf`` vectors is split further, from cuts set by
    ``SAMPLE`` of its vectors, unless that would hardly part it. Only ids move
    from level to level; each level reads the embeddings once. Such a cell is
    compared whole, in blocks that several tasks share.
    A pair that shares several leaves counts in the first only, so leaves
    return sums and no pairs.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.col("embedding").cast("array<double>").alias("vector")
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (length > 0) & (length < float("inf"))
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x))
    )
    rows = rows.withColumn("length", F.when(usable, length)).withColumn(
        "vector", F.when(F.col("length").isNotNull(), F.transform("vector", lambda x: x / F.col("length")))
    ).drop("length")
    distinct = (
        rows.where(F.col("vector").isNotNull())
        .groupBy("label", F.xxhash64("vector").alias("key"), "vector")
        .agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("label", "key", "first.vec_id", "first.embedding", "copies", F.size("vector").alias("size"))
        .withColumnRenamed("vec_id", "node")
        .checkpoint()
    )
    point = ["node", "key"]
    embeddings = distinct.select(*point, "embedding")
    cells = distinct.select(*point, "label", "size", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree")).select(
        *point, "label", "size", F.xxhash64("label", "size", "tree").alias("cell")
    )
    done, open_ = None, cells
    while True:
        sizes = open_.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("members"))
        open_ = open_.join(sizes, _CELL).checkpoint()
        small = open_.where(F.col("members") <= leaf)
        large = open_.where(F.col("members") > leaf)
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            break
        order = Window.partitionBy(*_CELL).orderBy(F.xxhash64("node"), "node")
        sample = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE).drop("place")
        cuts = sample.select(*_CELL, *point).join(embeddings, point).groupBy(*_CELL).applyInPandas(
            _cuts, "label long, size int, cell long, cuts array<double>"
        ).checkpoint()
        done = done.unionByName(large.join(cuts.where("cuts is null").select(*_CELL), _CELL))
        parted = large.drop("members").join(cuts.where("cuts is not null"), _CELL).join(embeddings, point)
        open_ = parted.withColumn("part", F.explode(_places("cell", "embedding", "cuts"))).select(
            *point, "label", "size", F.xxhash64("cell", "part").alias("cell")
        )
    done = done.checkpoint()
    memberships = done.groupBy("node").agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    blocks = F.ceil(F.col("members") / BLOCK)
    dealt = done.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "members")
    found = (
        dealt.join(memberships, "node").join(distinct.select(*point, "embedding", "copies"), point).drop("key")
        .groupBy(*_CELL, "low", "high")
        .applyInPandas(_compare(threshold), "node long, links long, reached long").checkpoint()
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "reached").distinct(), "node", "reached")
    nodes = distinct.select("label", "key", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    keyed = rows.select("vec_id", F.when(F.col("vector").isNotNull(), F.col("label")).alias("label"), F.xxhash64("vector").alias("key"))
    return keyed.join(nodes, ["label", "key"], "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "node", "vec_id")).alias("kept"),
    )
