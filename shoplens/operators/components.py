"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import keep


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from every linked node: (node, component).

    Nodes are the values of the two link columns (same type, ordered); links
    have no direction, and links with a NULL end or to the node itself are
    ignored. A component's smallest node has a row of its own.

    Links are kept as (node, smaller neighbour). Each round points every
    larger neighbour of a node at the smallest one, then all smaller
    neighbours too, until every node points straight at its component's
    smallest node. The rounds grow with the logarithm of the longest chain,
    and each is aggregates and joins that adaptive execution can split where
    one node has most of the links. Each round's links are kept in the shared
    folder, which cuts the lineage.
    """
    a, b = F.col(left), F.col(right)
    stars = keep(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")))
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        least = stars.groupBy("node").agg(F.min("parent").alias("least"))
        moved = stars.join(least.withColumnRenamed("node", "parent"), "parent", "left").select(
            "node", F.coalesce("least", "parent").alias("parent")
        )
        least = moved.groupBy("node").agg(F.min("parent").alias("least"))
        others = moved.join(least, "node").where(F.col("parent") != F.col("least")).select(
            F.col("parent").alias("node"), F.col("least").alias("parent")
        )
        stars = keep(least.select("node", F.col("least").alias("parent")).unionByName(others))
    members = stars.select("node", F.col("parent").alias("component"))
    return members.unionByName(
        stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    )
