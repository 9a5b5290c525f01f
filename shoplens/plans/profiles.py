"""Merging visitor snapshots into the current-profile and country-history tables.

Both merges combine the stored state with the incoming snapshots in one
aggregate and write the new version of the table beside the old one, which is
read meanwhile.
The winner per visitor is decided by an ordering on the snapshot itself, so
the result is the same whatever order snapshots are merged in, and merging
the same snapshot again does not change which row wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import visitors
from shoplens.sources.tables import Warehouse, append_rows, replace_table, table_exists

VISITOR = visitors.VISITOR
COUNT = "snapshots"


def _digests(snapshots: DataFrame) -> DataFrame:
    """Each distinct snapshot's visitor and digest; NULLs are equal, and so are 0.0 and -0.0."""
    text = F.to_json(F.struct(*sorted(snapshots.columns)), {"ignoreNullFields": "false"})
    positive = F.regexp_replace(text, r"(?<=[:,\[])-0\.0(?=[,}\]])", "0.0")
    return snapshots.select(VISITOR, F.sha2(positive.cast("binary"), 256).alias("digest")).distinct()


def upsert_profiles(spark: SparkSession, snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge snapshots into the current-profile table keyed by ``user_pseudo_id``.

    A stored profile is overwritten only by a snapshot with a greater
    (``last_updated_date``, ``occurrence_date``, ``last_active_timestamp``).
    ``snapshots`` counts the visitor's distinct snapshots, of which a second
    table keeps digests. Merging a snapshot again changes nothing, so a stopped
    merge is completed by repeating it.
    """
    name, seen = warehouse.name(warehouse.profiles), warehouse.name(f"{warehouse.profiles}_seen")
    new = _digests(snapshots)
    if table_exists(spark, seen):
        append_rows(spark, new.join(spark.table(seen), new.columns, "left_anti"), seen)
    else:
        replace_table(spark, new, seen)
    incoming = snapshots
    if table_exists(spark, name):
        incoming = spark.table(name).drop(COUNT).unionByName(snapshots)
    counts = spark.table(seen).groupBy(VISITOR).agg(F.count(F.lit(1)).alias(COUNT))
    latest = visitors.latest_profiles(incoming).select(*snapshots.columns)
    replace_table(spark, latest.join(counts, VISITOR), name)
    return spark.table(name).select(*snapshots.columns, COUNT)


def merge_country_history(
    spark: SparkSession, snapshots: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge snapshots into the per-day country picks and rebuild the spell history."""
    picks_name = warehouse.name(f"{warehouse.country_history}_days")
    picks = visitors.country_day_picks(snapshots)
    if table_exists(spark, picks_name):
        picks = visitors.country_day_picks(spark.table(picks_name).unionByName(picks))
    replace_table(spark, picks, picks_name)
    history_name = warehouse.name(warehouse.country_history)
    replace_table(spark, visitors.country_spells(spark.table(picks_name)), history_name)
    return spark.table(history_name)
