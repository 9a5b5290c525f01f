"""Removing the events of visitors who have been away for long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import check_day
from shoplens.sources.tables import Warehouse, drop_partitions, keep, overwrite_partitions

VISITOR = "user_pseudo_id"


def _shard_date(value: object) -> dt.date:
    """The day of a raw or quarantine partition."""
    return value if isinstance(value, dt.date) else check_day(str(value).removeprefix(S.INTRADAY_PREFIX))


def expired_visitors(spark: SparkSession, warehouse: Warehouse, before: dt.date) -> DataFrame:
    """Visitors none of whose stored rows, refused ones included, is of ``before`` or later."""
    seen = spark.table(warehouse.raw).select(VISITOR, F.col(S.PARTITION_COLUMN).alias("day"))
    suffix = F.regexp_replace(S.SHARD_COLUMN, f"^{S.INTRADAY_PREFIX}", "")
    refused = spark.table(warehouse.quarantined).select(VISITOR, F.to_date(suffix, "yyyyMMdd").alias("day"))
    last = seen.unionAll(refused).where(F.col(VISITOR).isNotNull()).groupBy(VISITOR).agg(F.max("day").alias("day"))
    return last.where(F.col("day") < F.lit(before)).select(VISITOR)


def remove_visitors(
    spark: SparkSession, name: str, partition: str, visitors: DataFrame
) -> dict[dt.date, tuple[int, int]]:
    """Remove the visitors' rows from a table; the rows removed and kept on each day.

    Only partitions that hold such rows are written again.
    """
    rows = spark.table(name)
    marked = rows.select(partition, VISITOR).join(visitors.withColumn("gone", F.lit(True)), VISITOR, "left")
    counts = marked.groupBy(partition).agg(F.count("gone").alias("gone"), F.count(F.lit(1)).alias("all")).collect()
    partly = [r[partition] for r in counts if 0 < r["gone"] < r["all"]]
    if partly:
        left = rows.where(F.col(partition).isin(partly)).join(visitors, VISITOR, "left_anti")
        overwrite_partitions(spark, left, name)
    drop_partitions(spark, name, partition, [r[partition] for r in counts if r["gone"] == r["all"]])
    days: dict[dt.date, tuple[int, int]] = {}
    for r in counts:
        gone, kept = days.get(_shard_date(r[partition]), (0, 0))
        days[_shard_date(r[partition])] = gone + r["gone"], kept + r["all"] - r["gone"]
    return days


def purge_inactive_visitors(
    spark: SparkSession, warehouse: Warehouse, day: str = S.DEFAULT_RANGE[1], inactive_days: int = 60
) -> DataFrame:
    """Remove all stored events of visitors last seen more than ``inactive_days`` before ``day``.

    Rows without a visitor id stay, and so do the stored reports. One row per
    day with the rows removed and kept in the raw and the quarantine table. A
    stopped run is completed by the next one: what it has left of a visitor is
    still too old.
    """
    visitors = keep(expired_visitors(spark, warehouse, check_day(day) - dt.timedelta(days=inactive_days)))
    raw = remove_visitors(spark, warehouse.raw, S.PARTITION_COLUMN, visitors)
    refused = remove_visitors(spark, warehouse.quarantined, S.SHARD_COLUMN, visitors)
    return spark.createDataFrame(
        [(d, *raw.get(d, (0, 0)), *refused.get(d, (0, 0))) for d in sorted(raw | refused)],
        "load_date DATE, raw_removed BIGINT, raw_kept BIGINT, quarantine_removed BIGINT, quarantine_kept BIGINT",
    )
