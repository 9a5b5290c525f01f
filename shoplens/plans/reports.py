"""Building the stored reports from the raw table.

Each report is fully replaced on every build; a failed build leaves the
previous version. The daily
report is partitioned by day and the weekly report by week; the incremental
refresh rewrites only the partitions of days whose raw rows changed.

The three builds scan the raw table separately, each reading only the
columns it needs; the wide raw table is never cached.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.operators import metrics, orders, products
from shoplens.sources.tables import (
    Warehouse,
    drop_partitions,
    overwrite_partitions,
    replace_table,
    table_exists,
)

DAILY_KEY = S.DAILY_REPORT_NAMES["period"]


def build_daily_report(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Replace the daily report (partitioned by ``Report_Date``) and return it."""
    rows = metrics.daily_report(spark.table(warehouse.raw))
    name = warehouse.name(warehouse.daily_report)
    replace_table(spark, rows, name, partition_by=DAILY_KEY)
    return spark.table(name).select(*rows.columns)


def build_weekly_report(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Replace the weekly report (partitioned by ``report_week``) and return it."""
    rows = metrics.weekly_report(spark.table(warehouse.raw))
    name = warehouse.name(warehouse.weekly_report)
    replace_table(spark, rows, name, partition_by="report_week")
    return spark.table(name).select(*rows.columns)


def build_product_report(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Replace the product report (unpartitioned) and return it."""
    rows = products.product_report(spark.table(warehouse.raw))
    name = warehouse.name(warehouse.product_report)
    replace_table(spark, rows, name)
    return spark.table(name)


BUILDS = (build_daily_report, build_weekly_report, build_product_report)


def build_reports(spark: SparkSession, warehouse: Warehouse) -> None:
    """Build the three reports side by side; raises if one fails, once all have ended."""
    with ThreadPoolExecutor(len(BUILDS)) as pool:
        builds = [pool.submit(build, spark, warehouse) for build in BUILDS]
    for build in builds:
        build.result()


def refresh_daily_report_days(
    spark: SparkSession, warehouse: Warehouse, days: list[dt.date]
) -> DataFrame:
    """Recompute the daily report for ``days`` only; other days keep their rows.

    Reads only the raw partitions of those days and overwrites only their
    report partitions; a day with no raw rows loses its report row.
    """
    name = warehouse.name(warehouse.daily_report)
    if not table_exists(spark, name):
        return build_daily_report(spark, warehouse)
    if days:
        raw = spark.table(warehouse.raw).where(F.col(S.PARTITION_COLUMN).isin(days))
        rows = metrics.daily_report(raw)
        present = {r[DAILY_KEY] for r in rows.select(DAILY_KEY).collect()}
        if present:
            overwrite_partitions(spark, rows, name)
        drop_partitions(spark, name, DAILY_KEY, [d for d in days if d not in present])
    return report_in_order(spark.table(name))


def report_in_order(report: DataFrame) -> DataFrame:
    """A stored daily or weekly report with its period column first again.

    Spark stores a partition column last; exports and readers expect the
    report's own column order.
    """
    first = DAILY_KEY if DAILY_KEY in report.columns else "report_week"
    return report.select(first, *[c for c in report.columns if c != first])


def build_order_table(spark: SparkSession, loaded: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the table of orders (partitioned by ``order_date``) and return it."""
    rows = orders.order_table(loaded)
    name = warehouse.name(warehouse.orders)
    replace_table(spark, rows, name, partition_by="order_date")
    return spark.table(name).select(*rows.columns)
