"""The single operations the reports are built from, each as a job over loaded events.

Each function takes a Spark session and a source folder and applies one
building block (a filter, an aggregate, a scalar function) to the events a
full load stores, so it can be run, inspected and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions import money
from shoplens.functions.dates import day_spine, format_day, parse_day, week_start
from shoplens.functions.money import money_sum
from shoplens.operators import metrics, products
from shoplens.operators.shards import daily_shards, enrich_events, good_rows
from shoplens.plans.export import export_frame
from shoplens.plans.jobs import DEFAULT_LOAD_TIME, loaded
from shoplens.sources.events import read_site_events



def _day():
    return F.col(S.PARTITION_COLUMN).alias("report_date")


def nested_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields read out of the nested records; a NULL record gives NULL fields."""
    return loaded(spark, source_dir).select(
        "event_date",
        "event_name",
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        F.col("ecommerce.refund_value").alias("refund_value"),
        F.col("items.item_name").alias("item_names"),
    )


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded events named exactly ``purchase`` (case-sensitive; NULL never matches)."""
    return loaded(spark, source_dir).where(F.col("event_name") == F.lit(S.PURCHASE))


def filter_named_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of every loaded event whose name is neither NULL nor ``(not set)``."""
    items = products.event_items(
        loaded(spark, source_dir), None, ("item_name", "item_revenue", "quantity"), ("event_date",)
    )
    return products.named(items)


def conditional_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: ``session_start`` events (0 when none)."""
    return loaded(spark, source_dir).groupBy(_day()).agg(
        F.count_if(F.col("event_name") == F.lit(S.SESSION_START)).alias("sessions_started")
    )


def distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: exact distinct non-NULL visitor ids and transaction ids."""
    return loaded(spark, source_dir).groupBy(_day()).agg(
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count_distinct("ecommerce.transaction_id").alias("orders"),
    )


def conditional_distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: distinct visitors on ``first_visit`` events."""
    return loaded(spark, source_dir).groupBy(_day()).agg(
        F.expr(
            f"count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = '{S.FIRST_VISIT}')"
        ).alias("new_visitors")
    )


def null_safe_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: purchase revenue and refunds summed with NULL as 0."""
    return loaded(spark, source_dir).groupBy(_day()).agg(
        money_sum("ecommerce.purchase_revenue").alias("gross_revenue"),
        money_sum("ecommerce.refund_value").alias("refund_amount"),
    )


def sort_by_first_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product report ascending by its first column, NULLs first."""
    report = products.product_report(loaded(spark, source_dir))
    return report.orderBy(F.col(report.columns[0]).asc_nulls_first())


def schema_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table's columns and types, from a query that returns no rows."""
    empty = enrich_events(good_rows(read_site_events(spark, source_dir)), DEFAULT_LOAD_TIME).limit(0)
    count = empty.count()
    rows = [(f.name, f.dataType.simpleString(), count) for f in empty.schema.fields]
    return spark.createDataFrame(rows, "column_name STRING, data_type STRING, row_count BIGINT")


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily-shard row's ``event_date`` with its DATE (NULL when not a real day)."""
    rows = daily_shards(read_site_events(spark, source_dir))
    return rows.select(S.SHARD_COLUMN, "event_date", parse_day("event_date").alias("parsed_date"))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each calendar day from the first to the last daily shard, as ``yyyyMMdd``."""
    days = daily_shards(read_site_events(spark, source_dir)).select(
        parse_day(S.SHARD_COLUMN).alias("d")
    )
    bounds = days.agg(F.min("d").alias("first"), F.max("d").alias("last"))
    spine = bounds.select(F.explode(day_spine(F.col("first"), F.col("last"))).alias("day"))
    return spine.select(format_day("day").alias("day_text"), "day")


def iso_week_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loaded day with the Monday on or before it."""
    days = loaded(spark, source_dir).select(_day()).distinct()
    return days.select("report_date", week_start("report_date").alias("week_start"))


def safe_divide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: order value and conversion, NULL where the divisor is 0."""
    daily = metrics.daily_report(loaded(spark, source_dir))
    return daily.select(
        F.col("Report_Date").alias("report_date"),
        money.safe_divide("Gross_Revenue", "Total_Orders").alias("average_order_value"),
        money.safe_divide("Total_Orders", "Total_Sessions_Started").alias("conversion_rate"),
    )


def metric_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: net revenue and returning visitors, differences with no floor at 0."""
    daily = metrics.daily_report(loaded(spark, source_dir))
    return daily.select(
        F.col("Report_Date").alias("report_date"),
        (F.col("Gross_Revenue") - F.col("Refund_Amount")).alias("net_revenue"),
        (F.col("Unique_Customers") - F.col("New_Customers")).alias("returning_customers"),
    )


def coalesce_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded event's amounts with NULL replaced by 0."""
    return loaded(spark, source_dir).select(
        "event_date",
        "event_name",
        F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0)).alias("purchase_revenue"),
        F.coalesce(F.col("ecommerce.refund_value"), F.lit(0.0)).alias("refund_value"),
    )


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded event's visitor id where it is a ``first_visit``, else NULL."""
    return loaded(spark, source_dir).select(
        "event_date",
        "event_name",
        F.when(F.col("event_name") == F.lit(S.FIRST_VISIT), F.col("user_pseudo_id")).alias(
            "first_visitor"
        ),
    )


def stringify_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report with every cell as text (dates ``yyyy-MM-dd``)."""
    daily = metrics.daily_report(loaded(spark, source_dir))
    return daily.select(*[F.col(c).cast("string").alias(c) for c in daily.columns])


def blank_null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product report ready for export: sorted, text, null spellings blanked."""
    return export_frame(products.product_report(loaded(spark, source_dir)))

