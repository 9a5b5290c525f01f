"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches: per-day sketches are small,
fixed-size binaries that merge by union, so weekly figures come from the
daily partial results without counting a visitor twice across days.
Quantiles use Spark's streaming percentile summary, whose rank error is
``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import week_start
from shoplens.operators.products import event_items, named

# HLL sketch size (log2 of registers): 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


def approx_daily_unique(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows, estimated distinct visitors and distinct orders."""
    return loaded.groupBy(F.col(S.PARTITION_COLUMN).alias("report_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("visitors_est"),
        F.approx_count_distinct("ecommerce.transaction_id", rsd).cast("double").alias("orders_est"),
    )


def daily_visitor_sketches(loaded: DataFrame) -> DataFrame:
    """Per day: HLL sketches of visitors and of visitors on ``first_visit`` events."""
    first_visitor = F.when(F.col("event_name") == F.lit(S.FIRST_VISIT), F.col("user_pseudo_id"))
    return loaded.groupBy(F.col(S.PARTITION_COLUMN).alias("day")).agg(
        F.hll_sketch_agg("user_pseudo_id", HLL_LG_K).alias("visitors_sketch"),
        F.hll_sketch_agg(first_visitor, HLL_LG_K).alias("new_sketch"),
    )


def approx_weekly_unique(loaded: DataFrame) -> DataFrame:
    """Per ISO week: visitor and new-visitor estimates merged from daily sketches."""
    daily = daily_visitor_sketches(loaded)
    weekly = daily.groupBy(week_start("day").alias("report_week")).agg(
        F.hll_union_agg("visitors_sketch").alias("v"), F.hll_union_agg("new_sketch").alias("n")
    )
    return weekly.select(
        "report_week",
        F.hll_sketch_estimate("v").cast("double").alias("visitors_est"),
        F.hll_sketch_estimate("n").cast("double").alias("new_est"),
    )


def approx_order_value_quantiles(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: purchase count and approximate p50, p90, p99 of purchase revenue.

    Each quantile is a value of the day; its rank is within ``n / accuracy``
    of the exact rank.
    """
    value = F.col("ecommerce.purchase_revenue")
    rows = loaded.where((F.col("event_name") == F.lit(S.PURCHASE)) & value.isNotNull())
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col(S.PARTITION_COLUMN).alias("report_date")).agg(
        F.count(F.lit(1)).alias("purchases"), q.alias("_q")
    ).select(
        "report_date",
        "purchases",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_products_by_quantity(loaded: DataFrame, share: float = 0.01) -> DataFrame:
    """Product names selling at least ``share`` of all units.

    Quantities are aggregated per name with a map-side combined hash
    aggregate (memory per task is bounded and spills), and the total is a
    scalar subquery over the same per-name table, so names are compared
    against the total without collecting anything. The estimate is exact.
    """
    items = named(event_items(loaded, S.PURCHASE, ("item_name", "quantity")))
    per_name = items.groupBy(F.col("item_name").alias("product_name")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity_est")
    )
    total = per_name.select(F.sum("quantity_est")).scalar()
    return per_name.where(F.col("quantity_est") >= F.lit(share) * total)
