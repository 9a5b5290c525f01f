"""Visitors' ways through the shop: from page to page, and from campaign to purchase.

Both need the row before or after another one of the same visitor. A visit or
a visitor can hold a large share of all rows, so each is cut into slices of
time. A slice is handled by itself, and one summary row per slice connects it
with its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import MICROS_PER_HOUR
from shoplens.functions.money import money_sum
from shoplens.functions.params import event_param

VISIT = ("user_pseudo_id", "ga_session_id")
THIRTY_DAYS = 30 * 24 * MICROS_PER_HOUR


def page_path() -> Column:
    """The page's address up to its first ``?``."""
    return F.substring_index(event_param("page_location", "string_value"), "?", 1)


def page_transitions(loaded: DataFrame, slice_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """How often each page leads to each next one within a visit, and in how many visits.

    Views of one page at one time count once; views of several pages at one
    time are ordered by page. A visit is entered from NULL and left to NULL.
    """
    views = loaded.where(F.col("event_name") == S.PAGE_VIEW).select(
        "user_pseudo_id", event_param("ga_session_id", "int_value").alias("ga_session_id"),
        F.struct(F.col("event_timestamp").alias("at"), page_path().alias("page")).alias("view"),
        F.floor(F.col("event_timestamp") / slice_micros).alias("slice"),
    )
    views = views.where(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & F.col("view.page").isNotNull()
    ).dropDuplicates()
    in_slice = Window.partitionBy(*VISIT, "slice").orderBy("view")
    inner = views.select(
        *VISIT, F.col("view.page").alias("from_page"), F.lead("view.page").over(in_slice).alias("to_page")
    ).where(F.col("to_page").isNotNull())

    slices = views.groupBy(*VISIT, "slice").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    in_visit = Window.partitionBy(*VISIT).orderBy("slice")
    before = F.lag("last.page").over(in_visit)
    last = F.lead("slice").over(in_visit).isNull()
    ends = slices.select(*VISIT, F.col("first.page").alias("page"), before.alias("before"), "last", last.alias("ends"))
    nothing = F.lit(None).cast("string")
    entered = ends.select(*VISIT, F.col("before").alias("from_page"), F.col("page").alias("to_page"))
    left = ends.where("ends").select(*VISIT, F.col("last.page").alias("from_page"), nothing.alias("to_page"))
    steps = inner.unionByName(entered).unionByName(left)
    return steps.groupBy(*VISIT, "from_page", "to_page").count().groupBy("from_page", "to_page").agg(
        F.sum("count").alias("transitions"), F.count(F.lit(1)).alias("visits")
    )


def campaign() -> Column:
    """The campaign that a page's address names; NULL if none."""
    address = event_param("page_location", "string_value")
    return F.nullif(F.regexp_extract(address, r"[?&]utm_campaign=([^&#]*)", 1), F.lit(""))


def campaign_attribution(
    loaded: DataFrame, limit_micros: int = THIRTY_DAYS, slice_micros: int = 24 * MICROS_PER_HOUR
) -> DataFrame:
    """Purchases and revenue per day and the campaign that each is credited to.

    That is the one of the visitor's latest row with a campaign up to the
    purchase, itself included, and not more than ``limit_micros`` before it; of
    campaigns at the same time, the least. Purchases without one, or without a
    visitor id, are credited to NULL.
    """
    visitor, at = F.col("user_pseudo_id"), F.col("event_timestamp")
    bought = F.col("event_name") == S.PURCHASE
    rows = loaded.select(
        visitor, at.alias("at"), F.col(S.PARTITION_COLUMN).alias("report_date"), campaign().alias("campaign"),
        F.coalesce(bought, F.lit(False)).alias("bought"), F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.floor(at / slice_micros).alias("slice"),
    )
    known = rows.where(visitor.isNotNull())
    # one touch for each visitor and time, whatever happened then
    touches = known.where(F.col("campaign").isNotNull()).groupBy("user_pseudo_id", "slice", "at").agg(
        F.min("campaign").alias("campaign")
    ).select("user_pseudo_id", "slice", "at", F.struct("at", "campaign").alias("touch"))
    purchases = known.where("bought").select("user_pseudo_id", "slice", "at", "report_date", "revenue", "bought")

    by_slice = touches.groupBy("user_pseudo_id", "slice").agg(F.max("touch").alias("touch"))
    slices = by_slice.unionByName(purchases.select("user_pseudo_id", "slice").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("user_pseudo_id").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    earlier = slices.select(
        "user_pseudo_id", "slice", F.last("touch", ignorenulls=True).over(before).alias("earlier"), F.col("touch").isNull().alias("asks")
    ).where("asks").drop("asks")

    upto = Window.partitionBy("user_pseudo_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    credited = (
        purchases.unionByName(touches, allowMissingColumns=True)
        .withColumn("touch", F.last("touch", ignorenulls=True).over(upto)).where("bought")
        .join(earlier, ["user_pseudo_id", "slice"], "left")
        .withColumn("touch", F.coalesce("touch", "earlier"))
    )
    name = F.when(F.col("at") - F.col("touch.at") <= limit_micros, F.col("touch.campaign"))
    unknown = rows.where(visitor.isNull() & F.col("bought")).select("report_date", F.lit(None).cast("string").alias("campaign"), "revenue")
    return credited.select("report_date", name.alias("campaign"), "revenue").unionByName(unknown).groupBy(
        "report_date", "campaign"
    ).agg(F.count(F.lit(1)).alias("purchases"), money_sum("revenue").alias("revenue"))
