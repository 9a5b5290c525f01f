"""Days on which a business metric broke from its usual level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.money import money_sum

#: The least value, actual or expected, that is worth an alert.
FLOORS = {"revenue": 100.0, "orders": 100.0, "sessions": 100.0}
WEEKS = 4


def group_metrics(loaded: DataFrame) -> DataFrame:
    """Revenue, orders and sessions per day, over all events and by country, device and source."""
    def group(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"))

    groups = F.array(
        group("all", F.lit(None)), group("country", F.col("geo.country")),
        group("device", F.col("device.category")), group("source", F.col("traffic_source.source")),
    )
    rows = loaded.select(
        F.col(S.PARTITION_COLUMN).alias("day"), F.inline(groups), "event_name",
        F.col("ecommerce.purchase_revenue").alias("revenue"), F.col("ecommerce.transaction_id").alias("order"),
    )
    daily = rows.groupBy("day", "dimension", "value").agg(
        money_sum("revenue").alias("revenue"), F.count_distinct("order").cast("double").alias("orders"),
        F.count_if(F.col("event_name") == S.SESSION_START).cast("double").alias("sessions"),
    )
    return daily.unpivot(["day", "dimension", "value"], list(FLOORS), "metric", "actual")


def metric_alerts(loaded: DataFrame, floors: Mapping[str, float] = FLOORS) -> DataFrame:
    """Metrics under half or over twice the median of the same weekday in the four weeks before.

    A day without rows counts as 0, so an outage shows. Days are checked from
    four weeks after the first one with rows to the last one.
    """
    first, last = loaded.agg(F.min(S.PARTITION_COLUMN), F.max(S.PARTITION_COLUMN)).first()
    # each value tells about its own day and, as a past one, about the same weekday of the next weeks
    told = group_metrics(loaded).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))))
    known = [F.coalesce(F.max(F.when(F.col("week") == k, F.col("actual"))), F.lit(0.0)) for k in range(WEEKS + 1)]
    levels = told.groupBy(
        F.date_add("day", F.col("week") * 7).alias("report_date"), "dimension", "value", "metric"
    ).agg(known[0].alias("actual"), F.array_sort(F.array(*known[1:])).alias("past"))
    actual, expected = F.col("actual"), F.col("expected")
    floor = F.create_map(*[F.lit(x) for pair in floors.items() for x in pair])[F.col("metric")]
    return levels.select(
        "report_date", "dimension", "value", "metric", "actual",
        ((F.col("past")[WEEKS // 2 - 1] + F.col("past")[WEEKS // 2]) / 2).alias("expected"),
    ).where(
        F.col("report_date").between(F.date_add(F.lit(first), 7 * WEEKS), F.lit(last))
        & ((actual < expected / 2) | (actual > expected * 2)) & (F.greatest(actual, expected) >= floor)
    )
