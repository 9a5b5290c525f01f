"""Visits: by the collector's session id, and by 30 minutes of inactivity.

Inactivity sessionization needs each event's predecessor in the visitor's
time order and a running count of session starts. A window over all of a
visitor's events would put an automated client (a large share of all rows)
in one task, so both steps run in two levels:

1. Events are cut into (visitor, time bucket) slices. Within a slice, the
   predecessor and the running count come from windows over that slice.
2. Per slice, the first and last timestamps and the number of session
   starts are aggregated to one row. Windows over these slice summaries,
   one row per visitor and bucket, give each slice's true predecessor (the
   last event of the visitor's previous non-empty slice) and the sessions
   started before it.

A slice is bounded by the bucket width, and the summary table has one row
per visitor and active bucket, so no task holds a whole visitor's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import micros_to_timestamp
from shoplens.functions.money import money_sum, safe_divide
from shoplens.functions.params import event_param

VISITOR = "user_pseudo_id"
THIRTY_MINUTES = 30 * 60 * 1_000_000
HOUR = 60 * 60 * 1_000_000


def with_ga_session_id(loaded: DataFrame) -> DataFrame:
    """Add ``ga_session_id``: int value of the first ``ga_session_id`` parameter."""
    return loaded.withColumn("ga_session_id", event_param("ga_session_id", "int_value"))


def sessions_by_ga_session_id(loaded: DataFrame) -> DataFrame:
    """One row per (visitor, ga_session_id): start, end, events, views, purchases, revenue."""
    rows = with_ga_session_id(loaded).where(
        F.col(VISITOR).isNotNull() & F.col("ga_session_id").isNotNull()
    )
    return rows.groupBy(VISITOR, "ga_session_id").agg(
        micros_to_timestamp(F.min("event_timestamp")).alias("session_start"),
        micros_to_timestamp(F.max("event_timestamp")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit(S.PAGE_VIEW)).alias("page_views"),
        F.count_if(F.col("event_name") == F.lit(S.PURCHASE)).alias("purchases"),
        money_sum("ecommerce.purchase_revenue").alias("revenue"),
    )


def session_conversion_daily(loaded: DataFrame) -> DataFrame:
    """Per day: visits (by session id), visits with a purchase, and their share.

    A visit belongs to the least day among its rows.
    """
    rows = with_ga_session_id(loaded).where(
        F.col(VISITOR).isNotNull() & F.col("ga_session_id").isNotNull()
    )
    visits = rows.groupBy(VISITOR, "ga_session_id").agg(
        F.min(S.PARTITION_COLUMN).alias("report_date"),
        F.max(F.col("event_name") == F.lit(S.PURCHASE)).alias("_converted"),
    )
    return visits.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("_converted").alias("converted"),
    ).withColumn("session_conversion", safe_divide("converted", "visits"))


def inactivity_sessions(
    events: DataFrame,
    gap_micros: int = THIRTY_MINUTES,
    bucket_micros: int = HOUR,
    timestamp: str = "event_timestamp",
) -> DataFrame:
    """Sessions per visitor, split where more than ``gap_micros`` pass without an event.

    ``events`` holds ``user_pseudo_id`` (non-NULL) and a microsecond
    ``timestamp``. Equal timestamps and a gap of exactly ``gap_micros`` stay
    in one session; sessions may cross midnight and bucket borders.
    Returns ``user_pseudo_id, session_number, session_start, session_end,
    events``.
    """
    # Events at the same instant always share a session; collapsing them to
    # one row with a count makes every ordering key unique, so the windows
    # below are deterministic, and repeated rows shrink before any window.
    rows = (
        events.groupBy(VISITOR, F.col(timestamp).alias("_ts"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", F.floor(F.col("_ts") / F.lit(bucket_micros)))
    )
    in_slice = Window.partitionBy(VISITOR, "_bucket").orderBy("_ts")
    rows = rows.withColumn("_prev", F.lag("_ts").over(in_slice))

    # Slice summaries: one row per visitor and non-empty bucket.
    slices = rows.groupBy(VISITOR, "_bucket").agg(
        F.min("_ts").alias("_first"),
        F.max("_ts").alias("_last"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_ts") - F.col("_prev") > gap_micros)).alias(
            "_inner_starts"
        ),
    )
    by_visitor = Window.partitionBy(VISITOR).orderBy("_bucket")
    slices = slices.withColumn("_prev_last", F.lag("_last").over(by_visitor))
    opens = (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_micros))
    slices = slices.withColumn("_opens", opens.cast("long")).withColumn(
        "_starts_before",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner_starts")).over(
                by_visitor.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )

    # Each event's predecessor: inside its slice, or the previous slice's last.
    joined = rows.join(
        slices.select(VISITOR, "_bucket", "_prev_last", "_starts_before"), [VISITOR, "_bucket"]
    )
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    starts = prev.isNull() | (F.col("_ts") - prev > gap_micros)
    running = F.sum(starts.cast("long")).over(
        in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = joined.withColumn("_session", F.col("_starts_before") + running)
    return numbered.groupBy(VISITOR, F.col("_session").cast("int").alias("session_number")).agg(
        micros_to_timestamp(F.min("_ts")).alias("session_start"),
        micros_to_timestamp(F.max("_ts")).alias("session_end"),
        F.sum("_n").cast("bigint").alias("events"),
    )


def sessionize_by_inactivity(loaded: DataFrame, gap_micros: int = THIRTY_MINUTES) -> DataFrame:
    """Inactivity sessions of loaded events with a visitor id."""
    rows = loaded.where(F.col(VISITOR).isNotNull() & F.col("event_timestamp").isNotNull())
    return inactivity_sessions(rows, gap_micros)
