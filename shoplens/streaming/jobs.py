"""Streaming jobs over arriving source rows.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to process what has arrived and stop, or
``{"processingTime": "1 minute"}`` to run continuously). Each job keeps its
progress in ``checkpoint_dir``; starting it again with the same folder
resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens import schema as S
from shoplens.functions.dates import MICROS_PER_HOUR, micros_hour_start, parse_day
from shoplens.functions.money import as_money
from shoplens.operators import metrics
from shoplens.operators.products import event_items, named
from shoplens.plans.ingest import bootstrap_raw_table, quarantine_table_rows, raw_rows
from shoplens.plans.profiles import upsert_profiles
from shoplens.sources.tables import (
    Warehouse,
    append_rows,
    create_partitioned_table,
    drop_partitions,
    overwrite_partitions,
    replace_table,
    table_exists,
)
from shoplens.streaming.common import (
    BATCH_COLUMN,
    clock_after,
    current_table,
    daily_shard_rows,
    enrich_batch,
    good_stream_rows,
    land_batch,
    leave_to_next_batch,
    left_by_batch,
    shard_columns,
)

VISITOR = "user_pseudo_id"
DAY_MICROS = 24 * 3_600 * 1_000_000


def _start(writer, checkpoint: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


# Ingestion and de-duplication -----------------------------------------------


def start_ingest(
    stream: DataFrame, warehouse: Warehouse, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append arriving good rows to the raw table and refused ones to quarantine.

    A late row lands in its own day. All rows of a batch carry one load time,
    which is stored before the first of them is written. If the batch has to be
    repeated after a stop, rows with that time are taken out first, so none is
    lost or written twice. One such stream may write to a warehouse at a time.
    """
    log = warehouse.name("ingested_batch")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bootstrap_raw_table(spark, batch, warehouse)
        last = spark.table(log).first() if table_exists(spark, log) else None
        repeated = last is not None and last.batch_id == batch_id
        stamp = last.loaded_at if repeated else dt.datetime.now(dt.timezone.utc)
        if not repeated:
            row = spark.createDataFrame([(batch_id, stamp)], "batch_id BIGINT, loaded_at TIMESTAMP")
            replace_table(spark, row, log)
        good, refused = raw_rows(batch, stamp), quarantine_table_rows(batch, stamp)
        for rows, name, partition in (
            (good, warehouse.raw, S.PARTITION_COLUMN), (refused, warehouse.quarantined, S.SHARD_COLUMN)
        ):
            if repeated:
                _take_out(spark, name, partition, stamp)
            append_rows(spark, rows, name)

    return _start(daily_shard_rows(stream).writeStream.foreachBatch(process), checkpoint_dir, trigger)


def _take_out(spark: SparkSession, name: str, partition: str, stamp: dt.datetime) -> None:
    """Remove the rows with a load time, rewriting only the partitions that hold some."""
    table = spark.table(name)
    of_batch = F.coalesce(F.col(S.INGESTION_COLUMN) == F.lit(stamp), F.lit(False))
    found = table.groupBy(partition).agg(F.count_if(of_batch).alias("n"), F.count(F.lit(1)).alias("all")).where("n > 0")
    found = found.collect()
    partly = [r[partition] for r in found if r["n"] < r["all"]]
    if partly:
        overwrite_partitions(spark, table.where(F.col(partition).isin(partly) & ~of_batch), name)
    drop_partitions(spark, name, partition, [r[partition] for r in found if r["n"] == r["all"]])


def ingest_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per day: rows in the raw table and rows of its shard in quarantine."""
    raw = current_table(spark, warehouse.raw).select(F.col(S.PARTITION_COLUMN).alias("load_date"), F.lit(1).alias("good"))
    refused = current_table(spark, warehouse.quarantined).select(parse_day(S.SHARD_COLUMN).alias("load_date"), F.lit(0).alias("good"))
    return raw.unionByName(refused).groupBy("load_date").agg(
        F.count_if(F.col("good") == 1).alias("rows_loaded"), F.count_if(F.col("good") == 0).alias("rows_quarantined")
    )


def start_dedupe(
    stream: DataFrame, output_path: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pass each distinct good row once to a Parquet folder.

    Copies of a row carry the same ``received_at``, so a batch is compared with
    itself and with those stored rows that arrived no earlier than its first
    one: few, where rows come in that order. A batch that is repeated after a
    stop finds the rows it had stored, and adds only the others.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        good = good_stream_rows(batch).drop(S.SHARD_COLUMN)
        first = good.agg(F.min(F.unix_micros("received_at"))).first()[0]
        good.limit(0).write.mode("ignore").parquet(output_path)  # so that there is a folder to read
        stored = batch.sparkSession.read.schema(good.schema).parquet(output_path)
        at = F.col("received_at")
        again = stored if first is None else stored.where(at.isNull() | (at >= F.timestamp_micros(F.lit(first))))
        both = good.withColumn("_stored", F.lit(False)).unionByName(again.withColumn("_stored", F.lit(True)))
        new = both.groupBy(*good.columns).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored"))
        new.drop("_stored").write.mode("append").parquet(output_path)

    return _start(daily_shard_rows(stream).writeStream.foreachBatch(process), checkpoint_dir, trigger)


# Reports kept current: land the batch, recompute what it touched ----------

#: Columns that the daily and weekly measures are computed from.
REPORT_COLUMNS = ("event_name", "user_pseudo_id", "ecommerce")


def start_period_report(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    period: str = "day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the daily (``period="day"``) or weekly report current as rows arrive.

    Exact distinct counts cannot be kept incrementally, so each micro-batch
    lands what the report needs of its good rows in a table partitioned by day
    and batch (idempotent on replay) and recomputes the report only for the days or weeks it
    touched, reading just those days' partitions. A late row updates its
    own period.
    """
    landing = warehouse.name(f"{warehouse.raw_events}_stream")
    if period == "day":
        report, key = warehouse.name(warehouse.daily_report), S.DAILY_REPORT_NAMES["period"]
    elif period == "week":
        report, key = warehouse.name(warehouse.weekly_report), "report_week"
    else:
        raise ValueError(f"period must be 'day' or 'week', got {period!r}")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good = enrich_batch(good_stream_rows(batch)).select(S.PARTITION_COLUMN, *REPORT_COLUMNS)
        days = [r[0] for r in good.select(S.PARTITION_COLUMN).distinct().collect()]
        land_batch(spark, good, landing, batch_id, S.PARTITION_COLUMN)
        if not days:
            return
        events = spark.table(landing)
        if period == "day":
            rows = metrics.daily_report(events.where(F.col(S.PARTITION_COLUMN).isin(days)))
        else:
            mondays = {d - dt.timedelta(days=d.weekday()) for d in days}
            week_days = sorted(m + dt.timedelta(days=i) for m in mondays for i in range(7))
            rows = metrics.weekly_report(events.where(F.col(S.PARTITION_COLUMN).isin(week_days)))
        create_partitioned_table(spark, report, rows, key)
        overwrite_partitions(spark, rows, report)

    return _start(shard_columns(stream, *REPORT_COLUMNS).writeStream.foreachBatch(process), checkpoint_dir, trigger)


def stream_report(spark: SparkSession, warehouse: Warehouse, period: str = "day") -> DataFrame:
    """The maintained report in its column order."""
    if period == "day":
        table, key = warehouse.name(warehouse.daily_report), S.DAILY_REPORT_NAMES["period"]
    else:
        table, key = warehouse.name(warehouse.weekly_report), "report_week"
    report = current_table(spark, table)
    return report.select(key, *[c for c in report.columns if c != key])


# Reports kept by running totals ----------------------------------------------

PRODUCT_TOTALS = "product_totals"


def start_product_report(
    stream: DataFrame, warehouse: Warehouse, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-product revenue and quantity current.

    Sums are additive, so each batch adds its own to the totals that the batch
    before left (one row per product name), hands them on and replaces the
    report with them. Repeating a batch starts from the same totals and writes
    the same again.
    """
    kept, report = warehouse.name(PRODUCT_TOTALS), warehouse.name(warehouse.product_report)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        items = named(event_items(good_stream_rows(batch), S.PURCHASE, ("item_name", "item_revenue", "quantity")))
        sold = items.select("item_name", as_money("item_revenue").alias("revenue"), "quantity")
        left, _ = left_by_batch(spark, kept, batch_id)
        totals = (sold if left is None else sold.unionByName(left)).groupBy("item_name").agg(
            F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")
        )
        stored = leave_to_next_batch(spark, totals, kept, batch_id, None)
        rows = stored.select(
            F.col("item_name").alias("Product_Name"),
            F.coalesce("revenue", F.lit(0)).cast("double").alias("Total_Revenue"),
            F.coalesce("quantity", F.lit(0)).cast("bigint").alias("Total_Quantity_Sold"),
        )
        replace_table(spark, rows, report)

    needed = shard_columns(stream, "event_name", "items")
    return _start(needed.writeStream.foreachBatch(process), checkpoint_dir, trigger)


def start_profile_upsert(
    stream: DataFrame, warehouse: Warehouse, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge arriving visitor snapshots into the current-profile table.

    Merging is idempotent, so a batch that is repeated after a stop changes
    nothing, and no state is kept but the tables themselves.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_profiles(batch.sparkSession, batch, warehouse)

    return _start(stream.writeStream.foreachBatch(process), checkpoint_dir, trigger)


# Event-time windows ---------------------------------------------------------


def start_hourly_counts(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    allowed_lateness_micros: int = DAY_MICROS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count events and purchases per event-time hour, accepting rows up to a day late.

    A row is accepted when ``received_at`` is at most the allowed lateness
    after its event time; other rows count only as dropped. Each batch's counts
    per hour land under its batch id. An hour's events and purchases are stored
    once, by the batch whose arrival times reach the allowed lateness after the
    hour's end; dropped rows can come later still and stay current. Repeating a
    batch writes the same again.
    """
    parts_table = warehouse.name(HOUR_PARTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delay = F.unix_micros(F.col("received_at")) - F.col("event_timestamp")
        accepted = F.coalesce(delay <= F.lit(allowed_lateness_micros), F.lit(False))
        arrived = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        parts = good_stream_rows(batch).groupBy(micros_hour_start("event_timestamp").alias("window_start")).agg(
            F.count_if(accepted).alias("events"),
            F.count_if(accepted & (F.col("event_name") == F.lit(S.PURCHASE))).alias("purchases"),
            F.count_if(~accepted).alias("dropped_late"),
        )
        land_batch(spark, parts.withColumn("arrived", F.lit(arrived).cast("bigint")), parts_table, batch_id)
        upto = spark.table(parts_table).where(F.col(BATCH_COLUMN) <= batch_id)
        now = upto.agg(F.max("arrived"), F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("arrived")))).first()
        final_at = F.unix_micros("window_start") + MICROS_PER_HOUR + allowed_lateness_micros
        due = (final_at <= F.lit(now[0])) & (F.lit(True) if now[1] is None else final_at > F.lit(now[1]))
        land_batch(spark, _hour_totals(upto.where(due)), warehouse.name(HOURS), batch_id)

    needed = shard_columns(stream, "event_name", "event_timestamp", "received_at")
    return _start(needed.writeStream.foreachBatch(process), checkpoint_dir, trigger)


HOUR_PARTS, HOURS = "hourly_event_count_parts", "hourly_event_counts"


def _hour_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start").agg(F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))


def close_hours(spark: SparkSession, warehouse: Warehouse) -> None:
    """Store the counts of all hours that a stream which has ended left open."""
    done = current_table(spark, warehouse.name(HOURS)).where(F.col(BATCH_COLUMN) >= 0).select("window_start")
    rest = current_table(spark, warehouse.name(HOUR_PARTS)).join(done, "window_start", "left_anti")
    land_batch(spark, _hour_totals(rest), warehouse.name(HOURS), -1)


def hourly_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Final events and purchases of each hour, and the rows dropped so far."""
    dropped = current_table(spark, warehouse.name(HOUR_PARTS)).groupBy("window_start").agg(F.sum("dropped_late").alias("dropped_late"))
    final = current_table(spark, warehouse.name(HOURS)).drop(BATCH_COLUMN)
    return dropped.join(final, "window_start", "left").select("window_start", "events", "purchases", "dropped_late")


SESSIONS, RECENT_SESSIONS = "visitor_sessions", "recent_visitor_sessions"


def merge_sessions(
    sessions: list[tuple[int, int, int]], instants: list[tuple[int, int]], gap: int
) -> list[tuple[int, int, int, bool]]:
    """Merge new event instants into one visitor's sessions, outside Spark.

    ``join_sessions`` applies the same rule to all visitors.

    ``sessions`` are (start, end, events) in microseconds; ``instants`` are
    (timestamp, events). Neighbours at most ``gap`` apart join. Returns
    (start, end, events, changed) in time order; ``changed`` marks sessions
    that took in a new instant.
    """
    pieces = [(s, e, n, False) for s, e, n in sessions] + [(t, t, n, True) for t, n in instants]
    pieces.sort()
    merged: list[tuple[int, int, int, bool]] = []
    for start, end, n, new in pieces:
        if merged and start - merged[-1][1] <= gap:
            s0, e0, n0, c0 = merged[-1]
            merged[-1] = (s0, max(e0, end), n0 + n, c0 or new)
        else:
            merged.append((start, end, n, new))
    return merged


def join_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Make one session of a visitor's sessions that lie at most ``gap_micros`` apart."""
    in_order = Window.partitionBy(VISITOR).orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(before) > gap_micros
    numbered = sessions.withColumn("_opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_number", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(VISITOR, "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("_number")


def start_sessionize(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    allowed_lateness_micros: int = DAY_MICROS,
    disorder: str = "1 hour",
    gap_micros: int = 30 * 60 * 1_000_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Inactivity sessions (30 quiet minutes) from arriving events.

    Each batch joins its events with each other and with the sessions that the
    batch before left open (a gap of exactly 30 minutes stays in one session).
    A session is final, and stored once, when arrival times have passed its end
    by the gap and the allowed lateness: no event that still counts can reach
    it. The others are handed to the next batch. Events that arrive later than
    the allowed lateness are left out. Arrival times are the clock, so a client
    with a wrong one doesn't make others' rows late; rows may arrive out of
    order by up to ``disorder``. Repeating a batch writes the same again.
    """
    recent = warehouse.name(RECENT_SESSIONS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        left, before = left_by_batch(spark, recent, batch_id)
        clock = clock_after(batch, before, disorder)
        arrived = F.unix_micros(F.col("received_at"))
        rows = good_stream_rows(batch).where(
            F.col(VISITOR).isNotNull()
            & F.col("event_timestamp").isNotNull()
            & (arrived - F.col("event_timestamp") <= allowed_lateness_micros)
            & (F.lit(True) if before is None else arrived > before)
        )
        at = F.timestamp_micros("event_timestamp")
        sessions = rows.groupBy(VISITOR, at.alias("session_start"), at.alias("session_end")).agg(F.count(F.lit(1)).alias("events"))
        if left is not None:
            sessions = sessions.unionByName(left.where(~F.col("final")).drop("final"))
        sessions = join_sessions(sessions, gap_micros)
        final = F.unix_micros("session_end") + gap_micros + allowed_lateness_micros < F.lit(clock)
        sessions = sessions.withColumn("final", F.coalesce(final, F.lit(False)))
        stored = leave_to_next_batch(spark, sessions, recent, batch_id, clock)
        land_batch(spark, stored.where("final").drop("final"), warehouse.name(SESSIONS), batch_id)

    needed = shard_columns(stream, VISITOR, "event_timestamp", "received_at")
    return _start(needed.writeStream.foreachBatch(process), checkpoint_dir, trigger)


def stream_sessions(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """All sessions so far, with those still open as they are now."""
    final = current_table(spark, warehouse.name(SESSIONS)).drop(BATCH_COLUMN)
    return final.unionByName(left_by_batch(spark, warehouse.name(RECENT_SESSIONS))[0].where(~F.col("final")).drop("final"))
