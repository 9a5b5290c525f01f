"""Data-quality profiles and audits of source shards and loaded events.

Exact duplicates are found by grouping on every column. Over all events only
rows that share their hash with another one are grouped, so that the others
needn't be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import parse_day, week_start
from shoplens.functions.money import money_sum, weighted_money_sum
from shoplens.operators.products import event_items
from shoplens.operators.shards import daily_shards, is_good_row, shard_day
from shoplens.sources.tables import keep


def _copies(rows: DataFrame, count_name: str = "_copies") -> DataFrame:
    """Each distinct row once with the number of times it occurs.

    Grouping compares NULLs as equal and floats by value (Spark normalizes
    -0.0 and NaN in grouping keys).
    """
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(count_name))


#: Hashes that are sent to every task at most.
MOST_HASHES = 2_000_000


def _copies_of_many(rows: DataFrame) -> DataFrame:
    """As ``_copies``, for wide rows of which most occur once.

    Equal rows have equal hashes. Rows whose hash occurs once are passed on
    where they are read; only the others are brought together and compared in
    full. If too many hashes are shared, all rows are compared.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    shared = keep(counts.where("n > 1").select("_hash"))
    if shared.count() > MOST_HASHES:
        return _copies(rows)
    alone = hashed.join(F.broadcast(shared), "_hash", "left_anti").drop("_hash")
    together = hashed.join(F.broadcast(shared), "_hash", "left_semi").drop("_hash")
    return alone.withColumn("_copies", F.lit(1).cast("bigint")).unionByName(_copies(together))


def shard_validation(events: DataFrame) -> DataFrame:
    """One profile row per shard (intraday ones included).

    Row counts, date problems, missing visitor ids and exact repeated rows.
    The whole-row grouping runs once; the per-shard figures are sums over
    its output.
    """
    day = shard_day()
    per_row = _copies_of_many(events)
    event_date = F.col("event_date")
    parsed = parse_day(event_date)
    copies = F.col("_copies")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    return per_row.groupBy(S.SHARD_COLUMN).agg(
        F.sum(copies).cast("bigint").alias("rows"),
        rows_where(event_date.isNull()).alias("null_date"),
        rows_where(event_date.isNotNull() & parsed.isNull()).alias("bad_date"),
        rows_where(parsed.isNotNull() & (event_date != day)).alias("other_day"),
        rows_where(F.col("user_pseudo_id").isNull()).alias("null_visitor"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    ).select(
        S.SHARD_COLUMN,
        parse_day(shard_day()).alias("shard_date"),
        F.col(S.SHARD_COLUMN).startswith(S.INTRADAY_PREFIX).alias("is_intraday"),
        "rows",
        "null_date",
        "bad_date",
        "other_day",
        "null_visitor",
        "repeated_rows",
    )


def dedupe_events(loaded: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column (nested ones included)."""
    return _copies_of_many(loaded).drop("_copies")


def duplicate_event_report(loaded: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows, repeats, repeated purchases, inflated revenue.

    Inflated revenue is what the repeats add: each distinct row's revenue
    times its extra copies.
    """
    per_row = _copies_of_many(loaded)
    copies = F.col("_copies")
    is_purchase = F.col("event_name") == F.lit(S.PURCHASE)
    extra = copies - F.lit(1)
    return per_row.groupBy("event_date").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(extra).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(is_purchase, extra)), F.lit(0)).cast("bigint").alias(
            "repeated_purchases"
        ),
        weighted_money_sum("ecommerce.purchase_revenue", extra).alias("inflated_revenue"),
    )


def transaction_conflicts(loaded: DataFrame) -> DataFrame:
    """Transaction ids recorded on more than one purchase row.

    ``(not set)`` is included. Distinct rows compare all columns.
    """
    purchases = loaded.where(
        (F.col("event_name") == F.lit(S.PURCHASE)) & F.col("ecommerce.transaction_id").isNotNull()
    )
    per_row = _copies(purchases).withColumn("transaction_id", F.col("ecommerce.transaction_id"))
    copies = F.col("_copies")
    return (
        per_row.groupBy("transaction_id")
        .agg(
            F.sum(copies).cast("bigint").alias("purchase_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("event_date").alias("days"),
            F.count_distinct("user_pseudo_id").alias("visitors"),
            weighted_money_sum("ecommerce.purchase_revenue", copies).alias("revenue_total"),
        )
        .where(F.col("purchase_rows") > 1)
    )


def refund_without_purchase(loaded: DataFrame) -> DataFrame:
    """Per day: refunds, those with no matching purchase, and their value.

    Only purchase ids that also occur on a refund matter, so purchases are
    first semi-joined with the refunds' distinct ids (refunds are few; at
    run time adaptive execution broadcasts that side once it has measured
    it) and only the matching ids are de-duplicated and joined back.
    """
    txn = F.col("ecommerce.transaction_id")
    refunds = loaded.where(F.col("event_name") == F.lit(S.REFUND)).select(
        F.col(S.PARTITION_COLUMN),
        txn.alias("transaction_id"),
        F.col("ecommerce.refund_value").alias("refund_value"),
    )
    refund_ids = refunds.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    purchased = (
        loaded.where((F.col("event_name") == F.lit(S.PURCHASE)) & txn.isNotNull())
        .select(txn.alias("transaction_id"))
        .join(refund_ids, on="transaction_id", how="left_semi")
        .distinct()
        .withColumn("_purchased", F.lit(True))
    )
    matched = refunds.join(purchased, on="transaction_id", how="left")
    orphan = (
        F.col("transaction_id").isNull()
        | (F.col("transaction_id") == F.lit(S.NOT_SET))
        | F.col("_purchased").isNull()
    )
    return matched.groupBy(F.col(S.PARTITION_COLUMN).alias("report_date")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_if(orphan).alias("orphaned"),
        money_sum(F.when(orphan, F.col("refund_value"))).alias("orphaned_value"),
    )


def late_event_report(loaded: DataFrame) -> DataFrame:
    """Per day: rows, rows over 1 h and 24 h late, the longest delay, early rows."""
    delay = F.unix_micros(F.col("received_at")) - F.col("event_timestamp")
    hour = F.lit(3_600_000_000)
    return loaded.groupBy(F.col(S.PARTITION_COLUMN).alias("report_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > hour).alias("late_1h"),
        F.count_if(delay > hour * 24).alias("late_24h"),
        (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        F.count_if(delay < 0).alias("early_rows"),
    )


def heavy_visitors_daily(loaded: DataFrame, share: float = 0.05) -> DataFrame:
    """Visitor ids with at least ``share`` of a day's rows.

    Both counts are aggregates (per day and visitor, per day), joined on the
    day; neither needs a window over a day's rows.
    """
    day = F.col(S.PARTITION_COLUMN).alias("report_date")
    per_day = loaded.groupBy(day).agg(F.count(F.lit(1)).alias("day_rows"))
    per_visitor = (
        loaded.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(day, "user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("visitor_rows"))
    )
    return (
        per_visitor.join(per_day, on="report_date")
        .where(F.col("visitor_rows") >= F.col("day_rows") * F.lit(share))
        .select(
            "report_date",
            "user_pseudo_id",
            "visitor_rows",
            "day_rows",
            (F.col("visitor_rows") / F.col("day_rows")).alias("share"),
        )
    )


def reconcile_product_revenue(loaded: DataFrame) -> DataFrame:
    """Per day: order revenue against the item revenue feeding the product report."""
    day = F.col(S.PARTITION_COLUMN).alias("report_date")
    gross = loaded.groupBy(day).agg(money_sum("ecommerce.purchase_revenue").alias("gross_revenue"))
    items = event_items(
        loaded, S.PURCHASE, ("item_name", "item_revenue"), (S.PARTITION_COLUMN,)
    )
    has_name = F.col("item_name").isNotNull() & (F.col("item_name") != F.lit(S.NOT_SET))
    item_totals = items.groupBy(day).agg(
        money_sum(F.when(has_name, F.col("item_revenue"))).alias("named_item_revenue"),
        money_sum("item_revenue").alias("all_item_revenue"),
    )
    joined = gross.join(item_totals, on="report_date", how="left")
    named_rev = F.coalesce(F.col("named_item_revenue"), F.lit(0.0))
    all_rev = F.coalesce(F.col("all_item_revenue"), F.lit(0.0))
    return joined.select(
        "report_date",
        "gross_revenue",
        named_rev.alias("named_item_revenue"),
        all_rev.alias("all_item_revenue"),
        (all_rev - named_rev).alias("unnamed_item_revenue"),
        (F.col("gross_revenue") - all_rev).alias("gap"),
    )


def reconcile_weekly_daily(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Check the weekly report against sums and maxima of its days.

    Both inputs are reports (one row per day or week), so this is small.
    """
    days = daily.groupBy(week_start("Report_Date").alias("report_week")).agg(
        F.count(F.lit(1)).alias("days"),
        money_sum("Gross_Revenue").alias("gross_daily_sum"),
        money_sum("Refund_Amount").alias("refund_daily_sum"),
        F.sum("Total_Sessions_Started").cast("bigint").alias("sessions_daily_sum"),
        F.max("Total_Orders").alias("orders_daily_max"),
        F.sum("Total_Orders").cast("bigint").alias("orders_daily_sum"),
        F.max("Unique_Customers").alias("customers_daily_max"),
        F.sum("Unique_Customers").cast("bigint").alias("customers_daily_sum"),
    )
    w = weekly.join(days, on="report_week", how="left")

    def between(value: str, low: str, high: str) -> Column:
        return (F.col(value) >= F.col(low)) & (F.col(value) <= F.col(high))

    return w.select(
        "report_week",
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
        "gross_daily_sum",
        (F.col("gross_revenue") - F.col("gross_daily_sum")).alias("gross_diff"),
        "refund_daily_sum",
        (F.col("refund_amount") - F.col("refund_daily_sum")).alias("refund_diff"),
        "sessions_daily_sum",
        (F.col("total_sessions_started") - F.col("sessions_daily_sum")).alias("sessions_diff"),
        "orders_daily_max",
        "orders_daily_sum",
        "customers_daily_max",
        "customers_daily_sum",
        F.coalesce(
            between("total_orders", "orders_daily_max", "orders_daily_sum")
            & between("unique_customers", "customers_daily_max", "customers_daily_sum"),
            F.lit(False),
        ).alias("within_bounds"),
    )


def partition_audit(events: DataFrame, raw: DataFrame, days: DataFrame) -> DataFrame:
    """Per calendar day of ``days`` (column ``audit_date``): shard rows vs raw rows.

    Source and raw table are each aggregated to one row per day before the
    joins, so the joins are between small per-day tables.
    """
    shards = daily_shards(events)
    shard_counts = shards.groupBy(parse_day(S.SHARD_COLUMN).alias("audit_date")).agg(
        F.count(F.lit(1)).alias("shard_rows"),
        F.count_if(is_good_row(F.col(S.SHARD_COLUMN))).alias("good_rows"),
    )
    raw_counts = raw.groupBy(F.col(S.PARTITION_COLUMN).alias("audit_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(S.INGESTION_COLUMN).alias("load_runs"),
    )
    out = days.join(shard_counts, "audit_date", "left").join(raw_counts, "audit_date", "left")
    zero = F.lit(0).cast("bigint")
    good = F.coalesce(F.col("good_rows"), zero)
    raw_rows = F.coalesce(F.col("raw_rows"), zero)
    return out.select(
        "audit_date",
        F.coalesce(F.col("shard_rows"), zero).alias("shard_rows"),
        good.alias("good_rows"),
        raw_rows.alias("raw_rows"),
        (raw_rows == good).alias("matches"),
        F.coalesce(F.col("load_runs"), zero).alias("load_runs"),
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Refused rows of the quarantine table per shard day and reason."""
    return quarantined.groupBy(parse_day(shard_day()).alias("load_date"), "reason").agg(
        F.count(F.lit(1)).alias("refused_rows")
    )
