"""Visitor-level analytics: history, retention, funnel, value, identity, profiles.

Every per-visitor step is an aggregate (``min``, ``max_by``, distinct
pairs), never a window over all of a visitor's events, so a shared or
automated client holding a large share of all rows is combined map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens import schema as S
from shoplens.functions.dates import parse_day, week_start
from shoplens.functions.money import money_sum, safe_divide

VISITOR = "user_pseudo_id"


def _visitor_days(loaded: DataFrame) -> DataFrame:
    """Distinct (visitor, day) pairs of events with a visitor id."""
    return (
        loaded.where(F.col(VISITOR).isNotNull())
        .select(VISITOR, F.col(S.PARTITION_COLUMN).alias("day"))
        .distinct()
    )


def history_new_returning(loaded: DataFrame) -> DataFrame:
    """Per day: visitors, those seen for the first time ever, and the rest."""
    pairs = _visitor_days(loaded)
    first = pairs.groupBy(VISITOR).agg(F.min("day").alias("first_day"))
    flagged = pairs.join(first, on=VISITOR)
    return (
        flagged.groupBy(F.col("day").alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count_if(F.col("day") == F.col("first_day")).alias("first_seen"),
        )
        .withColumn("returning", F.col("visitors") - F.col("first_seen"))
    )


def weekly_retention(loaded: DataFrame) -> DataFrame:
    """Per first-seen week and later week: cohort size, active visitors, retention."""
    weeks = _visitor_days(loaded).select(VISITOR, week_start("day").alias("week")).distinct()
    cohorts = weeks.groupBy(VISITOR).agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohorts, on=VISITOR)
        .groupBy(
            "cohort_week",
            (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count(F.lit(1)).alias("active_visitors"))
    )
    return active.join(sizes, on="cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_visitors",
        safe_divide("active_visitors", "cohort_size").alias("retention"),
    )


FUNNEL_STEPS = {
    "viewed": S.VIEW_ITEM,
    "carted": S.ADD_TO_CART,
    "checked_out": S.BEGIN_CHECKOUT,
    "purchased": S.PURCHASE,
}


def daily_funnel(loaded: DataFrame) -> DataFrame:
    """Per day: visitors, and visitors with at least one event of each step."""
    rows = loaded.where(F.col(VISITOR).isNotNull())
    per_visitor = rows.groupBy(F.col(S.PARTITION_COLUMN).alias("report_date"), VISITOR).agg(
        *[
            F.max(F.col("event_name") == F.lit(name)).alias(step)
            for step, name in FUNNEL_STEPS.items()
        ]
    )
    return per_visitor.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("visitors"),
        *[F.count_if(F.col(step)).alias(step) for step in FUNNEL_STEPS],
    )


def customer_lifetime_value(loaded: DataFrame) -> DataFrame:
    """Per visitor with a purchase or refund: purchases, orders, revenue, refunds, dates."""
    is_purchase = F.col("event_name") == F.lit(S.PURCHASE)
    is_refund = F.col("event_name") == F.lit(S.REFUND)
    txn = F.col("ecommerce.transaction_id")
    rows = loaded.where(F.col(VISITOR).isNotNull() & (is_purchase | is_refund))
    order_id = F.when(is_purchase & (txn != F.lit(S.NOT_SET)), txn)
    return rows.groupBy(VISITOR).agg(
        F.count_if(is_purchase).alias("purchases"),
        F.count_distinct(order_id).alias("orders"),
        money_sum(F.when(is_purchase, F.col("ecommerce.purchase_revenue"))).alias("revenue"),
        money_sum(F.when(is_refund, F.col("ecommerce.refund_value"))).alias("refunds"),
        F.min(F.when(is_purchase, F.col(S.PARTITION_COLUMN))).alias("first_purchase"),
        F.max(F.when(is_purchase, F.col(S.PARTITION_COLUMN))).alias("last_purchase"),
    )


def identity_links(loaded: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct (pseudo id, signed-in id) pairs from events and profile snapshots."""
    def pairs(df: DataFrame) -> DataFrame:
        return df.where(F.col(VISITOR).isNotNull() & F.col("user_id").isNotNull()).select(
            VISITOR, "user_id"
        )

    return pairs(loaded).unionByName(pairs(profiles)).distinct()


def stitch_identities(links: DataFrame) -> DataFrame:
    """Connected components of pseudo ids joined through shared signed-in ids.

    A component's person_id is its least pseudo id. The rounds grow with the
    logarithm of the longest chain of links.
    """
    # the prefixes keep the two kinds of id apart and sort pseudo ids first
    pairs = links.select(
        F.concat(F.lit("p:"), F.col(VISITOR)).alias("pseudo"), F.concat(F.lit("u:"), F.col("user_id")).alias("user")
    )
    labels = connected_components(pairs, "pseudo", "user").where(F.col("node").startswith("p:")).select(
        F.substring("node", 3, 1 << 30).alias(VISITOR), F.substring("component", 3, 1 << 30).alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="label").select(
        VISITOR, F.col("label").alias("person_id"), "group_size"
    )


PROFILE_ORDER = ("last_updated_date", "occurrence_date", "last_active_timestamp")


def latest_profiles(snapshots: DataFrame, count_column: str = "_snapshots") -> DataFrame:
    """Per visitor, the snapshot with the greatest update, occurrence and activity.

    ``snapshots`` may carry a count column (for merged state); otherwise each
    row counts once. Ordering is on ``yyyyMMdd`` text, which sorts as dates.
    The winner is chosen with ``max_by`` over an ordering struct: an
    aggregate, so it is combined map-side and is independent of the order
    snapshots arrive in.
    """
    columns = [c for c in snapshots.columns if c not in (VISITOR, count_column)]
    counted = snapshots if count_column in snapshots.columns else snapshots.withColumn(
        count_column, F.lit(1).cast("bigint")
    )
    order = F.struct(*[F.col(c) for c in PROFILE_ORDER], F.struct(*[F.col(c) for c in columns]))
    return counted.groupBy(VISITOR).agg(
        F.max_by(F.struct(*columns), order).alias("_row"),
        F.sum(count_column).cast("bigint").alias(count_column),
    ).select(VISITOR, "_row.*", count_column)


def country_day_picks(snapshots: DataFrame) -> DataFrame:
    """One snapshot per visitor and occurrence day: its country and ordering key.

    The kept snapshot has the greatest ``last_updated_date``, then
    ``last_active_timestamp``; ``geo`` NULL gives a NULL country. Input may
    also be earlier picks (same columns), so picks merge with new snapshots.
    """
    if "country" not in snapshots.columns:
        snapshots = snapshots.select(
            VISITOR,
            "occurrence_date",
            "last_updated_date",
            "last_active_timestamp",
            F.col("geo.country").alias("country"),
        )
    key = F.struct(F.col("last_updated_date"), F.col("last_active_timestamp"), F.col("country"))
    return snapshots.groupBy(VISITOR, "occurrence_date").agg(
        F.max_by(F.struct("last_updated_date", "last_active_timestamp", "country"), key).alias("_s")
    ).select(VISITOR, "occurrence_date", "_s.*")


def country_spells(day_picks: DataFrame) -> DataFrame:
    """Spells of unchanged country per visitor from one pick per visitor and day.

    A spell is a maximal run of consecutive snapshots with the same country
    (NULL equals NULL). The gaps-and-islands windows run per visitor over at
    most one row per day, a bound set by the calendar rather than the data.
    """
    w = Window.partitionBy(VISITOR).orderBy("occurrence_date")
    first_row = F.lag("occurrence_date").over(w).isNull()
    changed = first_row | ~F.lag("country").over(w).eqNullSafe(F.col("country"))
    spells = day_picks.withColumn("_new_spell", changed).where(F.col("_new_spell"))
    next_start = F.lead("occurrence_date").over(w)
    return spells.select(
        VISITOR,
        "country",
        parse_day("occurrence_date").alias("valid_from"),
        parse_day(next_start).alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )
