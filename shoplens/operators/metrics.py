"""Business measures per period, and per period and dimension.

One definition serves the daily, weekly and monthly reports and the
breakdowns by country, device and traffic source. Within a group:

* gross revenue: sum of ``ecommerce.purchase_revenue`` (NULL as 0), any event
* refund amount: the same for ``ecommerce.refund_value``
* net revenue: gross - refund (may be negative)
* total orders: distinct non-NULL ``ecommerce.transaction_id``, any event,
  the ``(not set)`` placeholder included
* average order value: gross / orders, NULL without orders
* unique customers: distinct non-NULL ``user_pseudo_id``
* new customers: distinct ``user_pseudo_id`` on ``first_visit`` events
* returning customers: unique - new
* sessions started: count of ``session_start`` events
* conversion rate: orders / sessions, NULL without sessions (may exceed 1)

Event names compare exactly; repeated rows count every time.

Plan: one scan feeds one aggregate. Catalyst rewrites the three exact
distinct counts into an ``Expand`` followed by a partial aggregate in the
same stage, so the shuffle carries distinct (group, value) pairs per task,
not events; a visitor holding a large share of all rows collapses to one row
per task before the exchange. The ``FILTER`` form keeps the expansion at
three copies rather than four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import month_start, week_start
from shoplens.functions.money import money_sum, safe_divide


def _base_measures() -> list[Column]:
    return [
        money_sum("ecommerce.purchase_revenue").alias("_gross"),
        money_sum("ecommerce.refund_value").alias("_refund"),
        F.count_distinct(F.col("ecommerce.transaction_id")).alias("_orders"),
        F.count_distinct(F.col("user_pseudo_id")).alias("_customers"),
        F.expr(
            f"count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = '{S.FIRST_VISIT}')"
        ).alias("_new"),
        F.count_if(F.col("event_name") == F.lit(S.SESSION_START)).alias("_sessions"),
    ]


def _derived(names: dict[str, str]) -> list[Column]:
    g, r, o = F.col("_gross"), F.col("_refund"), F.col("_orders")
    c, n, s = F.col("_customers"), F.col("_new"), F.col("_sessions")
    values = {
        "gross_revenue": g,
        "refund_amount": r,
        "net_revenue": g - r,
        "total_orders": o,
        "average_order_value": safe_divide(g, o),
        "unique_customers": c,
        "new_customers": n,
        "returning_customers": c - n,
        "total_sessions_started": s,
        "conversion_rate": safe_divide(o, s),
    }
    return [values[m].alias(names.get(m, m)) for m in S.MEASURES]


def business_metrics(
    events: DataFrame, keys: dict[str, Column], names: dict[str, str] | None = None
) -> DataFrame:
    """The ten measures per group of ``keys`` (output name -> expression).

    ``events`` needs ``ecommerce``, ``user_pseudo_id`` and ``event_name``.
    ``names`` renames measures (see ``schema.DAILY_REPORT_NAMES``).
    """
    names = names or {}
    grouped = events.groupBy(*[expr.alias(name) for name, expr in keys.items()])
    return grouped.agg(*_base_measures()).select(*keys, *_derived(names))


def daily_report(events: DataFrame) -> DataFrame:
    """Daily report with its capitalized column names, one row per loaded day."""
    names = S.DAILY_REPORT_NAMES
    return business_metrics(events, {names["period"]: F.col(S.PARTITION_COLUMN)}, names)


def weekly_report(events: DataFrame) -> DataFrame:
    """ISO-week report (weeks start on Monday), computed from events, not days."""
    return business_metrics(events, {"report_week": week_start(S.PARTITION_COLUMN)})


def monthly_report(events: DataFrame) -> DataFrame:
    """Calendar-month report keyed by the month's first day."""
    return business_metrics(events, {"report_month": month_start(S.PARTITION_COLUMN)})


def daily_breakdown(events: DataFrame, name: str, dimension: Column) -> DataFrame:
    """Daily measures per day and one dimension; NULL is its own group."""
    return business_metrics(events, {"report_date": F.col(S.PARTITION_COLUMN), name: dimension})


def by_country(events: DataFrame) -> DataFrame:
    return daily_breakdown(events, "country", F.col("geo.country"))


def by_device_category(events: DataFrame) -> DataFrame:
    return daily_breakdown(events, "device_category", F.col("device.category"))


def by_traffic_source(events: DataFrame) -> DataFrame:
    """Per day and ``source / medium``; NULL when either part is NULL."""
    source_medium = F.concat(
        F.col("traffic_source.source"), F.lit(" / "), F.col("traffic_source.medium")
    )
    return daily_breakdown(events, "source_medium", source_medium)


def source_conversion(events: DataFrame) -> DataFrame:
    """Sessions, distinct orders and conversion per week and the events' own source and medium."""
    source = F.col("traffic_source")
    return (
        events.groupBy(
            week_start(F.col(S.PARTITION_COLUMN)).alias("report_week"),
            source["source"].alias("source"), source["medium"].alias("medium"),
        )
        .agg(
            F.count_if(F.col("event_name") == "session_start").alias("sessions"),
            F.count_distinct("ecommerce.transaction_id").alias("orders"),
        )
        .withColumn("conversion_rate", F.when(F.col("sessions") > 0, F.col("orders") / F.col("sessions")))
    )
