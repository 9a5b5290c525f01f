"""Runnable jobs: each takes a Spark session and a source folder.

A source folder holds the Parquet tables described in
``shoplens.sources.events``. Analytics jobs return a DataFrame computed
from the source (over "loaded events": the good rows of every daily shard,
as a full load stores them, without writing anything). Jobs that maintain
tables take a ``warehouse``; when none is given they work in a new scratch
warehouse under the cluster's shared folder (``spark.checkpoint.dir``).

Parameters default to the scheduled job's values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens import schema as S
from shoplens.operators import (
    alerts,
    approx,
    catalog,
    journeys,
    metrics,
    orders,
    pages,
    products,
    propensity,
    quality,
    sessions,
    shards,
    visitors,
)
from shoplens.functions.dates import check_day
from shoplens.plans import ingest, profiles, refresh, reports
from shoplens.sources.events import (
    read_load_requests,
    read_product_catalog,
    read_site_events,
    read_visitor_profiles,
)
from shoplens.sources.tables import Warehouse, scratch_warehouse

UTC = dt.timezone.utc
# Load time stamped on rows by the enrichment job unless another is given.
DEFAULT_LOAD_TIME = dt.datetime(2021, 2, 1, 2, 0, 0, tzinfo=UTC)
# Time at which the catalog is read by default.
DEFAULT_CATALOG_TIME = dt.datetime(2021, 1, 31, 23, 59, 59, tzinfo=UTC)
# The seven days of the default date-list load.
DEFAULT_DATE_LIST = [f"202012{d:02d}" for d in range(1, 8)]


def loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good rows of all daily shards, with ``parsed_event_date``, as a load stores them."""
    return shards.loaded_events(read_site_events(spark, source_dir), DEFAULT_LOAD_TIME)


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    """The given warehouse, or a new scratch one under the shared folder."""
    return warehouse if warehouse is not None else scratch_warehouse(spark)


# Source shards -------------------------------------------------------------


def shard_scan(spark: SparkSession, source_dir: str, day: str = "20201215") -> DataFrame:
    """One day's daily shard with all columns, as the load reads it."""
    return shards.shard_scan(read_site_events(spark, source_dir), day)


def shard_range_scan(
    spark: SparkSession, source_dir: str, start: str = "20201127", end: str = "20201130"
) -> DataFrame:
    """All shards whose name lies in ``[start, end]`` as text, as one bag of rows."""
    return shards.shard_range_scan(read_site_events(spark, source_dir), start, end)


def shard_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every shard: rows, date problems, missing visitors, repeats."""
    return quality.shard_validation(read_site_events(spark, source_dir))


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily-shard rows a load refuses, with the reason."""
    return shards.quarantine_rows(read_site_events(spark, source_dir))


def enrich_events(
    spark: SparkSession, source_dir: str, ingested_at: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Good rows with ``parsed_event_date`` and one ``ingestion_timestamp``."""
    return shards.loaded_events(read_site_events(spark, source_dir), ingested_at)


def unnest_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item of every loaded event, with the event's identifying fields."""
    return pages.unnest_items(loaded(spark, source_dir))


def flatten_event_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event parameter of every loaded event."""
    return pages.flatten_event_params(loaded(spark, source_dir))


def dedupe_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good rows with exact repeats removed (``table_suffix`` dropped)."""
    good = shards.good_rows(read_site_events(spark, source_dir)).drop(S.SHARD_COLUMN)
    return quality.dedupe_events(good)


def duplicate_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: exact repeated rows and the revenue they add."""
    return quality.duplicate_event_report(loaded(spark, source_dir))


# Business reports and breakdowns ------------------------------------------


def daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report computed straight from the source, without tables."""
    return metrics.daily_report(loaded(spark, source_dir))


def weekly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ISO-week report computed straight from the source, without tables."""
    return metrics.weekly_report(loaded(spark, source_dir))


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product report computed straight from the source, without tables."""
    return products.product_report(loaded(spark, source_dir))


def monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The business measures per calendar month."""
    return metrics.monthly_report(loaded(spark, source_dir))


def daily_metrics_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The business measures per day and visitor country."""
    return metrics.by_country(loaded(spark, source_dir))


def daily_metrics_by_device_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The business measures per day and device category."""
    return metrics.by_device_category(loaded(spark, source_dir))


def daily_metrics_by_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The business measures per day and traffic source / medium."""
    return metrics.by_traffic_source(loaded(spark, source_dir))


def product_metrics_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product revenue and quantity per day and product name."""
    return products.product_daily(loaded(spark, source_dir))


def product_metrics_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product revenue and quantity per ISO week and product name."""
    return products.product_weekly(loaded(spark, source_dir))


def product_metrics_by_item_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product totals per item id, with its name variants and unnamed items."""
    return products.product_by_item_id(loaded(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ranked."""
    return products.top_products(product_report(spark, source_dir), n)


def product_metrics_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase items per category of the catalog's latest row for their id."""
    return products.product_by_category(
        loaded(spark, source_dir), read_product_catalog(spark, source_dir)
    )


def product_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunded revenue, quantity and refund transactions per product name."""
    return products.product_refunds(loaded(spark, source_dir))


def refund_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunded over sold quantity per month and product name."""
    return products.refund_rates(loaded(spark, source_dir))


def traffic_source_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, orders and conversion per week, traffic source and medium."""
    return metrics.source_conversion(loaded(spark, source_dir))


def item_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names that differ only in case, spacing or Unicode form."""
    return products.item_name_variants(loaded(spark, source_dir))


def unknown_items_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchased item ids missing from the catalog, with their revenue."""
    return products.unknown_items(loaded(spark, source_dir), read_product_catalog(spark, source_dir))


def transaction_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids recorded on more than one purchase row."""
    good = shards.good_rows(read_site_events(spark, source_dir))
    return quality.transaction_conflicts(good)


def refund_without_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: refunds whose transaction has no purchase."""
    return quality.refund_without_purchase(loaded(spark, source_dir))


def reconcile_weekly_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly report checked against sums and maxima of its days."""
    events = loaded(spark, source_dir)
    return quality.reconcile_weekly_daily(
        metrics.daily_report(events), metrics.weekly_report(events)
    )


def reconcile_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: order revenue against item revenue."""
    return quality.reconcile_product_revenue(loaded(spark, source_dir))


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: how late events arrived after they happened."""
    return quality.late_event_report(loaded(spark, source_dir))


def heavy_visitors_daily(spark: SparkSession, source_dir: str, share: float = 0.05) -> DataFrame:
    """Visitor ids holding at least ``share`` of a day's events."""
    return quality.heavy_visitors_daily(loaded(spark, source_dir), share)


# Visitors and sessions ------------------------------------------------------


def history_new_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: visitors seen for the first time ever, and returning ones."""
    return visitors.history_new_returning(loaded(spark, source_dir))


def weekly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-seen week: visitors active in each later week."""
    return visitors.weekly_retention(loaded(spark, source_dir))


def daily_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: visitors reaching item view, cart, checkout and purchase."""
    return visitors.daily_funnel(loaded(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visitor: purchases, orders, revenue, refunds and purchase dates."""
    return visitors.customer_lifetime_value(loaded(spark, source_dir))


def user_identity_stitching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browser ids grouped into one person through shared signed-in ids."""
    links = visitors.identity_links(
        loaded(spark, source_dir), read_visitor_profiles(spark, source_dir)
    )
    return visitors.stitch_identities(links)


def sessions_by_ga_session_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visit by the collector's session id."""
    return sessions.sessions_by_ga_session_id(loaded(spark, source_dir))


def session_conversion_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: visits by session id and the share with a purchase."""
    return sessions.session_conversion_daily(loaded(spark, source_dir))


def sessionize_by_inactivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor sessions split by 30 minutes without an event."""
    return sessions.sessionize_by_inactivity(loaded(spark, source_dir))


def daily_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and page path: views and distinct visitors."""
    return pages.daily_page_views(loaded(spark, source_dir))


def catalog_as_of(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_CATALOG_TIME
) -> DataFrame:
    """The catalog row in force for each item at ``as_of``."""
    return catalog.catalog_as_of(read_product_catalog(spark, source_dir), as_of)


# Approximate analytics ------------------------------------------------------


def approx_daily_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: estimated distinct visitors and orders."""
    return approx.approx_daily_unique(loaded(spark, source_dir))


def approx_weekly_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ISO week: visitor estimates merged from daily sketches."""
    return approx.approx_weekly_unique(loaded(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile order value."""
    return approx.approx_order_value_quantiles(loaded(spark, source_dir))


def approx_top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names selling at least 1% of all units."""
    return approx.heavy_products_by_quantity(loaded(spark, source_dir))


# Jobs that maintain tables --------------------------------------------------


def bootstrap_raw_table(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the raw table unless it exists; describe its columns and row count."""
    wh = _warehouse(spark, warehouse)
    ingest.bootstrap_raw_table(spark, read_site_events(spark, source_dir), wh)
    return ingest.raw_table_columns(spark, wh)


def load_day(
    spark: SparkSession,
    source_dir: str,
    day: str = "20201215",
    warehouse: Warehouse | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Replace one day of the raw table from its daily shard."""
    wh = _warehouse(spark, warehouse)
    return ingest.load_day(spark, read_site_events(spark, source_dir), wh, day, ingested_at)


def load_range(
    spark: SparkSession,
    source_dir: str,
    start: str = S.DEFAULT_RANGE[0],
    end: str = S.DEFAULT_RANGE[1],
    warehouse: Warehouse | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Replace every day of a range in one pass; days without a shard are emptied."""
    wh = _warehouse(spark, warehouse)
    return ingest.load_range(
        spark, read_site_events(spark, source_dir), wh, start, end, ingested_at
    )


def load_dates(
    spark: SparkSession,
    source_dir: str,
    entries: list[str | None] | None = None,
    warehouse: Warehouse | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Load a list of days, reporting each entry's status."""
    wh = _warehouse(spark, warehouse)
    days = DEFAULT_DATE_LIST if entries is None else entries
    return ingest.load_dates(spark, read_site_events(spark, source_dir), wh, days, ingested_at)


def backfill_range(
    spark: SparkSession,
    source_dir: str,
    start: str = S.DEFAULT_RANGE[0],
    end: str = S.DEFAULT_RANGE[1],
    warehouse: Warehouse | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Load each day of a range that has a shard; missing days are left alone."""
    wh = _warehouse(spark, warehouse)
    return ingest.backfill_range(
        spark, read_site_events(spark, source_dir), wh, start, end, ingested_at
    )


def append_shard(
    spark: SparkSession,
    source_dir: str,
    day: str = "20201215",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append one daily shard's good rows, keeping duplicates."""
    wh = _warehouse(spark, warehouse)
    return ingest.append_shard(spark, read_site_events(spark, source_dir), wh, day)


def intraday_upsert(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep each day from its daily shard, or its intraday shard until then."""
    wh = _warehouse(spark, warehouse)
    return ingest.intraday_upsert(spark, read_site_events(spark, source_dir), wh)


def run_load_requests(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run every logged load request in order and report each one's outcome."""
    wh = _warehouse(spark, warehouse)
    return ingest.run_load_requests(
        spark, read_site_events(spark, source_dir), wh, read_load_requests(spark, source_dir)
    )


def refresh_all(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the scheduled range, rebuild the three reports and export them."""
    wh = _warehouse(spark, warehouse)
    return refresh.refresh_all(spark, read_site_events(spark, source_dir), wh)


def visitor_profile_upsert(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all visitor snapshots into the current-profile table and return it."""
    wh = _warehouse(spark, warehouse)
    return profiles.upsert_profiles(spark, read_visitor_profiles(spark, source_dir), wh)


def visitor_country_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all visitor snapshots into the country history and return it."""
    wh = _warehouse(spark, warehouse)
    return profiles.merge_country_history(spark, read_visitor_profiles(spark, source_dir), wh)


# Orders, journeys and predictions ------------------------------------------


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in one transaction, counted per week."""
    return orders.product_affinity(loaded(spark, source_dir))


def sold_against_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each product sold for against its catalog price at the time of each sale."""
    return orders.sold_against_list_price(loaded(spark, source_dir), read_product_catalog(spark, source_dir))


def build_order_table(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the table of orders, partitioned by order date, and return it."""
    wh = _warehouse(spark, warehouse)
    return reports.build_order_table(spark, loaded(spark, source_dir), wh)


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each page leads to each next page within a visit."""
    return journeys.page_transitions(loaded(spark, source_dir))


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per day and the last campaign that the visitor followed in 30 days."""
    return journeys.campaign_attribution(loaded(spark, source_dir))


def purchase_propensity(spark: SparkSession, source_dir: str, day: str = "20210123") -> DataFrame:
    """How likely each recently active visitor is to buy in the week after ``day``."""
    return propensity.purchase_propensity(loaded(spark, source_dir), check_day(day))


def metric_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which revenue, orders or sessions broke from their usual level."""
    return alerts.metric_alerts(loaded(spark, source_dir))
