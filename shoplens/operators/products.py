"""Per-product reports over the ``items`` list of events.

Items are flattened with ``inline`` over an ``arrays_zip`` of just the item
fields a report needs, so the Parquet scan reads those nested fields only.
The event-name filter is applied before flattening and reaches the scan as a
pushed filter. Aggregates are hash aggregates with map-side combine, so a
best-selling product does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import week_start
from shoplens.functions.money import count_sum, money_sum
from shoplens.functions.params import item_fields
from shoplens.functions.text import fold_name


def event_items(
    events: DataFrame, event_name: str | None, fields: tuple[str, ...], keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per element of ``items`` with ``keep`` event columns and ``fields``.

    An empty or NULL list gives no row; a NULL element gives a row of NULLs.
    """
    rows = events
    if event_name is not None:
        rows = rows.where(F.col("event_name") == F.lit(event_name))
    return rows.select(*keep, F.inline(item_fields(*fields)))


def named(items: DataFrame) -> DataFrame:
    """Items with a real name: not NULL and not ``(not set)``; '' is kept."""
    return items.where(F.col("item_name").isNotNull() & (F.col("item_name") != F.lit(S.NOT_SET)))


def _totals(revenue: str = "item_revenue", quantity: str = "quantity") -> list[Column]:
    return [money_sum(revenue), count_sum(quantity)]


def product_report(events: DataFrame) -> DataFrame:
    """Revenue and quantity per exact item name over named items of purchases."""
    items = named(event_items(events, S.PURCHASE, ("item_name", "item_revenue", "quantity")))
    revenue, quantity = _totals()
    return items.groupBy(F.col("item_name").alias("Product_Name")).agg(
        revenue.alias("Total_Revenue"), quantity.alias("Total_Quantity_Sold")
    )


def product_by_period(events: DataFrame, period_name: str, period: Column) -> DataFrame:
    """The product report split by a period of ``parsed_event_date``."""
    items = named(
        event_items(
            events, S.PURCHASE, ("item_name", "item_revenue", "quantity"), (S.PARTITION_COLUMN,)
        )
    )
    revenue, quantity = _totals()
    return items.groupBy(period.alias(period_name), F.col("item_name").alias("product_name")).agg(
        revenue.alias("total_revenue"), quantity.alias("total_quantity_sold")
    )


def product_daily(events: DataFrame) -> DataFrame:
    return product_by_period(events, "report_date", F.col(S.PARTITION_COLUMN))


def product_weekly(events: DataFrame) -> DataFrame:
    return product_by_period(events, "report_week", week_start(S.PARTITION_COLUMN))


def product_by_item_id(events: DataFrame) -> DataFrame:
    """Totals per item id (NULL is a group) with name variants and unnamed items."""
    items = event_items(events, S.PURCHASE, ("item_id", "item_name", "item_revenue", "quantity"))
    unnamed = F.col("item_name").isNull() | (F.col("item_name") == F.lit(S.NOT_SET))
    revenue, quantity = _totals()
    return items.groupBy("item_id").agg(
        revenue.alias("total_revenue"),
        quantity.alias("total_quantity_sold"),
        F.count_distinct("item_name").alias("name_variants"),
        F.count_if(unnamed).alias("unnamed_items"),
    )


def top_products(product_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; ties by name in code-point order.

    A global top-n: Spark keeps ``n`` rows per task before the single final
    merge (``TakeOrderedAndProject``), so the work does not grow per task.
    """
    ranked = product_rows.orderBy(
        F.col("Total_Revenue").desc(), F.col("Product_Name").asc()
    ).limit(n)
    w = Window.orderBy(F.col("Total_Revenue").desc(), F.col("Product_Name").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "Product_Name",
        "Total_Revenue",
        "Total_Quantity_Sold",
    )


def latest_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Per item id, the catalog row with the greatest ``valid_from``.

    ``max_by`` over a struct is an aggregate, so repeated rows and many
    versions of one item collapse map-side.
    """
    return catalog.groupBy("item_id").agg(
        F.max_by(F.struct(*[c for c in catalog.columns if c != "item_id"]), F.col("valid_from"))
        .alias("latest")
    ).select("item_id", "latest.*")


def product_by_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchase items per category of the catalog's latest row for their id.

    Items with a NULL or unknown id fall under ``(unknown)``. The catalog is
    reduced to one row per item id before the join; it is the dimension side
    and Spark broadcasts it when its statistics allow.
    """
    items = event_items(events, S.PURCHASE, ("item_id", "item_revenue", "quantity"))
    latest = latest_catalog_rows(catalog).select(
        "item_id", F.col("item_category").alias("_category"), F.lit(True).alias("_known")
    )
    joined = items.join(latest, on="item_id", how="left")
    category = F.when(F.col("_known"), F.col("_category")).otherwise(F.lit("(unknown)"))
    revenue, quantity = _totals()
    return joined.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("items"),
        revenue.alias("total_revenue"),
        quantity.alias("total_quantity_sold"),
    )


def product_refunds(events: DataFrame) -> DataFrame:
    """Refunded revenue, quantity and refund transactions per exact item name."""
    items = named(
        event_items(
            events,
            S.REFUND,
            ("item_name", "item_revenue", "quantity"),
            (F.col("ecommerce.transaction_id").alias("transaction_id"),),
        )
    )
    revenue, quantity = _totals()
    return items.groupBy(F.col("item_name").alias("product_name")).agg(
        revenue.alias("refunded_revenue"),
        quantity.alias("refunded_quantity"),
        F.count_distinct("transaction_id").alias("refund_events"),
    )


def item_name_variants(events: DataFrame) -> DataFrame:
    """Folded names shared by two or more exact names of purchased items.

    Items are first counted per exact name, so the Python fold runs once
    per distinct name rather than once per item.
    """
    items = named(event_items(events, S.PURCHASE, ("item_name",)))
    per_name = items.groupBy("item_name").agg(F.count(F.lit(1)).alias("_items"))
    folded = per_name.withColumn("folded_name", fold_name("item_name"))
    return (
        folded.groupBy("folded_name")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_items").cast("bigint").alias("items"),
        )
        .where(F.col("variants") >= 2)
    )


def unknown_items(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchased item ids (NULL included) that the catalog does not list."""
    items = event_items(events, S.PURCHASE, ("item_id", "item_name", "item_revenue"))
    known = catalog.select("item_id").distinct()
    missing = items.join(known, on="item_id", how="left_anti")
    return missing.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("items"),
        money_sum("item_revenue").alias("total_revenue"),
        F.count_distinct("item_name").alias("names"),
    )


def refund_rates(events: DataFrame) -> DataFrame:
    """Sold and refunded quantity per month and exact item name, and their ratio.

    A refund counts in its own month, so a rate may exceed 1.
    """
    items = events.where(F.col("event_name").isin(S.PURCHASE, S.REFUND)).select(
        F.trunc(S.PARTITION_COLUMN, "month").alias("report_month"), "event_name", F.explode("items").alias("item")
    )
    name, quantity = F.col("item.item_name"), F.coalesce("item.quantity", F.lit(0))

    def total(event: str):
        return F.coalesce(F.sum(F.when(F.col("event_name") == event, quantity)), F.lit(0)).cast("bigint")

    sold, refunded = F.col("sold_quantity"), F.col("refunded_quantity")
    return (
        items.where(name != S.NOT_SET).groupBy("report_month", name.alias("product_name"))
        .agg(total(S.PURCHASE).alias("sold_quantity"), total(S.REFUND).alias("refunded_quantity"))
        .withColumn("refund_rate", F.when(sold != 0, refunded / sold))
    )
