"""Flattening of nested lists and the page report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.params import event_param

EVENT_KEYS = ("event_date", "event_timestamp", "event_name", "user_pseudo_id")


def unnest_items(loaded: DataFrame) -> DataFrame:
    """One row per element of ``items`` with the event's identifying fields.

    An empty or NULL list gives no row; a NULL element gives a row whose item
    fields are NULL. ``item_index`` is the 0-based position.
    """
    exploded = loaded.select(
        *EVENT_KEYS,
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.posexplode("items").alias("item_index", "_item"),
    )
    fields = [f.name for f in loaded.schema["items"].dataType.elementType.fields]
    return exploded.select(
        *EVENT_KEYS,
        "transaction_id",
        F.col("item_index").cast("int").alias("item_index"),
        *[F.col("_item")[f].alias(f) for f in fields],
    )


def flatten_event_params(loaded: DataFrame) -> DataFrame:
    """One row per element of ``event_params``: position, key and the four values."""
    exploded = loaded.select(*EVENT_KEYS, F.posexplode("event_params").alias("param_index", "_p"))
    value = F.col("_p.value")
    return exploded.select(
        *EVENT_KEYS,
        F.col("param_index").cast("int").alias("param_index"),
        F.col("_p.key").alias("param_key"),
        value["string_value"].alias("string_value"),
        value["int_value"].alias("int_value"),
        value["float_value"].alias("float_value"),
        value["double_value"].alias("double_value"),
    )


def daily_page_views(loaded: DataFrame) -> DataFrame:
    """Per day and page path: page views and distinct visitors.

    The path is ``page_location`` up to its first ``?``; NULL stays NULL and
    forms its own group.
    """
    views = loaded.where(F.col("event_name") == F.lit(S.PAGE_VIEW))
    location = event_param("page_location", "string_value")
    path = F.substring_index(location, "?", 1)
    return views.groupBy(
        F.col(S.PARTITION_COLUMN).alias("report_date"), path.alias("page_path")
    ).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
    )
