"""The versioned product catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = (
    "item_id",
    "item_name",
    "item_brand",
    "item_category",
    "item_category2",
    "price",
    "currency",
    "valid_from",
    "is_active",
)


def catalog_as_of(catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per item, the version in force at ``as_of`` and the number of versions so far.

    Exact repeated rows count once. The pick is a ``max_by`` aggregate, so
    an item with many versions is combined map-side.
    """
    rows = catalog.select(*CATALOG_COLUMNS).where(
        F.col("valid_from") <= F.lit(as_of).cast("timestamp")
    ).distinct()
    others = [c for c in CATALOG_COLUMNS if c != "item_id"]
    return rows.groupBy("item_id").agg(
        F.max_by(F.struct(*others), F.col("valid_from")).alias("_row"),
        F.count(F.lit(1)).alias("versions"),
    ).select("item_id", "_row.*", "versions")
