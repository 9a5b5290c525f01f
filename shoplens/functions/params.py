"""Access to the key-value ``event_params`` list and the ``items`` list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_param(key: str, field: str, params: str | Column = "event_params") -> Column:
    """``value.<field>`` of the first parameter whose key equals ``key`` exactly.

    NULL when the list is NULL or has no such key. ``F.get`` returns NULL for
    an out-of-range index instead of failing under ANSI mode.
    """
    params = F.col(params) if isinstance(params, str) else params
    matching = F.filter(params, lambda p: p["key"] == F.lit(key))
    return F.get(matching, 0)["value"][field]


def item_fields(*fields: str, items: str = "items") -> Column:
    """Array of structs holding only the named item fields.

    ``inline`` over this reads just those fields of the nested list from
    Parquet; exploding the whole ``items`` struct would read every field.
    An element that is NULL becomes a struct of NULLs.
    """
    return F.arrays_zip(*[F.col(f"{items}.{f}").alias(f) for f in fields])
