"""Hand-built source rows with the real ``site_events`` schema.

All values are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.conftest import DATA_DIR

_SCHEMA = None


def source_schema(spark: SparkSession):
    global _SCHEMA
    if _SCHEMA is None:
        _SCHEMA = spark.read.parquet(str(Path(DATA_DIR) / "sf0.001" / "site_events.parquet")).schema
    return _SCHEMA


def ecommerce(transaction_id=None, revenue=None, refund=None):
    return (transaction_id, revenue, refund, None, None, None, None)


def item(name, revenue=None, quantity=None, item_id=None, category=None):
    return (item_id, name, None, category, None, quantity, revenue, None)


def event(
    day,
    name,
    visitor=None,
    ecommerce_record=None,
    items=None,
    suffix=None,
    timestamp=0,
    received_at=None,
    params=None,
    country=None,
    user_id=None,
):
    """One source row; ``suffix`` defaults to the event's day (a good row)."""
    return {
        "table_suffix": suffix if suffix is not None else day,
        "event_date": day,
        "event_timestamp": timestamp,
        "event_name": name,
        "event_params": params,
        "user_id": user_id,
        "user_pseudo_id": visitor,
        "user_first_touch_timestamp": None,
        "device": ("desktop", "Linux", "Chrome", "en"),
        "geo": ("Europe", country, None),
        "traffic_source": ("google", "organic", "(organic)"),
        "stream_id": "s1",
        "platform": "WEB",
        "ecommerce": ecommerce_record,
        "items": items,
        "received_at": received_at,
    }


def events_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = source_schema(spark)
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


# Sixteen rows across a year boundary and a Sunday/Monday boundary, each
# exercising a metric rule (repeated purchase, placeholder ids, refunds,
# NULL fields, case variants, empty and NULL item lists).
GOLDEN_EVENTS = [
    event("20201231", "first_visit", "u1", None, []),
    event("20201231", "session_start", "u1", None, []),
    event("20201231", "session_start", "u2", None, []),
    event("20201231", "purchase", "u1", ecommerce("T1", 100.0), [item("Mug", 60.0, 3), item("Cap", 40.0, 1)]),
    event("20201231", "purchase", "u1", ecommerce("T1", 100.0), [item("Mug", 60.0, 3), item("Cap", 40.0, 1)]),
    event(
        "20201231",
        "purchase",
        "u2",
        ecommerce("(not set)", 30.0),
        [item("(not set)", 10.0, 1), item(None, 20.0, 1)],
    ),
    event("20210103", "session_start", "u1", None, []),
    event("20210103", "refund", "u1", ecommerce("T1", None, 40.0), [item("Cap", 40.0, 1)]),
    event("20210103", "purchase", None, ecommerce(None, 25.0), [item("mug", 25.0, None), item("None", None, 2)]),
    event("20210104", "purchase", "u3", ecommerce("T2", 50.0), []),
    event("20210104", "purchase", "u3", ecommerce("T3"), None),
    event("20210104", "first_visit", "u3", None, []),
    event("20210104", "first_visit", "u3", None, []),
    event("20210106", "session_start", "u2", None, []),
    event("20210106", "add_to_cart", "u2", ecommerce(), [item("Mug", 20.0, 1)]),
    event("20210106", None, None, None, []),
]
