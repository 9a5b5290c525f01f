"""Reminders for carts that arriving events leave without a purchase.

Time is arrival time (``received_at``). Each batch hands the carts still open
to the next one. A cart's reminder is stored by the batch that takes the stream
past the hour of quiet, so each cart gives one, also across restarts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens import schema as S
from shoplens.functions.dates import MICROS_PER_HOUR, micros_to_timestamp
from shoplens.functions.money import MONEY_TYPE, as_money
from shoplens.sources.tables import Warehouse
from shoplens.streaming.common import (
    BATCH_COLUMN,
    clock_after,
    current_table,
    good_stream_rows,
    land_batch,
    leave_to_next_batch,
    left_by_batch,
    shard_columns,
)

VISITOR = "user_pseudo_id"
CARTS, REMINDERS = "recent_carts", "cart_reminders"
#: Batch id of the reminders that the end of a stream gives.
AT_END = -1


def follow_cart(
    cart: tuple[int, int, int, float] | None, rows: pd.DataFrame, quiet: int
) -> tuple[tuple[int, int, int, float] | None, list[tuple[int, int, int, float]]]:
    """One visitor's cart after some more rows, and the carts that were left meanwhile.

    ``follow_carts`` applies the same rule to all visitors.

    A cart is (opened, last, adds, value). Rows have ``at``, ``bought`` and
    ``value``; of rows that arrive together, purchases come last.
    """
    left = []
    for at, bought, value in rows.sort_values(["at", "bought"])[["at", "bought", "value"]].itertuples(index=False):
        if cart and at - cart[1] > quiet:
            left.append(cart)
            cart = None
        if bought:
            cart = None
        else:
            opened, _, adds, total = cart or (at, at, 0, 0.0)
            cart = opened, at, adds + 1, total + value
    return cart, left


def follow_carts(rows: DataFrame, quiet: int) -> DataFrame:
    """Carts of all visitors, with whether each was ``left`` for more than ``quiet`` before a later row.

    ``rows`` are additions, purchases (``bought``) and carts open before
    (``new`` is false), each with ``opened``, ``last``, ``adds`` and ``value``.
    A purchase that comes in time ends a cart without a trace.
    """
    in_order = Window.partitionBy(VISITOR).orderBy("new", "last", "bought")
    opens = F.lag("bought").over(in_order) | (F.col("last") - F.lag("last").over(in_order) > quiet)
    numbered = rows.withColumns(
        {"_opens": F.coalesce(opens, F.lit(True)).cast("int"), "_more": F.lead("last").over(in_order).isNotNull()}
    ).withColumn("_cart", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    carts = numbered.groupBy(VISITOR, "_cart").agg(
        F.min("opened").alias("opened"), F.max("last").alias("last"), F.sum("adds").alias("adds"),
        F.sum("value").cast(MONEY_TYPE).alias("value"), F.max("bought").alias("_bought"), F.min("_more").alias("left"),
    )
    return carts.where(~F.col("_bought")).drop("_cart", "_bought")


def start_cart_reminders(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    quiet_micros: int = MICROS_PER_HOUR,
    disorder: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch arriving events and store one reminder for each cart left for over an hour.

    Rows may arrive out of order by up to ``disorder``. Repeating a batch
    writes the same again.
    """
    worth = F.aggregate(
        F.coalesce("items", F.array().cast(stream.schema["items"].dataType)), F.lit(0).cast(MONEY_TYPE),
        lambda total, i: (total + F.coalesce(as_money(i["price"]) * i["quantity"], F.lit(0))).cast(MONEY_TYPE),
    )
    recent = warehouse.name(CARTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, seen = left_by_batch(spark, recent, batch_id)
        clock = clock_after(batch, seen, disorder)
        at = F.unix_micros("received_at")
        rows = good_stream_rows(batch).where(
            F.col(VISITOR).isNotNull() & F.col("event_name").isin(S.ADD_TO_CART, S.PURCHASE)
            & (F.lit(True) if seen is None else at > seen)
        ).select(
            VISITOR, at.alias("opened"), at.alias("last"), F.lit(1).cast("bigint").alias("adds"), worth.alias("value"),
            (F.col("event_name") == S.PURCHASE).alias("bought"), F.lit(True).alias("new"),
        )
        if before is not None:
            still_open = before.where(~F.col("left")).drop("left")
            rows = rows.unionByName(still_open.withColumns({"bought": F.lit(False), "new": F.lit(False)}))
        quiet = F.coalesce(F.col("last") + quiet_micros < F.lit(clock), F.lit(False))
        carts = follow_carts(rows, quiet_micros).withColumn("left", F.col("left") | quiet)
        stored = leave_to_next_batch(spark, carts, recent, batch_id, clock)
        land_batch(spark, stored.where("left").drop("left"), warehouse.name(REMINDERS), batch_id)

    needed = shard_columns(stream, VISITOR, "event_name", "received_at", "items")
    writer = needed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).start()


def close_carts(spark: SparkSession, warehouse: Warehouse) -> None:
    """Store the reminders of all carts still open in a stream that has ended for good."""
    carts = left_by_batch(spark, warehouse.name(CARTS))[0].where(~F.col("left")).drop("left")
    land_batch(spark, carts, warehouse.name(REMINDERS), AT_END)


def cart_reminders(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The reminders stored so far."""
    return current_table(spark, warehouse.name(REMINDERS)).drop(BATCH_COLUMN).select(
        VISITOR, micros_to_timestamp("opened").alias("opened_at"), micros_to_timestamp("last").alias("last_added_at"),
        "adds", F.col("value").cast("double").alias("cart_value"),
    )
