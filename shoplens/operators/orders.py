"""Orders: one row per transaction, products bought together, discounts given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import micros_to_timestamp, week_start
from shoplens.functions.money import MONEY_TYPE, as_money, money_sum, safe_divide, weighted_money_sum
from shoplens.operators.products import event_items, named

#: Products of one order that a task pairs with as many others.
BLOCK = 1_000


def with_order_id(events: DataFrame) -> DataFrame:
    """Rows with a real transaction id, as column ``transaction_id``."""
    order = F.col("ecommerce.transaction_id")
    return events.withColumn("transaction_id", order).where(order != S.NOT_SET)


def order_table(loaded: DataFrame) -> DataFrame:
    """One row per purchased transaction, whatever was recorded repeatedly.

    Exact repeats count once. The earliest purchase row gives date, time,
    visitor, revenue and units; where several share that time, each column
    takes its greatest value. ``refunded`` adds up the refunds with that id on
    any day. Refunds of unknown purchases give no row.
    """
    rows = with_order_id(loaded.where(F.col("event_name").isin(S.PURCHASE, S.REFUND)))
    rows = rows.drop(S.INGESTION_COLUMN).dropDuplicates()
    bought = F.col("event_name") == S.PURCHASE
    zero = F.lit(0).cast(MONEY_TYPE)
    units = F.aggregate(
        F.coalesce("items.quantity", F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"), lambda total, n: total + F.coalesce(n, F.lit(0)),
    )
    def greatest(value):
        return F.max(F.when(bought, value))
    # rows of one time first, so that the ties are settled by plain maxima
    moments = rows.groupBy("transaction_id", "event_timestamp").agg(
        greatest(F.col(S.PARTITION_COLUMN)).alias("order_date"),
        greatest(F.col("user_pseudo_id")).alias("user_pseudo_id"),
        greatest(F.coalesce(as_money("ecommerce.purchase_revenue"), zero)).alias("revenue"),
        greatest(units).alias("units"),
        F.count_if(bought).alias("purchase_rows"),
        F.sum(F.when(~bought, as_money("ecommerce.refund_value"))).alias("refunded"),
    )
    first = F.struct("order_date", "event_timestamp", "user_pseudo_id", "revenue", "units")
    orders = moments.groupBy("transaction_id").agg(
        F.min_by(first, F.when(F.col("purchase_rows") > 0, F.col("event_timestamp"))).alias("first"),
        F.sum("purchase_rows").alias("purchase_rows"),
        F.coalesce(F.sum("refunded"), zero).cast("double").alias("refunded"),
    )
    return orders.where("purchase_rows > 0").select(
        "transaction_id", "first.order_date", micros_to_timestamp("first.event_timestamp").alias("ordered_at"),
        "first.user_pseudo_id", F.col("first.revenue").cast("double").alias("revenue"), "first.units",
        "purchase_rows", "refunded",
    )


def product_affinity(loaded: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many transactions of a week hold both of two products, for every pair.

    A transaction's products are its distinct item names, its week that of its
    earliest row. An order of very many products has its names dealt into
    blocks, and each two blocks meet in a group of their own, so no task gets
    more than ``block`` times ``block`` pairs of it at once.
    """
    orders = with_order_id(loaded.where(F.col("event_name") == S.PURCHASE))
    products = orders.select(
        "transaction_id", S.PARTITION_COLUMN, F.explode_outer("items.item_name").alias("item_name")
    ).groupBy("transaction_id", "item_name").agg(F.min(S.PARTITION_COLUMN).alias("day"))
    weeks = products.groupBy("transaction_id").agg(
        week_start(F.min("day")).alias("report_week"), F.ceil(F.count("item_name") / block).alias("blocks")
    )
    own = F.pmod(F.xxhash64("item_name"), "blocks")
    dealt = (
        named(products).drop("day").join(weeks, "transaction_id").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(
            "transaction_id", "report_week", "item_name", "own",
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        )
    )
    a, b = dealt.alias("a"), dealt.drop("report_week").alias("b")
    same_group = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("transaction_id", "low", "high")]
    # two names of one block also meet in that block's groups with others, where they don't count
    apart = (F.col("a.own") != F.col("b.own")) | (F.col("a.low") == F.col("a.high"))
    pairs = a.join(b, [*same_group, F.col("a.item_name") < F.col("b.item_name"), apart])
    return pairs.groupBy(
        "report_week", F.col("a.item_name").alias("product_a"), F.col("b.item_name").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("transactions"))


def sold_against_list_price(loaded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per item id, what its purchases brought against the catalog price in force.

    The price is that of the product's latest version by the time of the sale.
    A sale without such a price, a quantity or a revenue only counts as one of
    ``other_items``.
    """
    items = event_items(
        loaded, S.PURCHASE, ("item_id", "item_revenue", "quantity"), ("event_timestamp",)
    )
    # a product's few versions in one row, so that the join gives each sale one row
    version = F.struct(F.unix_micros("valid_from").alias("start"), F.col("price").alias("price"))
    versions = catalog.groupBy("item_id").agg(F.collect_set(version).alias("versions"))
    started = F.filter("versions", lambda v: v["start"] <= F.col("event_timestamp"))
    priced = items.join(versions, "item_id", "left").withColumn("price", F.array_max(started)["price"])
    comparable = F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("item_revenue").isNotNull()
    return priced.groupBy("item_id").agg(
        weighted_money_sum(F.when(comparable, F.col("price")), "quantity").alias("list_value"),
        money_sum(F.when(comparable, F.col("item_revenue"))).alias("sold_value"),
        F.count_if(~comparable).alias("other_items"),
    ).select("item_id", "list_value", "sold_value", safe_divide("sold_value", "list_value").alias("sold_share"), "other_items")
