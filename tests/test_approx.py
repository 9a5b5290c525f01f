"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def _loaded(spark, source):
    return jobs.loaded(spark, source)


def test_daily_unique_estimates(spark, source):
    loaded = _loaded(spark, source)
    exact = {
        r["d"]: r
        for r in loaded.groupBy(F.col("parsed_event_date").alias("d"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_pseudo_id").alias("v"),
            F.count_distinct("ecommerce.transaction_id").alias("o"),
        )
        .collect()
    }
    est = jobs.approx_daily_unique_visitors(spark, source).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[r["report_date"]]
        assert r["rows"] == e["rows"]
        for got, want in ((r["visitors_est"], e["v"]), (r["orders_est"], e["o"])):
            assert abs(got - want) <= max(0.05 * want, 2)


def test_weekly_unique_estimates_are_not_sums_of_days(spark, source):
    loaded = _loaded(spark, source)
    week = F.trunc("parsed_event_date", "week").alias("w")
    exact = {
        r["w"]: r
        for r in loaded.groupBy(week)
        .agg(
            F.count_distinct("user_pseudo_id").alias("v"),
            F.expr("count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_visit')").alias(
                "n"
            ),
        )
        .collect()
    }
    est = jobs.approx_weekly_unique_visitors(spark, source).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[r["report_week"]]
        assert abs(r["visitors_est"] - e["v"]) <= 0.05 * e["v"]
        assert abs(r["new_est"] - e["n"]) <= 0.05 * e["n"]


def test_order_value_quantiles_rank_within_one_percent(spark, source):
    loaded = _loaded(spark, source)
    values = {}
    rows = loaded.where(
        (F.col("event_name") == "purchase") & F.col("ecommerce.purchase_revenue").isNotNull()
    ).select("parsed_event_date", "ecommerce.purchase_revenue")
    for day, value in rows.collect():
        values.setdefault(day, []).append(value)
    result = jobs.approx_order_value_quantiles(spark, source).collect()
    assert len(result) == len(values)
    for r in result:
        day_values = sorted(values[r["report_date"]])
        n = len(day_values)
        assert r["purchases"] == n
        slack = max(0.01 * n, 1)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in day_values
            low = sum(1 for v in day_values if v < got)
            high = sum(1 for v in day_values if v <= got)
            assert low - slack <= q * n <= high + slack


def test_heavy_products(spark, source):
    loaded = _loaded(spark, source)
    items = loaded.where(F.col("event_name") == "purchase").select(F.inline("items"))
    named = items.where(F.col("item_name").isNotNull() & (F.col("item_name") != "(not set)"))
    exact = {
        r[0]: r[1]
        for r in named.groupBy("item_name").agg(F.coalesce(F.sum("quantity"), F.lit(0))).collect()
    }
    total = sum(exact.values())
    got = {r["product_name"]: r["quantity_est"] for r in jobs.approx_top_products_by_quantity(
        spark, source
    ).collect()}
    for name, qty in exact.items():
        if qty >= 0.01 * total:
            assert name in got
        if qty < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total
