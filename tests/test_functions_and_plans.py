"""Column functions, and the shape of the physical plans of the main reports."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens.functions.dates import check_day, days_between, parse_day, week_start
from shoplens.functions.money import money_sum, safe_divide
from shoplens.functions.text import fold_name, fold_name_text
from shoplens.operators import metrics, products
from shoplens.plans import building_blocks, jobs
from shoplens.sources.tables import shared_dir
from tests.builders import GOLDEN_EVENTS, events_frame


def test_parse_day_accepts_only_real_eight_digit_days(spark):
    values = ["20201215", "20201131", "2020-12-05", "2020121", "20201215 ", None, "20200229"]
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [dt.date(2020, 12, 15), None, None, None, None, None, dt.date(2020, 2, 29)]


def test_check_day_and_ranges():
    assert check_day("20210131") == dt.date(2021, 1, 31)
    for bad in ("20210132", "2021-01-31", "", None, 20210131):
        with pytest.raises(ValueError):
            check_day(bad)
    assert days_between(dt.date(2021, 1, 2), dt.date(2021, 1, 1)) == []
    assert len(days_between(dt.date(2020, 11, 1), dt.date(2021, 1, 31))) == 92


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),)], "d DATE")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [
        dt.date(2020, 12, 28),
        dt.date(2021, 1, 4),
    ]


def test_money_sum_and_safe_divide(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0), (None, 0)], "x DOUBLE, z INT")
    row = df.agg(money_sum("x").alias("s"), safe_divide(F.sum("x"), F.sum("z")).alias("d")).first()
    assert row["s"] == 0.3 and row["d"] is None
    empty = spark.createDataFrame([(None,)], "x DOUBLE").agg(money_sum("x")).first()[0]
    assert empty == 0.0


def test_fold_name():
    # decomposed "e" + combining acute, precomposed capital, odd spacing and case
    assert fold_name_text("  Cafe\u0301   Mug ") == "caf\u00e9 mug"
    assert fold_name_text("CAF\u00c9\tMUG") == "caf\u00e9 mug"
    assert fold_name_text(None) is None


def test_fold_name_udf(spark):
    df = spark.createDataFrame([("Mug ",), ("mug",), (None,)], "n STRING")
    assert [r[0] for r in df.select(fold_name("n")).collect()] == ["mug", "mug", None]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_daily_report_plan(spark, small_dir):
    plan = _formatted(jobs.daily_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(table_suffix), IsNotNull(event_date)]" in plan
    # Only the needed columns and nested fields are read.
    assert (
        "ReadSchema: struct<table_suffix:string,event_date:string,event_name:string,"
        "user_pseudo_id:string,ecommerce:struct<transaction_id:string,purchase_revenue:double,"
        "refund_value:double>>" in plan
    )
    assert "Expand" in plan
    assert "EvalPython" not in plan


def test_product_report_plan_reads_three_item_fields(spark, small_dir):
    plan = _formatted(jobs.product_report(spark, small_dir))
    assert "EqualTo(event_name,purchase)" in plan
    assert "items:array<struct<item_name:string,quantity:bigint,item_revenue:double>>" in plan
    assert "EvalPython" not in plan


def test_breakdown_plans_stay_in_the_jvm(spark, small_dir):
    for df in (
        metrics.by_country(jobs.loaded(spark, small_dir)),
        products.product_daily(jobs.loaded(spark, small_dir)),
        jobs.sessionize_by_inactivity(spark, small_dir),
    ):
        assert "EvalPython" not in _formatted(df)


def test_schema_and_text_forms_of_known_rows(spark):
    folder = f"{shared_dir(spark)}/golden-{uuid.uuid4().hex[:8]}"
    events_frame(spark, GOLDEN_EVENTS).write.parquet(f"{folder}/site_events.parquet")
    schema = {r.column_name: (r.data_type, r.row_count) for r in building_blocks.schema_only(spark, folder).collect()}
    assert len(schema) == 17 and "table_suffix" not in schema
    assert schema["parsed_event_date"] == ("date", 0) and schema["event_timestamp"] == ("bigint", 0)
    assert schema["geo"] == ("struct<continent:string,country:string,city:string>", 0)
    rows = {r.Report_Date: tuple(r)[1:] for r in building_blocks.stringify_columns(spark, folder).collect()}
    assert rows["2021-01-04"] == ("50.0", "0.0", "50.0", "2", "25.0", "1", "1", "0", "0", None)
    assert set(rows) == {"2020-12-31", "2021-01-03", "2021-01-04", "2021-01-06"}
