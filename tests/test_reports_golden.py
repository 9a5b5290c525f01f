"""Report values on hand-built rows, one metric rule per row group."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import metrics, products
from shoplens.operators.shards import loaded_events
from shoplens.plans import export, ingest, reports
from shoplens.sources.tables import scratch_warehouse
from tests.builders import GOLDEN_EVENTS, events_frame
from tests.conftest import assert_same_rows

D = dt.date

DAILY = [
    (D(2020, 12, 31), 230.0, 0.0, 230.0, 2, 115.0, 2, 1, 1, 2, 1.0),
    (D(2021, 1, 3), 25.0, 40.0, -15.0, 1, 25.0, 1, 0, 1, 1, 1.0),
    (D(2021, 1, 4), 50.0, 0.0, 50.0, 2, 25.0, 1, 1, 0, 0, None),
    (D(2021, 1, 6), 0.0, 0.0, 0.0, 0, None, 1, 0, 1, 1, 0.0),
]

# The first week has 2 orders and 2 visitors although its days add up to 3
# of each: weekly distinct counts are over the week, not sums of days.
WEEKLY = [
    (D(2020, 12, 28), 255.0, 40.0, 215.0, 2, 127.5, 2, 1, 1, 3, 2 / 3),
    (D(2021, 1, 4), 50.0, 0.0, 50.0, 2, 25.0, 2, 1, 1, 1, 2.0),
]

PRODUCT = [("Cap", 80.0, 2), ("Mug", 120.0, 6), ("None", 0.0, 2), ("mug", 25.0, 0)]

# A product really named "None" is blanked after sorting and keeps its place.
PRODUCT_EXPORT = [("Cap", "80.0", "2"), ("Mug", "120.0", "6"), ("", "0.0", "2"), ("mug", "25.0", "0")]


@pytest.fixture(scope="module")
def golden(spark):
    return loaded_events(events_frame(spark, GOLDEN_EVENTS))


def test_daily_report(golden):
    report = metrics.daily_report(golden)
    assert report.columns[0] == "Report_Date"
    assert len(report.columns) == 11
    assert_same_rows(report, DAILY)


def test_weekly_report_counts_distinct_over_the_week(golden):
    assert_same_rows(metrics.weekly_report(golden), WEEKLY)


def test_product_report(golden):
    report = products.product_report(golden)
    assert report.columns == ["Product_Name", "Total_Revenue", "Total_Quantity_Sold"]
    assert_same_rows(report, PRODUCT)


def test_report_types(golden):
    types = dict(metrics.daily_report(golden).dtypes)
    assert types["Report_Date"] == "date"
    assert types["Total_Orders"] == "bigint"
    assert types["Conversion_Rate"] == "double"
    assert dict(products.product_report(golden).dtypes)["Total_Quantity_Sold"] == "bigint"


def test_export_blanks_after_sorting(spark):
    wh = scratch_warehouse(spark)
    events = events_frame(spark, GOLDEN_EVENTS)
    ingest.load_range(spark, events, wh, "20201231", "20210106")
    report = reports.build_product_report(spark, wh)
    written = export.export_report(spark, report, wh, "Product Metrics")
    assert written.columns == ["Product_Name", "Total_Revenue", "Total_Quantity_Sold"]
    assert [tuple(r) for r in written.collect()] == PRODUCT_EXPORT


def test_export_of_daily_report_keeps_order_and_blanks_nulls(spark):
    wh = scratch_warehouse(spark)
    events = events_frame(spark, GOLDEN_EVENTS)
    ingest.load_range(spark, events, wh, "20201231", "20210106")
    reports.build_reports(spark, wh)
    summary = {r["destination"]: r for r in export.export_reports(spark, wh).collect()}
    assert summary["Daily Metrics"]["data_rows"] == 4
    assert summary["Weekly Metrics"]["columns"] == 11
    daily = spark.table(wh.name("export_daily_metrics")).fillna("").collect()
    assert [r[0] for r in daily] == ["2020-12-31", "2021-01-03", "2021-01-04", "2021-01-06"]
    assert daily[3]["Average_Order_Value_AOV"] == ""
    assert float(daily[1]["Net_Revenue"]) == -15.0
