"""Jobs on tables that earlier runs left: steps in processes of their own, retention, new columns."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens.plans import evolution, ingest, refresh, retention, steps
from shoplens.sources.tables import open_warehouse, scratch_warehouse, shared_dir
from tests.builders import event, events_frame
from tests.conftest import rows_of

TABLES = ("raw_events", "quarantined_events", "daily_metrics_report", "weekly_metrics_report", "product_metrics_report",
          "export_daily_metrics", "export_weekly_metrics", "export_product_metrics")


def contents(spark, warehouse, table):
    return rows_of(spark.table(warehouse.name(table)).drop("ingestion_timestamp"))


def test_steps_of_separate_processes_equal_one_refresh(spark, small_dir):
    location = f"{shared_dir(spark)}/lasting-{uuid.uuid4().hex[:8]}"

    def process(*arguments):
        command = [sys.executable, "-m", "shoplens", *arguments, "--location", location]
        done = subprocess.run(command, capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
        return done.stdout

    assert "load: " in process("load", "--source", small_dir, "--start", "20201201", "--end", "20201220")
    assert "daily: 20 rows" in process("daily")
    later = steps.refresh_in_steps(spark, small_dir, location, [("20201221", "20201231")])
    assert [r.step for r in later.collect()] == ["load", "daily", "weekly", "product", "export"]

    whole = scratch_warehouse(spark)
    refresh.refresh_all(spark, spark.read.parquet(f"{small_dir}/site_events.parquet"), whole, "20201201", "20201231")
    stored = open_warehouse(spark, f"read_{uuid.uuid4().hex[:8]}", location)
    for table in TABLES:
        assert contents(spark, stored, table) == contents(spark, whole, table), table


def test_failed_build_stops_the_export(spark, small_dir, monkeypatch):
    def fail(*_):
        raise RuntimeError("no space")

    exported = []
    monkeypatch.setitem(steps.STEPS, "weekly", fail)
    monkeypatch.setitem(steps.STEPS, "export", lambda *_: exported.append(1))
    location = f"{shared_dir(spark)}/lasting-{uuid.uuid4().hex[:8]}"
    with pytest.raises(RuntimeError, match="no space"):
        steps.refresh_in_steps(spark, small_dir, location, [("20201201", "20201202")])
    assert not exported


def test_purge_removes_all_rows_of_expired_visitors_only(spark):
    rows = [
        event("20201101", "page_view", "gone"), event("20201101", "page_view", "gone"), event("20201101", "page_view", "back"),
        event("20201102", "page_view", "gone"), event("20201101", "page_view", None), event("20201202", "page_view", "limit"),
        event("20201201", "page_view", "older"), event("20210131", "page_view", "back"),
        event("x", "page_view", "gone", suffix="20201103"), event("x", "page_view", "refused", suffix="20210120"),
        event("20201101", "page_view", "refused"),
    ]
    warehouse = scratch_warehouse(spark)
    ingest.load_range(spark, events_frame(spark, rows), warehouse)
    day = dt.date
    want = {
        day(2020, 11, 1): (2, 3, 0, 0), day(2020, 11, 2): (1, 0, 0, 0), day(2020, 11, 3): (0, 0, 1, 0),
        day(2020, 12, 1): (1, 0, 0, 0), day(2020, 12, 2): (0, 1, 0, 0), day(2021, 1, 20): (0, 0, 0, 1), day(2021, 1, 31): (0, 1, 0, 0),
    }
    assert {r[0]: tuple(r[1:]) for r in retention.purge_inactive_visitors(spark, warehouse).collect()} == want
    left = [r.user_pseudo_id for r in spark.table(warehouse.raw).collect()]
    assert sorted(left, key=str) == [None, "back", "back", "limit", "refused"]
    again = {r[0]: tuple(r[1:]) for r in retention.purge_inactive_visitors(spark, warehouse).collect()}
    assert again == {d: (0, a, 0, b) for d, (_, a, _, b) in want.items() if a or b}


def test_shards_with_other_columns(spark):
    warehouse = scratch_warehouse(spark)
    old = events_frame(spark, [event("20201231", "page_view", "a"), event("20201230", "page_view", "a")])
    ingest.bootstrap_raw_table(spark, old, warehouse)
    new = events_frame(spark, [event(f"202101{d:02}", "page_view", "b", timestamp=d) for d in range(1, 5)])
    new = new.withColumn("device", F.col("device").withField("vendor", F.lit("none"))).withColumn("level", F.lit(3)).drop("platform")
    text = F.when(F.col("event_date") == "20210102", "n/a").otherwise(F.col("event_timestamp").cast("string"))
    mixed = new.where("event_date < '20210104'").withColumn("event_timestamp", text)
    rounded = new.where("event_date = '20210104'").withColumn("event_timestamp", F.lit(1.5))
    result = evolution.load_changed_shards(spark, [old, mixed, rounded], warehouse).collect()
    assert {(r.load_date.day, r.status, r.rows_loaded) for r in result} == {
        (30, "loaded", 1), (31, "loaded", 1), (1, "loaded", 1), (2, "refused", 0), (3, "loaded", 1), (4, "refused", 0)
    }
    stored = spark.table(warehouse.raw)
    assert stored.columns[-3:] == ["ingestion_timestamp", "level", "parsed_event_date"]
    got = stored.select("event_timestamp", "platform", "device.vendor", "device.browser", "level").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(0, "WEB", None, "Chrome", None)] * 2 + [(1, None, "none", "Chrome", 3), (3, None, "none", "Chrome", 3)], key=str
    )
