"""Load scenarios on hand-built shards: idempotency, emptied days, failures, restarts.

The golden rows split by day into four shards of 6, 3, 4 and 3 rows. All rows,
including the ones with wrong or malformed dates, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import ingest, refresh, reports
from shoplens.sources.tables import SchemaMismatch, scratch_warehouse
from tests.builders import GOLDEN_EVENTS, event, events_frame

UTC = dt.timezone.utc
T1 = dt.datetime(2021, 2, 1, 2, 0, tzinfo=UTC)
T2 = dt.datetime(2021, 2, 2, 2, 0, tzinfo=UTC)
FIRST, LAST = "20201231", "20210106"


@pytest.fixture()
def wh(spark):
    return scratch_warehouse(spark)


@pytest.fixture(scope="module")
def golden(spark):
    return events_frame(spark, GOLDEN_EVENTS)


def raw_count(spark, wh, day=None):
    raw = spark.table(wh.raw)
    if day is not None:
        raw = raw.where(F.col("parsed_event_date") == F.lit(day))
    return raw.count()


def statuses(df):
    return {r["load_date"]: r["status"] for r in df.collect()}


def test_bootstrap_twice_then_after_load(spark, wh, golden):
    assert ingest.bootstrap_raw_table(spark, golden, wh) is True
    assert ingest.bootstrap_raw_table(spark, golden, wh) is False
    columns = {r["column_name"]: r for r in ingest.raw_table_columns(spark, wh).collect()}
    assert columns["parsed_event_date"]["is_partition"] is True
    assert "table_suffix" not in columns and "ingestion_timestamp" in columns
    assert {r["row_count"] for r in columns.values()} == {0}
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    ingest.bootstrap_raw_table(spark, golden, wh)
    assert raw_count(spark, wh) == 16


def test_same_day_twice_keeps_second_load(spark, wh, golden):
    ingest.load_day(spark, golden, wh, "20201231", ingested_at=T1)
    ingest.load_day(spark, golden, wh, "20201231", ingested_at=T2)
    stamps = spark.table(wh.raw).select("ingestion_timestamp").distinct().collect()
    assert raw_count(spark, wh) == 6
    assert [r[0].replace(tzinfo=UTC) for r in stamps] == [T2]


def test_inclusive_range_and_overlap(spark, wh, golden):
    ingest.load_range(spark, golden, wh, "20210103", "20210104", ingested_at=T1)
    assert raw_count(spark, wh) == 7
    ingest.load_range(spark, golden, wh, FIRST, LAST, ingested_at=T1)
    ingest.load_range(spark, golden, wh, "20210103", "20210104", ingested_at=T2)
    assert raw_count(spark, wh) == 16
    old = spark.table(wh.raw).where(F.col("ingestion_timestamp") == F.lit(T1)).count()
    assert old == 9


def test_range_status_rows(spark, wh, golden):
    status = statuses(ingest.load_range(spark, golden, wh, FIRST, LAST))
    assert len(status) == 7
    assert status[dt.date(2021, 1, 1)] == "emptied"
    assert status[dt.date(2021, 1, 3)] == "loaded"


def test_vanished_shard_empties_its_day(spark, wh, golden):
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    without = golden.where(F.col("table_suffix") != "20210103")
    ingest.load_range(spark, without, wh, FIRST, LAST)
    assert raw_count(spark, wh) == 13


def test_shard_with_only_refused_rows_empties_its_day(spark, wh, golden):
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    stray = events_frame(spark, [event("20210104", "page_view", "u9", suffix="20210103")])
    rest = golden.where(F.col("table_suffix") != "20210103").unionByName(stray)
    status = ingest.load_day(spark, rest, wh, "20210103").collect()[0]
    assert (status["rows_read"], status["rows_loaded"], status["rows_quarantined"]) == (1, 0, 1)
    assert raw_count(spark, wh) == 13
    assert raw_count(spark, wh, dt.date(2021, 1, 4)) == 4
    reasons = spark.table(wh.quarantined).select("reason").collect()
    assert [r[0] for r in reasons] == ["other_day"]


def test_missing_day_in_a_list(spark, wh, golden):
    result = {r["requested"]: r for r in ingest.load_dates(
        spark, golden, wh, ["20201231", "20210101", "20210106", "20210106", "2021-01-06", None]
    ).collect()}
    assert raw_count(spark, wh) == 9
    assert result["20210101"]["status"] == "missing"
    assert result["2021-01-06"]["status"] == "invalid" and result["2021-01-06"]["rows_read"] is None
    assert result[None]["status"] == "invalid"
    assert len(result) == 5


def test_backfill_reports_missing_days(spark, wh, golden):
    status = statuses(ingest.backfill_range(spark, golden, wh, FIRST, LAST))
    assert raw_count(spark, wh) == 16
    assert len(status) == 7
    assert sum(1 for s in status.values() if s == "missing") == 3


def test_reversed_range_changes_nothing(spark, wh, golden):
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    assert ingest.load_range(spark, golden, wh, LAST, FIRST).count() == 0
    assert raw_count(spark, wh) == 16


def test_invalid_arguments_fail_before_writing(spark, wh, golden):
    for bad in ("2020-12-31", "20201301", None):
        with pytest.raises(ValueError):
            ingest.load_day(spark, golden, wh, bad)
    with pytest.raises(ingest.LoadError):
        ingest.load_day(spark, golden, wh, "20210101")


def test_intraday_shards_are_not_read_by_range_loads(spark, wh, golden):
    intraday = events_frame(
        spark, [event("20210104", "page_view", "u8", suffix="intraday_20210104")]
    )
    ingest.load_range(spark, golden.unionByName(intraday), wh, FIRST, LAST)
    assert raw_count(spark, wh) == 16


def test_delete_then_append_twice(spark, wh, golden):
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    deleted = ingest.delete_dates(spark, wh, "20210104").collect()
    assert [(r["delete_date"], r["rows_deleted"]) for r in deleted] == [(dt.date(2021, 1, 4), 4)]
    assert raw_count(spark, wh) == 12
    ingest.append_shard(spark, golden, wh, "20210104")
    result = ingest.append_shard(spark, golden, wh, "20210104").collect()[0]
    assert (result["rows_appended"], result["rows_in_day"]) == (4, 8)
    assert raw_count(spark, wh) == 20


def test_extra_source_columns_are_refused_before_writing(spark, wh, golden):
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    drifted = golden.withColumn("new_column", F.lit(1))
    with pytest.raises(SchemaMismatch):
        ingest.load_day(spark, drifted, wh, "20210103")
    assert raw_count(spark, wh) == 16


def test_bad_dates_are_quarantined_with_reasons(spark, wh, golden):
    # made-up malformed and missing dates
    bad = events_frame(
        spark,
        [
            event("20210230", "page_view", "u1", suffix="20210103"),
            event("2021-01-03", "page_view", "u1", suffix="20210103"),
            event(None, "page_view", "u1", suffix="20210103"),
        ],
    )
    status = ingest.load_day(spark, golden.unionByName(bad), wh, "20210103").collect()[0]
    assert (status["rows_loaded"], status["rows_quarantined"]) == (3, 3)
    reasons = sorted(r[0] for r in spark.table(wh.quarantined).select("reason").collect())
    assert reasons == ["bad_date", "bad_date", "null_date"]
    ingest.load_day(spark, golden.unionByName(bad), wh, "20210103")
    assert spark.table(wh.quarantined).count() == 3


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("step", ["counted", "raw_written", "quarantine_written"])
def test_range_load_restart_equals_one_run(spark, golden, step):
    bad = events_frame(spark, [event("20210105", "page_view", "u1", suffix="20210104")])
    events = golden.unionByName(bad)
    once, twice = scratch_warehouse(spark), scratch_warehouse(spark)
    ingest.load_range(spark, events, once, FIRST, LAST, ingested_at=T1)

    def stop(name):
        if name == step:
            raise Stop(name)

    with pytest.raises(Stop):
        ingest.load_range(spark, events, twice, FIRST, LAST, ingested_at=T1, on_step=stop)
    ingest.load_range(spark, events, twice, FIRST, LAST, ingested_at=T1)
    for table in ("raw", "quarantined"):
        a = spark.table(getattr(once, table)).drop("ingestion_timestamp")
        b = spark.table(getattr(twice, table)).drop("ingestion_timestamp")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_restart_leaves_no_partial_report(spark, golden):
    wh = scratch_warehouse(spark)

    def stop(name):
        if name == "reports_built":
            raise Stop(name)

    with pytest.raises(Stop):
        refresh.refresh_all(spark, golden, wh, FIRST, LAST, on_step=stop)
    summary = {r["destination"]: r["data_rows"] for r in refresh.refresh_all(
        spark, golden, wh, FIRST, LAST
    ).collect()}
    assert summary == {"Daily Metrics": 4, "Weekly Metrics": 2, "Product Metrics": 4}


def test_shrinking_report_keeps_no_old_rows(spark, golden):
    wh = scratch_warehouse(spark)
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    assert reports.build_daily_report(spark, wh).count() == 4
    ingest.delete_dates(spark, wh, "20210103", "20210106")
    assert reports.build_daily_report(spark, wh).count() == 1


def test_intraday_then_daily_replaces(spark, wh, golden):
    day = golden.where(F.col("table_suffix") == "20210104")
    intraday = day.limit(2).withColumn("table_suffix", F.lit("intraday_20210104"))
    first = ingest.intraday_upsert(spark, intraday, wh, "20210104", "20210104").collect()
    assert [(r["source"], r["rows_loaded"]) for r in first] == [("intraday", 2)]
    second = ingest.intraday_upsert(
        spark, intraday.unionByName(day), wh, "20210104", "20210104"
    ).collect()
    assert [(r["source"], r["rows_loaded"]) for r in second] == [("daily", 4)]
    assert raw_count(spark, wh) == 4


def test_request_log_runs_in_order(spark, wh, golden):
    requests = spark.createDataFrame(
        [
            (3, dt.datetime(2021, 2, 3), "day", "20210104", None, None, "m"),
            (1, dt.datetime(2021, 2, 1), "range", FIRST, LAST, None, "s"),
            (2, dt.datetime(2021, 2, 2), "day", "20210101", None, None, "m"),
            (4, dt.datetime(2021, 2, 4), "dates", None, None, ["20201231", "x"], "m"),
            (5, dt.datetime(2021, 2, 5), "purge", None, None, None, "m"),
            (6, dt.datetime(2021, 2, 6), "dates", None, None, None, "m"),
        ],
        "request_id BIGINT, requested_at TIMESTAMP, mode STRING, start_date STRING, "
        "end_date STRING, dates ARRAY<STRING>, requested_by STRING",
    )
    out = {r["request_id"]: r for r in ingest.run_load_requests(spark, golden, wh, requests).collect()}
    assert (out[1]["status"], out[1]["days_loaded"], out[1]["days_emptied"]) == ("done", 4, 3)
    assert out[2]["status"] == "rejected"
    assert (out[3]["status"], out[3]["days_loaded"]) == ("done", 1)
    assert (out[4]["status"], out[4]["days_loaded"]) == ("done", 1)
    assert out[5]["status"] == "rejected" and out[6]["status"] == "rejected"
    assert raw_count(spark, wh) == 16


def test_changed_days_reload(spark, wh, golden):
    late = dt.datetime(2021, 1, 10, tzinfo=UTC)
    early = dt.datetime(2021, 1, 5, tzinfo=UTC)
    timed = golden.withColumn(
        "received_at",
        F.when(F.col("table_suffix") == "20210106", F.lit(late)).otherwise(F.lit(early)),
    )
    cutoff = dt.datetime(2021, 1, 8, tzinfo=UTC)
    ingest.load_range(spark, timed.where(F.col("received_at") <= F.lit(cutoff)), wh, FIRST, LAST)
    assert raw_count(spark, wh) == 13
    result = ingest.reload_changed_days(spark, timed, wh, cutoff).collect()
    assert [(r["load_date"], r["rows_before"], r["rows_after"]) for r in result] == [
        (dt.date(2021, 1, 6), 0, 3)
    ]
    assert raw_count(spark, wh) == 16


def _one_by_one(spark, events, wh, requests):
    """Apply each request with its own job, in order, as the log describes."""
    out = {}
    for r in requests.orderBy("requested_at", "request_id").collect():
        try:
            if r["mode"] == "day":
                status = ingest.load_day(spark, events, wh, r["start_date"])
            elif r["mode"] == "range":
                status = ingest.load_range(spark, events, wh, r["start_date"], r["end_date"])
            elif r["mode"] == "dates":
                status = ingest.load_dates(spark, events, wh, r["dates"])
            elif r["mode"] == "backfill":
                status = ingest.backfill_range(spark, events, wh, r["start_date"], r["end_date"])
            else:
                raise ingest.LoadError(r["mode"])
        except ValueError:
            out[r["request_id"]] = ("rejected", 0, 0)
            continue
        kinds = [s["status"] for s in status.collect()]
        out[r["request_id"]] = ("done", kinds.count("loaded"), kinds.count("emptied"))
    return out


def test_request_log_equals_running_requests_one_by_one(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/site_events.parquet")
    requests = spark.read.parquet(f"{small_dir}/load_requests.parquet")
    together, apart = scratch_warehouse(spark), scratch_warehouse(spark)
    result = {
        r["request_id"]: (r["status"], r["days_loaded"], r["days_emptied"])
        for r in ingest.run_load_requests(spark, events, together, requests).collect()
    }
    assert result == _one_by_one(spark, events, apart, requests)
    for table in ("raw", "quarantined"):
        a = spark.table(getattr(together, table)).drop("ingestion_timestamp")
        b = spark.table(getattr(apart, table)).drop("ingestion_timestamp")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_report_rewrites_only_listed_days(spark, wh, golden):
    ingest.load_range(spark, golden, wh, FIRST, LAST)
    reports.build_daily_report(spark, wh)
    ingest.delete_dates(spark, wh, "20210106")
    stale = {r["Report_Date"] for r in reports.refresh_daily_report_days(
        spark, wh, [dt.date(2021, 1, 3)]
    ).collect()}
    assert dt.date(2021, 1, 6) in stale
    fresh = reports.refresh_daily_report_days(spark, wh, [dt.date(2021, 1, 6)])
    assert fresh.columns[0] == "Report_Date"
    assert {r["Report_Date"] for r in fresh.collect()} == {
        dt.date(2020, 12, 31), dt.date(2021, 1, 3), dt.date(2021, 1, 4)
    }
