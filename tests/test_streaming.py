"""Streaming jobs on hand-built rows arriving in two parts, with a restart between."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens.operators import metrics, products
from shoplens.operators.sessions import inactivity_sessions
from shoplens.operators.shards import loaded_events
from shoplens.plans import ingest
from shoplens.sources.tables import scratch_warehouse, shared_dir
from shoplens.streaming import carts
from shoplens.streaming import jobs as stream_jobs
from shoplens.streaming.common import file_stream
from tests.builders import GOLDEN_EVENTS, event, events_frame
from tests.conftest import assert_same_rows, rows_of

UTC = dt.timezone.utc
ONCE = {"availableNow": True}


def _folder(spark, name):
    base = shared_dir(spark).removeprefix("file:")
    return tempfile.mkdtemp(prefix=f"test-{name}-", dir=base)


@pytest.fixture(scope="module")
def timed_events(spark):
    df = events_frame(spark, GOLDEN_EVENTS)
    # Every row arrives shortly after its event, in event order.
    stamps = F.unix_micros(F.to_timestamp("event_date", "yyyyMMdd"))
    return df.withColumn("event_timestamp", stamps).withColumn(
        "received_at", F.timestamp_micros(stamps + F.lit(60_000_000))
    )


def _run_in_two_parts(spark, rows, start):
    source = _folder(spark, "source")
    first = rows.where(F.col("table_suffix") <= "20210103")
    second = rows.where(F.col("table_suffix") > "20210103")
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(source)
        for query in start(file_stream(spark, source, rows.schema, max_files_per_trigger=1)):
            query.awaitTermination()


def test_stream_daily_and_product_reports_equal_batch(spark, timed_events):
    wh, cp_day, cp_product = scratch_warehouse(spark), _folder(spark, "cp"), _folder(spark, "cp")
    _run_in_two_parts(
        spark,
        timed_events,
        lambda s: [
            stream_jobs.start_period_report(s, wh, cp_day, "day", ONCE),
            stream_jobs.start_product_report(s, wh, cp_product, ONCE),
        ],
    )
    loaded = loaded_events(timed_events)
    assert rows_of(stream_jobs.stream_report(spark, wh, "day")) == rows_of(
        metrics.daily_report(loaded)
    )
    assert rows_of(spark.table(wh.name(wh.product_report))) == rows_of(
        products.product_report(loaded)
    )


def test_streams_read_only_the_columns_they_need(spark, timed_events, capsys):
    wh, queries = scratch_warehouse(spark), []

    def start(stream):
        queries.append([
            stream_jobs.start_hourly_counts(stream, wh, _folder(spark, "cp"), trigger=ONCE),
            stream_jobs.start_period_report(stream, wh, _folder(spark, "cp"), "week", ONCE),
            stream_jobs.start_sessionize(stream, wh, _folder(spark, "cp"), trigger=ONCE),
            carts.start_cart_reminders(stream, wh, _folder(spark, "cp"), trigger=ONCE),
        ])
        return queries[-1]

    _run_in_two_parts(spark, timed_events, start)
    for query in queries[-1]:
        query.explain(extended=True)
        plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
        assert "received_at" in plan or "ecommerce" in plan
        assert "event_params" not in plan and "device" not in plan


def test_stream_product_report_counts_a_repeated_batch_once(spark, timed_events, monkeypatch):
    wh, cp, source = scratch_warehouse(spark), _folder(spark, "cp"), _folder(spark, "source")
    replace, calls = stream_jobs.replace_table, []

    def stop_first(spark, rows, name):
        calls.append(name)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        replace(spark, rows, name)

    monkeypatch.setattr(stream_jobs, "replace_table", stop_first)
    timed_events.coalesce(1).write.mode("append").parquet(source)
    start = lambda: stream_jobs.start_product_report(file_stream(spark, source, timed_events.schema), wh, cp, ONCE)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    query = start()
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]  # the totals are in a table
    assert rows_of(spark.table(wh.name(wh.product_report))) == rows_of(products.product_report(loaded_events(timed_events)))


def test_stream_ingest_repeats_no_row_of_a_repeated_batch(spark, timed_events, monkeypatch):
    wh, cp = scratch_warehouse(spark), _folder(spark, "cp")
    refused = timed_events.limit(1).withColumn("event_date", F.lit("20201131"))
    rows = timed_events.unionByName(refused)
    ingest.load_range(spark, timed_events.where("event_date = '20210103'"), wh, "20210103", "20210103")
    append, calls = stream_jobs.append_rows, []

    def stop_after_first(spark, rows, name):
        append(spark, rows, name)
        calls.append(name)
        if len(calls) == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(stream_jobs, "append_rows", stop_after_first)
    source = _folder(spark, "source")
    rows.coalesce(1).write.mode("append").parquet(source)
    start = lambda: stream_jobs.start_ingest(file_stream(spark, source, rows.schema), wh, cp, ONCE)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    assert spark.table(wh.raw).count() == 16 + 3
    start().awaitTermination()
    assert {r.load_date.day: (r.rows_loaded, r.rows_quarantined) for r in stream_jobs.ingest_summary(spark, wh).collect()} == {
        31: (6, 1), 3: (3 + 3, 0), 4: (4, 0), 6: (3, 0)
    }


def test_hours_are_final_once_no_row_can_be_in_time(spark):
    hour, day = 3_600_000_000, 24 * 3_600_000_000
    arrivals = [  # (event, arrival) in hours, made up for the test
        [(0.5, 0.6), (1.5, 1.6), (0.2, 24.1)], [(24.0, 24.9)], [(25.0, 25.0), (0.1, 25.5)], [(26.0, 50.9)],
    ]
    wh, cp, source = scratch_warehouse(spark), _folder(spark, "cp"), _folder(spark, "source")
    emitted = []
    for rows in arrivals:
        events = events_frame(spark, [event("19700101", "purchase", "v", timestamp=int(a * hour)) for a, _ in rows])
        late = F.create_map(*[F.lit(int(x * hour)) for pair in rows for x in pair])[F.col("event_timestamp")]
        events = events.withColumn("received_at", F.timestamp_micros(late))
        events.coalesce(1).write.mode("append").parquet(source)
        stream_jobs.start_hourly_counts(file_stream(spark, source, events.schema), wh, cp, day, ONCE).awaitTermination()
        emitted.append(sorted(int(r[0].timestamp()) // 3600 for r in spark.table(wh.name(stream_jobs.HOURS)).collect()))
    assert emitted == [[], [], [0], [0, 1, 24, 25]]
    stream_jobs.close_hours(spark, wh)
    got = {int(r[0].timestamp()) // 3600: tuple(r[1:]) for r in stream_jobs.hourly_counts(spark, wh).collect()}
    assert got == {0: (2, 2, 1), 1: (1, 1, 0), 24: (1, 1, 0), 25: (1, 1, 0), 26: (0, 0, 1)}


def test_cart_reminders_do_not_depend_on_how_rows_arrive():
    def brute(rows):
        left, cart = [], []
        for at, bought, value in sorted(rows) + [(10**9, True, 0.0)]:
            if cart and at - cart[-1][0] > 60:
                left.append((cart[0][0], cart[-1][0], len(cart), sum(v for _, v in cart)))
                cart = []
            cart = [] if bought else cart + [(at, value)]
        return left

    draw = random.Random(3)
    for _ in range(300):
        rows = [(draw.randrange(0, 600, 20), draw.random() < 0.2, float(draw.randrange(9))) for _ in range(draw.randrange(1, 25))]
        rows.sort(key=lambda r: r[0])
        cut = rows[len(rows) // 2][0]
        cart, left = None, []
        for part in ([r for r in rows if r[0] < cut], [r for r in rows if r[0] >= cut]):
            cart, more = carts.follow_cart(cart, pd.DataFrame(part, columns=["at", "bought", "value"]), 60)
            left += more
        assert left + ([cart] if cart else []) == brute(rows)


def test_stream_dedupe_passes_each_row_once(spark, timed_events):
    out, cp = _folder(spark, "dedupe"), _folder(spark, "cp")
    _run_in_two_parts(spark, timed_events, lambda s: [stream_jobs.start_dedupe(s, out, cp, trigger=ONCE)])
    deduped = spark.read.schema(timed_events.drop("table_suffix").schema).parquet(out)
    batch = timed_events.drop("table_suffix").dropDuplicates()
    assert deduped.count() == batch.count() == 14
    assert deduped.exceptAll(batch).count() == 0


def test_stream_sessions_equal_batch_sessions(spark, timed_events):
    wh, cp = scratch_warehouse(spark), _folder(spark, "cp")
    _run_in_two_parts(spark, timed_events, lambda s: [stream_jobs.start_sessionize(s, wh, cp, trigger=ONCE)])
    got = stream_jobs.stream_sessions(spark, wh)
    expected = [
        ("u1", dt.datetime(2020, 12, 31, tzinfo=UTC), dt.datetime(2020, 12, 31, tzinfo=UTC), 4),
        ("u2", dt.datetime(2020, 12, 31, tzinfo=UTC), dt.datetime(2020, 12, 31, tzinfo=UTC), 2),
        ("u1", dt.datetime(2021, 1, 3, tzinfo=UTC), dt.datetime(2021, 1, 3, tzinfo=UTC), 2),
        ("u3", dt.datetime(2021, 1, 4, tzinfo=UTC), dt.datetime(2021, 1, 4, tzinfo=UTC), 4),
        ("u2", dt.datetime(2021, 1, 6, tzinfo=UTC), dt.datetime(2021, 1, 6, tzinfo=UTC), 2),
    ]
    assert_same_rows(got, expected)


def _arrive_in_parts(spark, rows, limits, start):
    """Rows whose hour of arrival is below each limit in turn arrive together, with a restart between."""
    source, low = _folder(spark, "source"), 0
    for high in limits:
        hour = F.unix_micros("received_at") / HOUR
        rows.where((hour >= low) & (hour < high)).repartition(3).write.mode("append").parquet(source)
        start(file_stream(spark, source, rows.schema)).awaitTermination()
        low = high


HOUR = 3_600_000_000


def _random_events(spark, seed, visitors, hours):
    """Events made up for the test, each with the time it arrives."""
    draw = random.Random(seed)
    stamps = [(f"v{draw.randrange(visitors)}", draw.randrange(hours * 6) * HOUR // 6) for _ in range(400)]
    names = [draw.choice(["add_to_cart", "add_to_cart", "purchase", "page_view"]) for _ in stamps]
    rows = [event("19700101", n, v, timestamp=t) for n, (v, t) in zip(names, stamps)]
    return events_frame(spark, rows).withColumn("received_at", F.timestamp_micros("event_timestamp"))


def test_sessions_are_handed_on_between_batches_and_stored_once(spark):
    rows = _random_events(spark, 5, 6, 90)
    # some arrive up to 20 hours after their event, so they join sessions of earlier batches
    late = F.when(F.col("event_timestamp") % 7 == 0, F.lit(20 * HOUR)).otherwise(F.lit(0))
    rows = rows.withColumn("received_at", F.timestamp_micros(F.col("event_timestamp") + late))
    wh, cp = scratch_warehouse(spark), _folder(spark, "cp")
    _arrive_in_parts(spark, rows, (20, 45, 80, 200), lambda s: stream_jobs.start_sessionize(s, wh, cp, trigger=ONCE))
    expected = inactivity_sessions(rows).drop("session_number")
    assert rows_of(stream_jobs.stream_sessions(spark, wh)) == rows_of(expected)
    assert spark.table(wh.name(stream_jobs.SESSIONS)).count() > 0


def test_cart_reminders_across_batches_follow_each_visitor(spark):
    rows = _random_events(spark, 6, 6, 90)
    wh, cp = scratch_warehouse(spark), _folder(spark, "cp")
    _arrive_in_parts(spark, rows, (20, 45, 80, 200), lambda s: carts.start_cart_reminders(s, wh, cp, trigger=ONCE))
    carts.close_carts(spark, wh)
    table = rows.where("event_name IN ('add_to_cart', 'purchase')").selectExpr(
        "user_pseudo_id", "event_timestamp AS at", "event_name = 'purchase' AS bought", "0.0D AS value"
    ).toPandas()
    expected = []
    for visitor, own in table.groupby("user_pseudo_id"):
        cart, left = carts.follow_cart(None, own, HOUR)
        expected += [(visitor, *c[:3]) for c in left + ([cart] if cart else [])]
    got = carts.cart_reminders(spark, wh).select(
        "user_pseudo_id", F.unix_micros("opened_at"), F.unix_micros("last_added_at"), "adds"
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_stream_dedupe_drops_copies_of_stored_rows(spark, timed_events):
    out, cp, source = _folder(spark, "dedupe"), _folder(spark, "cp"), _folder(spark, "source")
    for _ in range(2):  # the same rows arrive twice, as after a stop before the end of a batch
        timed_events.write.mode("append").parquet(source)
        stream_jobs.start_dedupe(file_stream(spark, source, timed_events.schema), out, cp, ONCE).awaitTermination()
    assert spark.read.parquet(out).count() == 14
