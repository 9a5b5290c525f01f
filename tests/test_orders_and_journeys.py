"""Orders, journeys and predictions where the source tables don't reach: heavy visitors, large orders, the future."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from shoplens.operators import journeys, orders, propensity
from shoplens.operators.shards import loaded_events
from shoplens.plans import profiles
from shoplens.sources.tables import scratch_warehouse
from tests.builders import ecommerce, event, events_frame, item
from tests.conftest import rows_of

DAY = 24 * 3_600_000_000


def location(text):
    return [("page_location", (text, None, None, None)), ("ga_session_id", (None, 7, None, None))]


def test_large_orders_give_every_pair_once(spark):
    names = [f"p{k:02}" for k in range(23)]
    rows = [event("20210104", "purchase", "v", ecommerce("T1"), [item(n) for n in names[:15]] + [item(None), item("(not set)")]),
            event("20210111", "purchase", "v", ecommerce("T1"), [item(n) for n in names[10:]]),
            event("20210112", "purchase", "v", ecommerce("(not set)"), [item(n) for n in names])]
    got = orders.product_affinity(loaded_events(events_frame(spark, rows)), block=4).collect()
    assert sorted((r.product_a, r.product_b) for r in got) == list(combinations(names, 2))
    assert {(r.report_week, r.transactions) for r in got} == {(dt.date(2021, 1, 4), 1)}


def test_heavy_visitor_keeps_order_over_time_slices(spark):
    draw = random.Random(4)
    views = sorted({(draw.randrange(0, 90), f"/{draw.choice('abc')}") for _ in range(80)})
    rows = [event("20210104", "page_view", "v", timestamp=t, params=location(f"{p}?x=1")) for t, p in views * 2]
    pages = [None, *[p for _, p in views], None]
    want = {}
    for step in zip(pages, pages[1:]):
        want[step] = want.get(step, 0) + 1
    got = journeys.page_transitions(loaded_events(events_frame(spark, rows)), slice_micros=10).collect()
    assert {(r.from_page, r.to_page): r.transitions for r in got} == want and {r.visits for r in got} == {1}


def test_campaigns_at_the_limits(spark):
    def touch(t, name, visitor="v"):
        return event("20210104", "page_view", visitor, timestamp=t, params=location(f"/?a=1&utm_campaign={name}&b#c"))

    def buy(t, visitor="v", params=None):
        return event("20210105", "purchase", visitor, ecommerce(None, 1.0), timestamp=t, params=params)

    month = 30 * DAY
    rows = [touch(5, "b"), touch(5, "a"), touch(5, "c"), touch(9, ""), buy(4), buy(5), buy(5 + month), buy(6 + month),
            buy(7, None, location("/?utm_campaign=a")), buy(8, "w", location("/?utm_campaign=own"))]
    got = journeys.campaign_attribution(loaded_events(events_frame(spark, rows))).collect()
    assert {r.campaign: r.purchases for r in got} == {None: 3, "a": 2, "own": 1}


def test_propensity_ranks_buyers_and_ignores_the_future(spark):
    draw, start, rows = random.Random(5), dt.date(2021, 1, 1), []
    for k in range(150):
        keen = k % 3 == 0  # a made-up habit: keen visitors fill carts and buy every week
        for d in range(45):
            day = (start + dt.timedelta(days=d)).strftime("%Y%m%d")
            if draw.random() < 0.25:
                rows.append(event(day, "add_to_cart" if keen else "page_view", f"v{k}"))
            if keen and draw.random() < 0.2:
                rows.append(event(day, "purchase", f"v{k}"))
    loaded = loaded_events(events_frame(spark, rows))
    day = dt.date(2021, 2, 6)
    got = {r[0]: (r[1], r[2]) for r in propensity.purchase_propensity(loaded, day).collect()}
    buyers, others = [[p for p, b in got.values() if b is x] for x in (True, False)]
    assert sum(b > o for b in buyers for o in others) > 0.8 * len(buyers) * len(others)
    assert 0.5 < sum(buyers + others) / len(buyers) < 2
    past = propensity.purchase_propensity(loaded.where(F.col("parsed_event_date") <= day), day).collect()
    assert {r[0]: (round(r[1], 9), r[2]) for r in past} == {k: (round(p, 9), False) for k, (p, _) in got.items()}
    assert [r[1] for r in propensity.purchase_propensity(loaded.where("event_name = 'page_view'"), day).limit(3).collect()] == [0.0] * 3


def test_merging_snapshots_again_changes_nothing(spark, odd_dir):
    snapshots = spark.read.parquet(f"{odd_dir}/visitor_profiles.parquet")
    wh = scratch_warehouse(spark)
    early = snapshots.where("occurrence_date < '20201215'")
    profiles.upsert_profiles(spark, early, wh)
    want = rows_of(profiles.upsert_profiles(spark, snapshots, wh))
    assert rows_of(profiles.upsert_profiles(spark, early.unionAll(early), wh)) == want
    distinct = {r[0]: r[1] for r in snapshots.distinct().groupBy("user_pseudo_id").count().collect()}
    assert {r[0]: r[-1] for r in want} == distinct
