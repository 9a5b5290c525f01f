"""Sessions and identity groups against brute-force Python versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import sessions, visitors
from shoplens.plans import jobs
from shoplens.streaming.jobs import merge_sessions

GAP = 30 * 60 * 1_000_000
HOUR = 60 * 60 * 1_000_000


def brute_sessions(points: dict[str, list[int]], gap: int = GAP):
    out = []
    for visitor, stamps in points.items():
        stamps = sorted(stamps)
        number, start, prev, count = 0, None, None, 0
        for ts in stamps:
            if prev is None or ts - prev > gap:
                if prev is not None:
                    out.append((visitor, number, start, prev, count))
                number, start, count = number + 1, ts, 0
            count += 1
            prev = ts
        out.append((visitor, number, start, prev, count))
    return sorted(out)


def session_rows(df):
    return sorted(
        (
            r["user_pseudo_id"],
            r["session_number"],
            int(r["session_start"].timestamp() * 1_000_000 + 0.5),
            int(r["session_end"].timestamp() * 1_000_000 + 0.5),
            r["events"],
        )
        for r in df.collect()
    )


def test_inactivity_sessions_on_edge_cases(spark):
    base = 1_600_000_000_000_000 - (1_600_000_000_000_000 % HOUR)
    points = {
        # exactly 30 minutes apart stays; one microsecond more splits
        "a": [base, base + GAP, base + 2 * GAP + 1],
        # repeated instants, and a session running across several hour buckets
        "b": [base + 5, base + 5, base + 5] + [base + i * 20 * 60 * 1_000_000 for i in range(12)],
        # a gap that spans many empty hours
        "c": [base, base + 10 * HOUR, base + 10 * HOUR + 1],
        # one event just before and one just after an hour border
        "d": [base + HOUR - 1, base + HOUR + 1],
    }
    rows = [(v, t) for v, stamps in points.items() for t in stamps]
    df = spark.createDataFrame(rows, "user_pseudo_id STRING, event_timestamp BIGINT")
    assert session_rows(sessions.inactivity_sessions(df)) == brute_sessions(points)


def test_inactivity_sessions_random(spark):
    rng = random.Random(7)
    points = {}
    for v in range(20):
        t = 1_600_000_000_000_000 + rng.randrange(10**9)
        stamps = []
        for _ in range(rng.randrange(1, 60)):
            t += rng.choice([0, 1, GAP - 1, GAP, GAP + 1, 3 * HOUR, rng.randrange(2 * GAP)])
            stamps.append(t)
        points[f"v{v}"] = stamps
    rows = [(v, t) for v, stamps in points.items() for t in stamps]
    df = spark.createDataFrame(rows, "user_pseudo_id STRING, event_timestamp BIGINT")
    got = session_rows(sessions.inactivity_sessions(df, bucket_micros=HOUR // 4))
    assert got == brute_sessions(points)


def test_merge_sessions_matches_recomputing():
    rng = random.Random(3)
    stamps = sorted(rng.randrange(20 * GAP) for _ in range(200))
    first, second = stamps[::2], stamps[1::2]
    state = [(s, e, n) for s, e, n, _ in merge_sessions([], [(t, 1) for t in first], GAP)]
    merged = [(s, e, n) for s, e, n, _ in merge_sessions(state, [(t, 1) for t in second], GAP)]
    expected = [(s, e, n) for _, _, s, e, n in brute_sessions({"x": stamps})]
    assert merged == expected


def union_find_groups(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = {}
    for pseudo, user in links:
        find(pseudo)
        by_user.setdefault(user, []).append(pseudo)
    for members in by_user.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_identity_stitching_chain(spark):
    # p1-u1-p2-u2-p3 is one person; p4 alone; p5 and p6 share u4
    links = [("p1", "u1"), ("p2", "u1"), ("p2", "u2"), ("p3", "u2"), ("p4", "u3"),
             ("p6", "u4"), ("p5", "u4")]
    df = spark.createDataFrame(links, "user_pseudo_id STRING, user_id STRING")
    got = {r[0]: (r[1], r[2]) for r in visitors.stitch_identities(df).collect()}
    assert got == union_find_groups(links)
    assert got["p3"] == ("p1", 3)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_identity_stitching_matches_union_find(spark, request, folder):
    source = request.getfixturevalue(folder)
    links = visitors.identity_links(
        jobs.loaded(spark, source), spark.read.parquet(f"{source}/visitor_profiles.parquet")
    )
    expected = union_find_groups([tuple(r) for r in links.collect()])
    got = {r[0]: (r[1], r[2]) for r in jobs.user_identity_stitching(spark, source).collect()}
    assert got == expected


def test_sessions_by_ga_session_id_takes_first_matching_parameter(spark):
    params = [("page_location", ("x", None, None, None)), ("ga_session_id", (None, 7, None, None)),
              ("ga_session_id", (None, 8, None, None))]
    df = spark.createDataFrame(
        [("v", params)],
        "user_pseudo_id STRING, event_params ARRAY<STRUCT<key: STRING, value: STRUCT<"
        "string_value: STRING, int_value: BIGINT, float_value: DOUBLE, double_value: DOUBLE>>>",
    )
    assert sessions.with_ga_session_id(df).select("ga_session_id").first()[0] == 7
    empty = df.withColumn("event_params", F.expr("filter(event_params, p -> false)"))
    assert sessions.with_ga_session_id(empty).select("ga_session_id").first()[0] is None
