"""Repeated rows are counted exactly, however few or many there are."""

from __future__ import annotations

import pytest

from shoplens.operators import quality
from tests.conftest import rows_of

SCHEMA = "a STRING, b STRING, items ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>"
ROWS = [
    ("v", None, []), (None, "v", []), ("v", None, None),  # NULLs are skipped in hashes, so these share theirs
    ("v", "w", [(0.0, None)]), ("v", "w", [(None, 0.0)]), ("v", "w", [(None, 0.0)]), ("z", "z", None),
]


@pytest.mark.parametrize("most", [0, 1_000])
def test_rows_with_one_hash_are_compared_in_full(spark, monkeypatch, most):
    monkeypatch.setattr(quality, "MOST_HASHES", most)
    rows = spark.createDataFrame(ROWS, SCHEMA)
    counted = quality._copies_of_many(rows)
    assert rows_of(counted) == rows_of(quality._copies(rows))
    assert sorted(r["_copies"] for r in counted.collect()) == [1, 1, 1, 1, 1, 2]


def test_only_rows_that_may_have_copies_are_brought_together(spark):
    rows = spark.range(1000).selectExpr("id", "repeat('x', 100) AS wide").repartition(4)
    assert {r["_copies"] for r in quality._copies_of_many(rows).collect()} == {1}
    plan = quality.dedupe_events(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "strategy=broadcast" in plan
