"""Shared fixtures: a local Spark session, data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ.get("TEST_DATA_DIR")
TABLES = ("site_events", "visitor_profiles", "product_catalog", "load_requests")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shoplens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (
        session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


def _data(name: str) -> str:
    if DATA_DIR is None:
        pytest.skip("TEST_DATA_DIR names no folder of source tables")
    return str(Path(DATA_DIR) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return _data("odd")


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(value):
    """A comparable, hashable form of a Spark or DuckDB cell."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return value


def _sort_key(row):
    return repr(row)


def rows_of(df) -> list[tuple]:
    return sorted((normalize(r) for r in df.collect()), key=_sort_key)


def assert_same_rows(spark_df, expected: list[tuple]) -> None:
    got = rows_of(spark_df)
    want = sorted((normalize(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
