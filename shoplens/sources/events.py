"""Reading the source tables.

A source directory holds one Parquet dataset per table, named
``<table>.parquet``: ``site_events`` (the sharded raw events, one row per
event with the shard name in ``table_suffix``), ``visitor_profiles``,
``product_catalog`` and ``load_requests``. A dataset may be a single file or
a directory of files, including one partitioned by ``table_suffix``; filters
on the suffix then prune whole shards, and otherwise reach the Parquet reader
as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SITE_EVENTS = "site_events"
VISITOR_PROFILES = "visitor_profiles"
PRODUCT_CATALOG = "product_catalog"
LOAD_REQUESTS = "load_requests"


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def read_site_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SITE_EVENTS)


def read_visitor_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, VISITOR_PROFILES)


def read_product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, PRODUCT_CATALOG)


def read_load_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LOAD_REQUESTS)
