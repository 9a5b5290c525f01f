"""Shared pieces of the streaming jobs: sources, good rows, idempotent landing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens import schema as S
from shoplens.functions.dates import is_day_text, parse_day
from shoplens.operators.shards import is_good_row
from shoplens.sources.tables import (
    create_partitioned_table,
    drop_partitions,
    overwrite_partitions,
    partition_values,
    replace_table,
    table_exists,
)

BATCH_COLUMN = "_batch_id"
CLOCK = "_arrived_upto"


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def daily_shard_rows(stream: DataFrame) -> DataFrame:
    """Rows of daily shards (eight-digit suffix) only."""
    return stream.where(is_day_text(S.SHARD_COLUMN))


def shard_columns(stream: DataFrame, *columns: str) -> DataFrame:
    """Rows of daily shards with the given columns and those that tell good rows.

    A batch is read anew, with all columns of the stream, by every step that
    uses it. So a job takes only what it needs before it starts its query.
    """
    return daily_shard_rows(stream).select(S.SHARD_COLUMN, "event_date", *columns)


def good_stream_rows(stream: DataFrame) -> DataFrame:
    """Good rows of daily shards: event_date equals the shard's day."""
    return daily_shard_rows(stream).where(is_good_row(F.col(S.SHARD_COLUMN)))


def enrich_batch(good: DataFrame) -> DataFrame:
    """Raw-table rows of a micro-batch; the load time is the batch's processing time."""
    return good.drop(S.SHARD_COLUMN).withColumns(
        {
            S.PARTITION_COLUMN: parse_day(F.col("event_date")),
            S.INGESTION_COLUMN: F.current_timestamp(),
        }
    )


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """A table that a stream maintains, as it is now.

    Streams run in a session of their own, so the files that this one remembers
    for the table may be gone.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def land_batch(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    batch_id: int,
    partition_column: str | None = None,
) -> None:
    """Write a micro-batch's rows into ``table`` under their batch id.

    The landing table is partitioned by ``partition_column`` (if any) and
    the batch id; a replayed batch overwrites exactly its own partitions
    with the same rows, so landing is idempotent.
    """
    tagged = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    create_partitioned_table(spark, table, tagged, *[c for c in (partition_column, BATCH_COLUMN) if c])
    overwrite_partitions(spark, tagged, table)


def left_by_batch(spark: SparkSession, table: str, before: int | None = None) -> tuple[DataFrame | None, int | None]:
    """What the latest batch (before a given one) left in ``table``, and its clock.

    Nothing and no clock if there was no such batch.
    """
    batches = [int(b) for b in partition_values(spark, table)] if table_exists(spark, table) else []
    earlier = [b for b in batches if before is None or b < before]
    if not earlier:
        return None, None
    rows = current_table(spark, table).where(F.col(BATCH_COLUMN) == max(earlier))
    clock = rows.agg(F.max(CLOCK)).first()[0]
    return rows.where(F.col(CLOCK).isNull()).drop(CLOCK, BATCH_COLUMN), clock


def leave_to_next_batch(spark: SparkSession, rows: DataFrame, table: str, batch_id: int, clock: int | None) -> DataFrame:
    """Store what a batch hands on, and return it as stored.

    The clock (microseconds) has a row of its own, so a batch that hands on
    nothing else leaves a trace too. The batch before stays, in case this one
    is repeated; older ones go.
    """
    marker = spark.createDataFrame([(-1 if clock is None else clock,)], f"{CLOCK} BIGINT")
    land_batch(spark, rows.unionByName(marker, allowMissingColumns=True), table, batch_id)
    old = sorted(b for b in map(int, partition_values(spark, table)) if b < batch_id)[:-1]
    drop_partitions(spark, table, BATCH_COLUMN, old)
    return left_by_batch(spark, table, batch_id + 1)[0]


def clock_after(batch: DataFrame, before: int | None, disorder: str) -> int | None:
    """The time up to which all rows have arrived, given that they are late by ``disorder`` at most."""
    last = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
    clocks = [] if last is None else [last - pd.Timedelta(disorder) // pd.Timedelta(microseconds=1)]
    return max(clocks + ([] if before is None else [before]), default=None)
