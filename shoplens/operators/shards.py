"""Shard selection, row classification and enrichment of source events.

The source delivers events in shards named by ``table_suffix``: ``yyyyMMdd``
for a daily shard and ``intraday_yyyyMMdd`` for a provisional same-day shard.
A row of a shard is *good* when its ``event_date`` equals the shard's day;
the load keeps good rows and quarantines the rest with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import is_day_text, parse_day


def shard_scan(events: DataFrame, day: str) -> DataFrame:
    """Rows of the daily shard ``day``, all columns, repeats kept.

    ``intraday_<day>`` is a different shard and is not included.
    """
    return events.where(F.col(S.SHARD_COLUMN) == F.lit(day))


def shard_range_scan(events: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of every shard whose suffix lies in ``[start, end]`` as text.

    Text order puts ``intraday_...`` outside any all-digit range; a reversed
    range selects nothing.
    """
    return events.where(F.col(S.SHARD_COLUMN).between(F.lit(start), F.lit(end)))


def daily_shards(events: DataFrame) -> DataFrame:
    """Rows of daily shards only (eight-digit suffix)."""
    return events.where(is_day_text(S.SHARD_COLUMN))


def shard_day(suffix: str | Column = S.SHARD_COLUMN) -> Column:
    """The day a shard name stands for, for daily and intraday shards."""
    suffix = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.regexp_replace(suffix, f"^{S.INTRADAY_PREFIX}", "")


def rejection_reason(shard_day_text: Column | None = None) -> Column:
    """Why a shard row is refused, or NULL for a good row.

    ``null_date``: no event_date. ``bad_date``: not a real ``yyyyMMdd`` day.
    ``other_day``: a real day other than the shard's.
    """
    day = shard_day() if shard_day_text is None else shard_day_text
    event_date = F.col("event_date")
    return (
        F.when(event_date.isNull(), F.lit(S.NULL_DATE))
        .when(parse_day(event_date).isNull(), F.lit(S.BAD_DATE))
        .when(event_date != day, F.lit(S.OTHER_DAY))
    )


def is_good_row(shard_day_text: Column | None = None) -> Column:
    """True when the row's event_date is the (valid) day of its shard."""
    day = shard_day() if shard_day_text is None else shard_day_text
    return (F.col("event_date") == day) & parse_day(F.col("event_date")).isNotNull()


def good_rows(events: DataFrame) -> DataFrame:
    """Good rows of daily shards: the rows a full load keeps, with ``table_suffix``."""
    return daily_shards(events).where(is_good_row(F.col(S.SHARD_COLUMN)))


def quarantine_rows(events: DataFrame) -> DataFrame:
    """Rows of daily shards a load refuses, all columns unchanged, plus ``reason``."""
    reason = rejection_reason(F.col(S.SHARD_COLUMN))
    return daily_shards(events).withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    )


def enrich_events(good: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Drop ``table_suffix``; add ``parsed_event_date`` and ``ingestion_timestamp``.

    Every other column passes through unchanged, nested ones included. The
    load time is one literal for the whole run, so all rows of a run agree.
    """
    return good.drop(S.SHARD_COLUMN).withColumns(
        {
            S.PARTITION_COLUMN: parse_day(F.col("event_date")),
            S.INGESTION_COLUMN: F.lit(ingested_at).cast("timestamp"),
        }
    )


def loaded_events(events: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """The rows a full load puts in the raw table, as the raw table holds them."""
    when = ingested_at or dt.datetime(2021, 2, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
    return enrich_events(good_rows(events), when)
