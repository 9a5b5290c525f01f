"""Date expressions over ``yyyyMMdd`` text and microsecond timestamps.

Everything here is a built-in Spark expression, so it stays inside
whole-stage codegen. Parsing never raises: a malformed value becomes NULL and
callers decide whether that is an error (argument checks) or a quarantine
reason (data).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"
_DAY_RE = re.compile(r"[0-9]{8}")
DAY_REGEX = r"^[0-9]{8}$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_day_text(c: str | Column) -> Column:
    """True when the text is exactly eight ASCII digits (a daily shard name)."""
    return _col(c).rlike(DAY_REGEX)


def parse_day(c: str | Column) -> Column:
    """DATE written as ``yyyyMMdd``; NULL unless eight digits naming a real day."""
    c = _col(c)
    return F.when(is_day_text(c), F.try_to_date(c, DAY_FORMAT))


def format_day(c: str | Column) -> Column:
    """``yyyyMMdd`` text of a DATE."""
    return F.date_format(_col(c), DAY_FORMAT)


def week_start(c: str | Column) -> Column:
    """The Monday on or before a DATE (ISO week start), as DATE."""
    return F.trunc(_col(c), "week")


def month_start(c: str | Column) -> Column:
    """First day of the DATE's calendar month."""
    return F.trunc(_col(c), "month")


def micros_to_timestamp(c: str | Column) -> Column:
    """TIMESTAMP from microseconds since the epoch."""
    return F.timestamp_micros(_col(c))


def micros_hour_start(c: str | Column) -> Column:
    """Start of the UTC hour holding a microsecond timestamp, as TIMESTAMP.

    Computed on the integer so the session time zone cannot shift it.
    """
    micros = _col(c)
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def timestamp_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP."""
    return F.unix_micros(_col(c))


def day_spine(start: Column, end: Column) -> Column:
    """Array of every DATE from ``start`` to ``end`` inclusive; empty when reversed.

    ``sequence`` alone would count down for a reversed range.
    """
    return F.when(
        start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))


def check_day(value: object, name: str = "day") -> dt.date:
    """Validate a ``yyyyMMdd`` argument and return its date, or raise ValueError."""
    if not isinstance(value, str) or not _DAY_RE.fullmatch(value):
        raise ValueError(f"{name} must be a yyyyMMdd string, got {value!r}")
    try:
        return dt.datetime.strptime(value, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"{name} is not a calendar day: {value!r}") from exc


def try_day(value: object) -> dt.date | None:
    """The date of a ``yyyyMMdd`` string, or None when it is not one."""
    try:
        return check_day(value)
    except ValueError:
        return None


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every calendar day of the inclusive range; empty when reversed.

    The list is bounded by the calendar, not by the data.
    """
    if start > end:
        return []
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def day_text(day: dt.date) -> str:
    return day.strftime("%Y%m%d")
