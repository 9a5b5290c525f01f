"""Loading source shards into the day-partitioned raw table.

Every load follows the same steps:

1. Validate the arguments (``yyyyMMdd`` days) before touching anything.
2. Count, per requested shard, the rows read and the good rows. This pass
   reads only ``table_suffix`` and ``event_date`` and sends one row per
   shard to the driver; nothing else is collected.
3. Overwrite the raw table's partitions for the days that have good rows.
   The table was created for dynamic partition overwrite, so other days
   stay as they are.
4. Overwrite the quarantine table's partitions (one per shard) with the
   refused rows and their reason. Only shards that have refused rows are
   read again.
5. Drop the partitions of requested days that should now be empty.

Steps 3 to 5 each replace whole partitions with the same content on every
run, so a run stopped at any point is repaired by running it again with the
same arguments: no day is lost or doubled and each refused row is
quarantined once. Source files that lie in day order are written as read;
otherwise the rows are brought together by day first, a large day in several
tasks.

``on_step`` is called with the name of each completed step, for progress
reporting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.dates import (
    check_day,
    day_text,
    days_between,
    parse_day,
    try_day,
)
from shoplens.operators.shards import (
    daily_shards,
    enrich_events,
    is_good_row,
    rejection_reason,
    shard_day,
)
from shoplens.sources.tables import (
    Warehouse,
    create_partitioned_table,
    drop_partitions,
    overwrite_partitions,
    append_rows,
    align_to_table,
    table_exists,
)

Step = Callable[[str], None]

#: Rows that a file of the raw table should have at least, on average. Larger
#: files are not worth a shuffle, which moves several times the source's size.
ROWS_PER_FILE = 10_000

STATUS_SCHEMA = (
    "load_date DATE, rows_read BIGINT, rows_loaded BIGINT, rows_quarantined BIGINT, status STRING"
)


class LoadError(ValueError):
    """A load request that cannot run; nothing has been written."""


@dataclass(frozen=True)
class ShardCount:
    rows_read: int
    rows_good: int
    tasks: int = 0  #: tasks that read rows of the shard

    @property
    def rows_bad(self) -> int:
        return self.rows_read - self.rows_good


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _notify(on_step: Step | None, step: str) -> None:
    if on_step is not None:
        on_step(step)


def raw_rows(events: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Good rows of daily shards as the raw table stores them."""
    good = events.where(is_good_row(shard_day(F.col(S.SHARD_COLUMN))))
    return enrich_events(good, ingested_at)


def quarantine_table_rows(shard_rows: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Refused rows of shards: all source columns, reason and load time.

    The shard's day is taken from its name, so intraday shards check their
    rows against their own day.
    """
    reason = rejection_reason(shard_day(F.col(S.SHARD_COLUMN)))
    return (
        shard_rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn(S.INGESTION_COLUMN, F.lit(ingested_at).cast("timestamp"))
    )


def refused_row_filter(shards: list[str]) -> Column:
    """Rows of the given shards whose event_date is not the shard's own day.

    One comparison with the day in the shard's name serves all shards, so the
    cost of a row doesn't grow with their number. The exact reason is decided
    afterwards on the rows that remain.
    """
    date = F.col("event_date")
    return F.col(S.SHARD_COLUMN).isin(shards) & (date.isNull() | (date != shard_day()))


def bootstrap_raw_table(spark: SparkSession, events: DataFrame, warehouse: Warehouse) -> bool:
    """Create the empty raw and quarantine tables unless they exist.

    The raw table has every source column except ``table_suffix`` plus
    ``parsed_event_date`` (its partition) and ``ingestion_timestamp``. The
    quarantine table keeps every source column plus ``reason`` and
    ``ingestion_timestamp``, partitioned by shard. No source rows are read.
    Returns True when the raw table was created by this call.
    """
    stamp = _now()
    empty = events.limit(0)
    created = create_partitioned_table(
        spark, warehouse.raw, raw_rows(empty, stamp), S.PARTITION_COLUMN
    )
    create_partitioned_table(
        spark, warehouse.quarantined, quarantine_table_rows(empty, stamp), S.SHARD_COLUMN
    )
    return created


def raw_table_columns(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per raw-table column: name, whether it is the partition, row count."""
    count = spark.table(warehouse.raw).count()
    columns = [
        (f.name, f.name.lower() == S.PARTITION_COLUMN, count)
        for f in spark.table(warehouse.raw).schema.fields
    ]
    return spark.createDataFrame(columns, "column_name STRING, is_partition BOOLEAN, row_count BIGINT")


def _check_source_schema(spark: SparkSession, events: DataFrame, warehouse: Warehouse) -> None:
    """Fail before writing if the source no longer matches the raw table."""
    align_to_table(spark, raw_rows(events.limit(0), _now()), warehouse.raw)


def count_shards(shard_rows: DataFrame) -> dict[str, ShardCount]:
    """Rows read and good rows per shard name (one small row per shard).

    Rows are counted per date first, so that each date is parsed once a task
    and not once a row.
    """
    per_date = (
        shard_rows.select(S.SHARD_COLUMN, "event_date", F.spark_partition_id().alias("task"))
        .groupBy(S.SHARD_COLUMN, "event_date", "task")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    good = F.when(is_good_row(shard_day()), F.col("n")).otherwise(0)
    counts = (
        per_date.groupBy(S.SHARD_COLUMN, "task")
        .agg(F.sum("n").alias("n"), F.sum(good).alias("good"))
        .groupBy(S.SHARD_COLUMN)
        .agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("tasks"))
    )
    return {r[S.SHARD_COLUMN]: ShardCount(r["n"], r["good"], r["tasks"]) for r in counts.collect()}


def in_day_order(counts: Iterable[ShardCount]) -> bool:
    """Whether writing the rows as they are read gives the days few, large files.

    It does where source files hold the shards one after another; otherwise
    every task would write a small file for every day.
    """
    counts = list(counts)
    return sum(c.rows_read for c in counts) >= ROWS_PER_FILE * sum(c.tasks for c in counts)


def replace_days(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    shards: dict[dt.date, str],
    selection: Column,
    empty_days: Iterable[dt.date] = (),
    ingested_at: dt.datetime | None = None,
    on_step: Step | None = None,
    counts: dict[str, ShardCount] | None = None,
) -> dict[dt.date, ShardCount]:
    """Replace each day in ``shards`` by the good rows of its shard.

    ``shards`` maps a day to the shard it is loaded from; ``selection`` is a
    filter on ``table_suffix`` that selects exactly those shards (a range or
    a list, so it reaches the Parquet scan). Days whose shard has no good
    row, and the ``empty_days``, end up empty.
    """
    stamp = ingested_at or _now()
    bootstrap_raw_table(spark, events, warehouse)
    _check_source_schema(spark, events, warehouse)
    shard_rows = events.where(selection)
    if counts is None:
        counts = count_shards(shard_rows)
    _notify(on_step, "counted")
    by_day = {day: counts.get(suffix, ShardCount(0, 0)) for day, suffix in shards.items()}

    filled = sum(c.rows_good > 0 for c in by_day.values())
    if filled:
        ordered = in_day_order(counts.get(x, ShardCount(0, 0)) for x in shards.values())
        overwrite_partitions(spark, raw_rows(shard_rows, stamp), warehouse.raw, ordered, filled)
    _notify(on_step, "raw_written")

    bad_shards = [s for s in shards.values() if counts.get(s, ShardCount(0, 0)).rows_bad]
    if bad_shards:
        bad = events.where(refused_row_filter(bad_shards))
        overwrite_partitions(spark, quarantine_table_rows(bad, stamp), warehouse.quarantined)
    _notify(on_step, "quarantine_written")

    emptied = sorted({d for d, c in by_day.items() if c.rows_good == 0} | set(empty_days))
    drop_partitions(spark, warehouse.raw, S.PARTITION_COLUMN, emptied)
    touched = set(shards.values()) | {day_text(d) for d in empty_days}
    clean = sorted(s for s in touched if counts.get(s, ShardCount(0, 0)).rows_bad == 0)
    drop_partitions(spark, warehouse.quarantined, S.SHARD_COLUMN, clean)
    _notify(on_step, "emptied")
    return by_day


def _status_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def load_day(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    day: str,
    ingested_at: dt.datetime | None = None,
    on_step: Step | None = None,
) -> DataFrame:
    """Replace one day of the raw table with its daily shard's good rows.

    An invalid day or a day without a daily shard is an error, raised before
    anything is written.
    """
    date = check_day(day)
    counts = count_shards(events.where(F.col(S.SHARD_COLUMN) == F.lit(day)))
    if day not in counts:
        raise LoadError(f"no daily shard for {day}")
    c = replace_days(
        spark,
        events,
        warehouse,
        {date: day},
        F.col(S.SHARD_COLUMN) == F.lit(day),
        ingested_at=ingested_at,
        on_step=on_step,
        counts=counts,
    )[date]
    return _status_frame(spark, [(date, c.rows_read, c.rows_good, c.rows_bad, "loaded")])


def load_range(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    start: str = S.DEFAULT_RANGE[0],
    end: str = S.DEFAULT_RANGE[1],
    ingested_at: dt.datetime | None = None,
    on_step: Step | None = None,
) -> DataFrame:
    """Replace every day of ``[start, end]`` in one pass; days without a shard are emptied.

    Intraday shards are never read. A reversed range loads nothing.
    """
    first, last = check_day(start, "start"), check_day(end, "end")
    days = days_between(first, last)
    if not days:
        return _status_frame(spark, [])
    selection = F.col(S.SHARD_COLUMN).between(F.lit(start), F.lit(end)) & F.col(
        S.SHARD_COLUMN
    ).rlike(r"^[0-9]{8}$")
    by_day = replace_days(
        spark,
        events,
        warehouse,
        {d: day_text(d) for d in days},
        selection,
        ingested_at=ingested_at,
        on_step=on_step,
    )
    rows = []
    for d in days:
        c = by_day[d]
        status = "loaded" if c.rows_read else "emptied"
        rows.append((d, c.rows_read, c.rows_good, c.rows_bad, status))
    return _status_frame(spark, rows)


def _load_listed_days(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    days: list[dt.date],
    ingested_at: dt.datetime | None,
    on_step: Step | None,
) -> tuple[dict[str, ShardCount], dict[dt.date, ShardCount]]:
    """Load the listed days that have a daily shard; leave the others alone."""
    suffixes = [day_text(d) for d in days]
    selection = F.col(S.SHARD_COLUMN).isin(suffixes)
    counts = count_shards(events.where(selection)) if suffixes else {}
    present = {d: day_text(d) for d in days if day_text(d) in counts}
    loaded: dict[dt.date, ShardCount] = {}
    if present:
        loaded = replace_days(
            spark,
            events,
            warehouse,
            present,
            F.col(S.SHARD_COLUMN).isin(list(present.values())),
            ingested_at=ingested_at,
            on_step=on_step,
            counts=counts,
        )
    return counts, loaded


def load_dates(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    entries: list[str | None] | None,
    ingested_at: dt.datetime | None = None,
    on_step: Step | None = None,
) -> DataFrame:
    """Load an explicit list of days; each entry is reported, none stops the others.

    Entries are taken as given (no trimming); repeats are loaded once. Status
    per distinct entry: ``loaded``, ``missing`` (no daily shard; the day is
    left as it was) or ``invalid`` (NULL counts).
    """
    if entries is None:
        raise LoadError("no list of days given")
    distinct: list[str | None] = list(dict.fromkeys(entries))
    valid = sorted({d for d in (try_day(e) for e in distinct) if d is not None})
    _, loaded = _load_listed_days(spark, events, warehouse, valid, ingested_at, on_step)
    rows = []
    for entry in distinct:
        day = try_day(entry)
        if day is None:
            rows.append((entry, None, None, None, None, "invalid"))
        elif day in loaded:
            c = loaded[day]
            rows.append((entry, day, c.rows_read, c.rows_good, c.rows_bad, "loaded"))
        else:
            rows.append((entry, day, 0, 0, 0, "missing"))
    return spark.createDataFrame(
        rows,
        "requested STRING, load_date DATE, rows_read BIGINT, rows_loaded BIGINT, "
        "rows_quarantined BIGINT, status STRING",
    )


def backfill_range(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    start: str = S.DEFAULT_RANGE[0],
    end: str = S.DEFAULT_RANGE[1],
    ingested_at: dt.datetime | None = None,
    on_step: Step | None = None,
) -> DataFrame:
    """Load each calendar day of ``[start, end]`` that has a daily shard.

    Unlike ``load_range``, a day without a shard is reported ``missing`` and
    left as it was. The days are written in one pass, not one job per day.
    """
    first, last = check_day(start, "start"), check_day(end, "end")
    days = days_between(first, last)
    _, loaded = _load_listed_days(spark, events, warehouse, days, ingested_at, on_step)
    rows = []
    for d in days:
        if d in loaded:
            c = loaded[d]
            rows.append((d, c.rows_read, c.rows_good, c.rows_bad, "loaded"))
        else:
            rows.append((d, 0, 0, 0, "missing"))
    return _status_frame(spark, rows)


def delete_dates(
    spark: SparkSession, warehouse: Warehouse, start: str, end: str | None = None
) -> DataFrame:
    """Remove the raw table's rows for the days of ``[start, end]``.

    Returns one row per day with the rows removed (0 for empty days).
    Counting reads only the table's partition metadata and the pruned
    partitions.
    """
    first = check_day(start, "start")
    last = check_day(end, "end") if end is not None else first
    days = days_between(first, last)
    if not days:
        return spark.createDataFrame([], "delete_date DATE, rows_deleted BIGINT")
    raw = spark.table(warehouse.raw)
    counts = {
        r["d"]: r["n"]
        for r in raw.where(F.col(S.PARTITION_COLUMN).between(F.lit(first), F.lit(last)))
        .groupBy(F.col(S.PARTITION_COLUMN).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    drop_partitions(spark, warehouse.raw, S.PARTITION_COLUMN, days)
    return spark.createDataFrame(
        [(d, counts.get(d, 0)) for d in days], "delete_date DATE, rows_deleted BIGINT"
    )


def append_shard(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    day: str,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Append the good rows of one daily shard; nothing is removed.

    Columns are matched by name; a shard whose columns differ from the
    table's is refused before writing. Appending twice doubles the day.
    """
    date = check_day(day)
    bootstrap_raw_table(spark, events, warehouse)
    rows = raw_rows(events.where(F.col(S.SHARD_COLUMN) == F.lit(day)), ingested_at or _now())
    aligned = align_to_table(spark, rows, warehouse.raw)
    appended = aligned.count()
    append_rows(spark, aligned, warehouse.raw, in_order=True)  # they are all of one day
    in_day = spark.table(warehouse.raw).where(F.col(S.PARTITION_COLUMN) == F.lit(date)).count()
    return spark.createDataFrame(
        [(date, appended, in_day)], "load_date DATE, rows_appended BIGINT, rows_in_day BIGINT"
    )


def intraday_upsert(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    start: str = S.DEFAULT_RANGE[0],
    end: str = S.DEFAULT_RANGE[1],
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Keep each day from its daily shard, or from its intraday shard until that arrives.

    The chosen shard replaces the day, so loading the daily shard after the
    intraday one replaces rather than adds, and the table ends the same
    whatever order shards arrive in. Intraday rows are checked against the
    day in the shard's name.
    """
    first, last = check_day(start, "start"), check_day(end, "end")
    days = days_between(first, last)
    names = [day_text(d) for d in days]
    candidates = names + [S.INTRADAY_PREFIX + n for n in names]
    counts = count_shards(events.where(F.col(S.SHARD_COLUMN).isin(candidates))) if days else {}
    chosen: dict[dt.date, str] = {}
    for d, n in zip(days, names):
        if n in counts:
            chosen[d] = n
        elif S.INTRADAY_PREFIX + n in counts:
            chosen[d] = S.INTRADAY_PREFIX + n
    if chosen:
        replace_days(
            spark,
            events,
            warehouse,
            chosen,
            F.col(S.SHARD_COLUMN).isin(list(chosen.values())),
            ingested_at=ingested_at,
            counts=counts,
        )
        superseded = [S.INTRADAY_PREFIX + day_text(d) for d, s in chosen.items() if s == day_text(d)]
        drop_partitions(spark, warehouse.quarantined, S.SHARD_COLUMN, superseded)
    rows = [
        (d, "intraday" if s.startswith(S.INTRADAY_PREFIX) else "daily", counts[s].rows_good)
        for d, s in sorted(chosen.items())
    ]
    return spark.createDataFrame(rows, "load_date DATE, source STRING, rows_loaded BIGINT")


def changed_days(events: DataFrame, since: dt.datetime) -> list[dt.date]:
    """Days with a good row received after ``since`` (or with no receive time)."""
    good = daily_shards(events).where(is_good_row(F.col(S.SHARD_COLUMN)))
    late = good.where(
        F.col("received_at").isNull() | (F.col("received_at") > F.lit(since).cast("timestamp"))
    )
    rows = late.select(parse_day(S.SHARD_COLUMN).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def reload_changed_days(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    since: dt.datetime,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Reload only the days that received rows after the last load at ``since``.

    Afterwards the raw table equals a full reload. Returns the raw row count
    of each reloaded day before and after.
    """
    days = changed_days(events, since)
    if not days:
        return spark.createDataFrame([], "load_date DATE, rows_before BIGINT, rows_after BIGINT")

    def day_counts() -> dict[dt.date, int]:
        if not table_exists(spark, warehouse.raw):
            return {}
        table = spark.table(warehouse.raw)
        return {
            r["d"]: r["n"]
            for r in table.where(F.col(S.PARTITION_COLUMN).isin(days))
            .groupBy(F.col(S.PARTITION_COLUMN).alias("d"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }

    before = day_counts()
    _load_listed_days(spark, events, warehouse, days, ingested_at, None)
    after = day_counts()
    return spark.createDataFrame(
        [(d, before.get(d, 0), after.get(d, 0)) for d in days],
        "load_date DATE, rows_before BIGINT, rows_after BIGINT",
    )


@dataclass
class RequestPlan:
    """What one logged request does: the days it names, loads and empties."""

    request_id: int
    mode: str
    days: list[dt.date] | None = None
    empties_missing: bool = False
    accepted: bool = False
    loaded: set[dt.date] = field(default_factory=set)
    emptied: set[dt.date] = field(default_factory=set)


def _request_days(row) -> tuple[list[dt.date], bool]:
    """The days a request names, and whether days without a shard are emptied.

    Raises ``ValueError`` for a request its job would refuse before writing.
    """
    mode = row["mode"]
    if mode == "day":
        return [check_day(row["start_date"])], False
    if mode in ("range", "backfill"):
        first, last = check_day(row["start_date"], "start"), check_day(row["end_date"], "end")
        return days_between(first, last), mode == "range"
    if mode == "dates":
        if row["dates"] is None:
            raise LoadError("no list of days given")
        return sorted({d for d in (try_day(e) for e in row["dates"]) if d is not None}), False
    raise LoadError(f"unknown mode {mode!r}")


def run_load_requests(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    requests: DataFrame,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Run logged load requests in order of ``requested_at``, then ``request_id``.

    Each request runs by its mode (``day``, ``range``, ``dates``,
    ``backfill``) with that job's rules. A request its job would refuse
    (an invalid or NULL date, a ``day`` without a daily shard, a NULL list,
    an unknown mode) is ``rejected`` and changes nothing; others are
    ``done``, with the days they loaded and, for ranges, emptied.

    Every request reads the same source, and a load replaces whole days with
    the same rows whenever it runs, so the table after the requests in order
    is the table after one pass: every day loaded by an accepted request is
    replaced from its shard and every day a range empties is dropped (a day
    without a shard can never have been loaded in between). The requests
    are therefore planned first from one count of all requested shards and
    applied in a single load. The request log is a control table, read to
    the driver to plan the runs.
    """
    log = requests.select(
        "request_id", "requested_at", "mode", "start_date", "end_date", "dates"
    ).orderBy("requested_at", "request_id").collect()
    plans = []
    for r in log:
        plan = RequestPlan(r["request_id"], r["mode"])
        try:
            plan.days, plan.empties_missing = _request_days(r)
        except ValueError:
            pass
        plans.append(plan)
    wanted = sorted({day_text(d) for p in plans for d in p.days or []})
    counts = count_shards(events.where(F.col(S.SHARD_COLUMN).isin(wanted))) if wanted else {}
    for plan in plans:
        if plan.days is None:
            continue
        with_shard = {d for d in plan.days if day_text(d) in counts}
        if plan.mode == "day" and not with_shard:
            continue
        plan.accepted = True
        plan.loaded = with_shard
        if plan.empties_missing:
            plan.emptied = set(plan.days) - with_shard

    loaded = set().union(*(p.loaded for p in plans))
    emptied = set().union(*(p.emptied for p in plans))
    if loaded or emptied:
        replace_days(
            spark,
            events,
            warehouse,
            {d: day_text(d) for d in sorted(loaded)},
            F.col(S.SHARD_COLUMN).isin([day_text(d) for d in sorted(loaded)]),
            empty_days=emptied,
            ingested_at=ingested_at,
            counts=counts,
        )
    out = [
        (p.request_id, p.mode, "done", len(p.loaded), len(p.emptied))
        if p.accepted
        else (p.request_id, p.mode, "rejected", 0, 0)
        for p in plans
    ]
    return spark.createDataFrame(
        out, "request_id BIGINT, mode STRING, status STRING, days_loaded BIGINT, days_emptied BIGINT"
    )


def audit_raw_partitions(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    start: str = S.DEFAULT_RANGE[0],
    end: str = S.DEFAULT_RANGE[1],
) -> DataFrame:
    """Per calendar day of ``[start, end]``: shard rows, good rows, raw rows, load runs."""
    from shoplens.operators.quality import partition_audit

    first, last = check_day(start, "start"), check_day(end, "end")
    days = spark.createDataFrame([(d,) for d in days_between(first, last)], "audit_date DATE")
    raw = spark.table(warehouse.raw).where(
        F.col(S.PARTITION_COLUMN).between(F.lit(first), F.lit(last))
    )
    selected = events.where(F.col(S.SHARD_COLUMN).between(F.lit(start), F.lit(end)))
    return partition_audit(selected, raw, days)
