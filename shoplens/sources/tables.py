"""The tables of a warehouse: creation, partition replacement, full replacement.

A warehouse is a folder that outlives the process. Each table has its own
subfolder with its rows (``rows-0`` or ``rows-1``) and a short definition
(``definition-0`` or ``definition-1``): schema, partition column, format, and
which of the two holds the rows. ``open_warehouse`` reads the definitions and
registers every table in the session's catalog, so no metastore server is
needed and a new process finds what earlier ones left.

A full replacement writes the new rows beside the old ones and then a
definition of a higher version. A process killed at any point before that
leaves the old table as it was, and the next replacement writes over the
unfinished rows. Only one process at a time may write to a table.

Partitioned tables are created with ``partitionOverwriteMode=dynamic`` as a
table option: an overwriting insert then replaces only the partitions present
in the new rows. (Passing the option to ``insertInto`` is ignored and would
wipe every other partition, so a table without it is refused.)
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DYNAMIC_OPTION = "partitionOverwriteMode"

OPEN_FILES_OPTION = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions that a task writes side by side where rows lie in their order.
OPEN_FILES = 32

READ_OPTION = "spark.sql.files.maxPartitionBytes"
#: Bytes of source files that a task reads at most where it could meet more partitions than that.
READ_AT_ONCE = 32 * 2**20


class SchemaMismatch(ValueError):
    """Rows do not have the columns of the table they are written to."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data (``spark.checkpoint.dir``).

    Working tables and checkpoints go there so every executor can read them
    and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder and return it."""
    path = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def keep(rows: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Write rows to a new folder of the shared one and read them back.

    This cuts the lineage as ``checkpoint()`` does. Spark also learns the true
    size, so it can broadcast a small table or join it in one task, where its
    estimate for the result of several joins is far too high. A small table is
    read in few tasks, since each would write a piece for every shuffle partition.
    """
    path = f"{shared_dir(rows.sparkSession)}/kept-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")  # snappy would hold buffers outside the heap
    kept = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return kept.coalesce(kept.count() // rows_per_task + 1)


@dataclass(frozen=True)
class Warehouse:
    """A database and the names of the tables the jobs maintain in it."""

    database: str
    raw_events: str = "raw_events"
    quarantine: str = "quarantined_events"
    daily_report: str = "daily_metrics_report"
    weekly_report: str = "weekly_metrics_report"
    product_report: str = "product_metrics_report"
    orders: str = "orders"
    profiles: str = "visitor_profiles_current"
    country_history: str = "visitor_country_history"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    @property
    def raw(self) -> str:
        return self.name(self.raw_events)

    @property
    def quarantined(self) -> str:
        return self.name(self.quarantine)


def open_warehouse(spark: SparkSession, database: str, location: str | None = None) -> Warehouse:
    """Create the database if missing (optionally at ``location``) and register its stored tables."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for table, definition in _definitions(spark, _folder(spark, f"`{database}`.*")).items():
        _register(spark, f"`{database}`.`{table}`", definition)
    return Warehouse(database=database)


def scratch_warehouse(spark: SparkSession, prefix: str = "shoplens") -> Warehouse:
    """A new, uniquely named warehouse under the shared folder.

    Used when a job is run without naming a warehouse: its tables and exports
    then live in their own database and never touch another run's.
    """
    tag = uuid.uuid4().hex[:12]
    database = f"{prefix}_{tag}"
    return open_warehouse(spark, database, f"{shared_dir(spark)}/shoplens/{database}")


def _parts(name: str) -> list[str]:
    return [p.strip("`") for p in name.split(".", 1)]


def _folder(spark: SparkSession, name: str) -> str:
    """The table's folder; that of the database for the table name ``*``."""
    database, table = _parts(name)
    base = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    return base if table == "*" else f"{base}/{table}"


def _definitions(spark: SparkSession, folder: str, table: str = "*") -> dict[str, dict]:
    """The latest definition of each table in a database's folder."""
    try:
        found = spark.read.text(f"{folder}/{table}/definition-*").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest: dict[str, dict] = {}
    for definition in sorted((json.loads(r.value) for r in found), key=lambda x: x["version"]):
        latest[definition["table"]] = definition
    return latest


def _register(spark: SparkSession, name: str, definition: dict) -> None:
    """Make the session's catalog show the table as its definition says."""
    columns = StructType.fromJson(definition["schema"]).toDDL()
    options = ", ".join(f"'{k}' '{v}'" for k, v in definition["options"].items())
    partition = definition["partition_by"]
    path = f"{_folder(spark, name)}/rows-{definition['rows']}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING {definition['format']}"
        + (f" OPTIONS ({options})" if options else "")
        + (f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition)})" if partition else "")
        + f" LOCATION '{path}'"
    )
    if partition:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def _stored(schema: StructType) -> dict:
    """The schema as files give it back, where any value may be NULL."""
    text = schema.json()
    for flag in ("nullable", "containsNull", "valueContainsNull"):
        text = text.replace(f'"{flag}":false', f'"{flag}":true')
    return json.loads(text)


def _define(spark: SparkSession, name: str, **changes: object) -> None:
    """Store a new definition of the table: the latest one with ``changes``.

    It takes the place of the last but one, so a killed write leaves the
    latest one readable.
    """
    table = _parts(name)[1]
    last = _definitions(spark, _folder(spark, f"{name.split('.')[0]}.*"), table).get(table, {"version": 0})
    new = last | {"table": table, "version": last["version"] + 1} | changes
    text = spark.createDataFrame([(json.dumps(new),)], "value STRING").coalesce(1)
    text.write.mode("overwrite").text(f"{_folder(spark, name)}/definition-{new['version'] % 2}")
    _register(spark, name, new)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def create_partitioned_table(
    spark: SparkSession, name: str, rows: DataFrame, *partition_columns: str
) -> bool:
    """Create an empty table with the rows' schema unless it exists; True if created."""
    if table_exists(spark, name):
        return False
    replace_table(spark, rows.limit(0), name, partition_columns)
    return True


def add_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Give the table a schema that has all its columns and fields, and more.

    No data file is touched: rows stored before have NULL in what is new.
    """
    _define(spark, name, schema=_stored(schema))


def _storage_properties(spark: SparkSession, name: str) -> str:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Storage Properties":
            return row["data_type"] or ""
    return ""


def require_dynamic_overwrite(spark: SparkSession, name: str) -> None:
    if f"{DYNAMIC_OPTION}=dynamic" not in _storage_properties(spark, name):
        raise RuntimeError(
            f"{name} was not created for dynamic partition overwrite; "
            "an overwriting insert would replace every partition"
        )


def align_to_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Select the rows' columns in the table's order, matching names.

    Raises ``SchemaMismatch`` before anything is written when a column is
    missing, extra or of another type.
    """
    target = spark.table(name).schema
    have = {f.name.lower(): f for f in rows.schema.fields}
    want = {f.name.lower(): f for f in target.fields}
    if set(have) != set(want):
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        raise SchemaMismatch(f"{name}: missing columns {missing}, unexpected columns {extra}")
    changed = [
        n for n in want if have[n].dataType.simpleString() != want[n].dataType.simpleString()
    ]
    if changed:
        raise SchemaMismatch(f"{name}: columns of another type: {changed}")
    return rows.select(*[have[f.name.lower()].name for f in target.fields])


def by_partition(rows: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Bring the rows of each table partition together before a partitioned write.

    Otherwise every task would open a file for every partition. Spark sizes
    the tasks from the data while it runs: small partitions share a task, and
    a large one is split over as many tasks and files as it needs.
    """
    return rows.hint("rebalance", *[F.col(c) for c in partition_columns]) if partition_columns else rows


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def partition_values(spark: SparkSession, name: str) -> set[str]:
    """The values, as text, of the partitions that the table has."""
    return {unquote(r.partition.split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


@contextmanager
def unsorted_writes(spark: SparkSession, in_order: bool) -> Iterator[None]:
    """Let tasks write rows that lie ``in_order`` of the partitions without sorting them.

    A task would otherwise sort all its rows by partition first, which takes
    memory and disk for the whole of them. It still sorts what is left when it
    meets more than ``OPEN_FILES`` partitions. A value that the session has is kept.
    """
    before = spark.conf.get(OPEN_FILES_OPTION)
    if not in_order or int(before):
        yield
        return
    spark.conf.set(OPEN_FILES_OPTION, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_OPTION, before)


def _bytes(text: str) -> int:
    """The number of bytes in a setting such as ``128m`` or ``134217728b``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def smaller_reads(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let tasks read fewer source files at once if there are more than ``OPEN_FILES`` partitions.

    A task gets files from anywhere in the source. Each may hold few partitions,
    but many files together hold more than the task keeps open, and it would
    have to sort most of its rows. A smaller value that the session has is kept.
    """
    before = spark.conf.get(READ_OPTION)
    if partitions <= OPEN_FILES or _bytes(before) <= READ_AT_ONCE:
        yield
        return
    spark.conf.set(READ_OPTION, str(READ_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(READ_OPTION, before)


def overwrite_partitions(
    spark: SparkSession, rows: DataFrame, name: str, in_order: bool = False, partitions: int = 0
) -> None:
    """Replace exactly the partitions present in ``rows``; others stay.

    Rows that lie ``in_order`` of the partitions already are written as they
    are read, without a shuffle or a sort; ``partitions`` is how many they have.
    """
    require_dynamic_overwrite(spark, name)
    aligned = align_to_table(spark, rows, name)
    columns = [] if in_order else _partition_columns(spark, name)
    with unsorted_writes(spark, in_order), smaller_reads(spark, partitions if in_order else 0):
        by_partition(aligned, columns).write.insertInto(name, overwrite=True)


def append_rows(
    spark: SparkSession, rows: DataFrame, name: str, in_order: bool = False
) -> None:
    """Append rows, matched to the table's columns by name; keeps duplicates."""
    aligned = align_to_table(spark, rows, name)
    columns = [] if in_order else _partition_columns(spark, name)
    with unsorted_writes(spark, in_order):
        by_partition(aligned, columns).write.insertInto(name)


def drop_partitions(
    spark: SparkSession, name: str, column: str, values: Iterable[object]
) -> None:
    """Empty the listed partitions; missing ones are ignored.

    Overwriting a partition with no rows removes its files as well as its
    entry in the catalog.
    """
    present = partition_values(spark, name)
    others = [f for f in spark.table(name).schema if f.name != column]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in others)
    for value in values:
        text = value.isoformat() if isinstance(value, dt.date) else str(value)
        if text in present:
            literal = text.replace("'", "\\'")
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = '{literal}') SELECT {nothing} WHERE false"
            )


def replace_table(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    partition_by: str | Iterable[str] | None = None,
    source: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Fully replace a table with ``rows``, which may be computed from it.

    The new version is written completely beside the old one before it takes
    its place; a failure or a stop before that leaves the old version.
    """
    partition = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    table = _parts(name)[1]
    last = _definitions(spark, _folder(spark, f"{name.split('.')[0]}.*"), table).get(table)
    place = 1 - last["rows"] if last else 0
    options = dict(options or {})
    writer = by_partition(rows, partition).write.format(source).options(**options).mode("overwrite")
    if partition:
        writer = writer.partitionBy(*partition)
        options[DYNAMIC_OPTION] = "dynamic"
    writer.save(f"{_folder(spark, name)}/rows-{place}")
    schema = StructType([f for f in rows.schema if f.name not in partition] + [rows.schema[c] for c in partition])
    _define(
        spark, name, rows=place, schema=_stored(schema), partition_by=partition, format=source, options=options
    )
