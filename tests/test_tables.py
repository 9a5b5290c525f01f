"""Table replacement after a stop, exports of awkward names, and loads of many shards."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens.plans.export import export_report
from shoplens.plans.ingest import ShardCount, in_day_order, refused_row_filter
from shoplens.sources import tables


@pytest.fixture
def warehouse(spark):
    return tables.scratch_warehouse(spark, "swap")


def reopened(spark, warehouse):
    """The same folder as a new process would find it, with nothing in its catalog."""
    location = spark.catalog.getDatabase(warehouse.database).locationUri
    return tables.open_warehouse(spark, f"again_{uuid.uuid4().hex[:8]}", location)


def ids(spark, warehouse, table="report"):
    return sorted(r.id for r in spark.table(warehouse.name(table)).collect())


def test_stopped_replacement_leaves_the_old_version(spark, warehouse, monkeypatch):
    tables.replace_table(spark, spark.range(3), warehouse.name("report"))
    define = tables._define

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "_define", stop)
    with pytest.raises(RuntimeError):
        tables.replace_table(spark, spark.range(5), warehouse.name("report"))
    monkeypatch.setattr(tables, "_define", define)
    later = reopened(spark, warehouse)
    assert ids(spark, warehouse) == ids(spark, later) == [0, 1, 2]
    for n in (6, 4, 0):
        tables.replace_table(spark, spark.range(n), later.name("report"))
        assert ids(spark, later) == ids(spark, reopened(spark, later)) == list(range(n))


def test_partitions_outlive_the_catalog(spark, warehouse):
    name = warehouse.name("report")
    day = F.date_add(F.lit("2021-01-01").cast("date"), F.col("id").cast("int") % 3)
    rows = spark.range(9).withColumn("text", F.lit("it's")).withColumn("day", day)
    assert tables.create_partitioned_table(spark, name, rows, "day")
    assert ids(spark, reopened(spark, warehouse)) == []
    tables.append_rows(spark, rows, name)
    later = reopened(spark, warehouse)
    name = later.name("report")
    assert not tables.create_partitioned_table(spark, name, rows, "day")
    tables.drop_partitions(spark, name, "day", [dt.date(2021, 1, 2), dt.date(2021, 1, 9)])
    assert ids(spark, later) == ids(spark, reopened(spark, later)) == [0, 2, 3, 5, 6, 8]
    tables.overwrite_partitions(spark, rows.where("id = 3"), name, in_order=True)
    assert ids(spark, reopened(spark, later)) == [2, 3, 5, 8]


def test_rows_in_order_are_written_without_a_sort(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "OPEN_FILES", 2)
    name = warehouse.name("report")
    day = F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") / 3).cast("int"))
    rows = spark.range(15).withColumn("day", day).coalesce(1)
    tables.create_partitioned_table(spark, name, rows, "day")
    rows.createOrReplaceTempView("rows_in_order")
    insert = f"EXPLAIN INSERT OVERWRITE {name} SELECT * FROM rows_in_order"
    assert "Sort" in spark.sql(insert).first()[0]
    with tables.unsorted_writes(spark, True):
        assert "Sort" not in spark.sql(insert).first()[0]
    for _ in range(2):  # a task that meets more days than it keeps open still writes each of them whole
        tables.overwrite_partitions(spark, rows, name, in_order=True)
        assert [tuple(r) for r in spark.table(name).orderBy("id").collect()] == [tuple(r) for r in rows.collect()]
    assert "Sort" in spark.sql(insert).first()[0]


def test_task_reads_fewer_files_where_it_could_meet_many_days(spark, warehouse, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "READ_AT_ONCE", 1)
    source, name = str(tmp_path / "source"), warehouse.name("report")
    spark.range(0, 32, 1, 16).withColumn("day", F.lit("2021-01-01").cast("date")).write.parquet(source)
    rows, before = spark.read.parquet(source), spark.conf.get(tables.READ_OPTION)
    tables.create_partitioned_table(spark, name, rows, "day")
    written = []
    for partitions in (tables.OPEN_FILES, tables.OPEN_FILES + 1):
        tables.overwrite_partitions(spark, rows, name, in_order=True, partitions=partitions)
        assert ids(spark, warehouse) == list(range(32))
        written.append(len(spark.table(name).inputFiles()))  # one file a task
    assert written[0] < written[1] == 16
    assert spark.conf.get(tables.READ_OPTION) == before


@pytest.mark.parametrize(("text", "size"), [("134217728b", 2**27), ("128m", 2**27), ("16MB", 2**24), ("1g", 2**30), ("7", 7)])
def test_sizes_in_settings(text, size):
    assert tables._bytes(text) == size


def test_partitioned_write_has_no_fixed_task_for_a_day(spark):
    plan = tables.by_partition(spark.range(10).withColumn("day", F.lit(1)), ["day"])
    assert "RebalancePartitions" in plan._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("single_file", [False, True])
def test_export_keeps_awkward_names_in_one_row(spark, warehouse, single_file):
    names = ["a\nb", 'say "x"', "c,d", "plain", "e\r\nf"]  # made up for the test
    report = spark.createDataFrame([(x, k) for k, x in enumerate(names)], "name STRING, n INT")
    rows = export_report(spark, report, warehouse, f"Names {uuid.uuid4().hex[:6]}", single_file).collect()
    assert [(r.name.replace("\r\n", "\n"), r.n) for r in rows] == [
        (x.replace("\r\n", "\n"), str(k)) for x, k in sorted(zip(names, range(5)))
    ]


def test_refused_rows_of_years_of_shards(spark):
    shards = [f"{year}{month:02}{day:02}" for year in range(2015, 2020) for month in range(1, 13) for day in range(1, 26)]
    events = spark.createDataFrame(
        [(shards[0], shards[0]), (shards[-1], None), (shards[-1], "x"), ("other", "x")], "table_suffix STRING, event_date STRING"
    )
    assert events.where(refused_row_filter(shards)).count() == 2
    plan = events.where(refused_row_filter(shards))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("event_date") < 10  # one comparison, not one a shard


@pytest.mark.parametrize(("rows", "tasks", "ordered"), [(26_000, 1, True), (26_000, 2, True), (2_600, 1, False), (26_000, 10, False)])
def test_days_that_few_tasks_hold_are_written_without_a_shuffle(rows, tasks, ordered):
    assert in_day_order([ShardCount(rows, rows, tasks)] * 92) is ordered


@pytest.mark.parametrize("rows", [0, 5])
def test_kept_rows_are_read_back_whole(spark, rows):
    kept = tables.keep(spark.range(rows).withColumn("text", F.lit(None).cast("string")), rows_per_task=2)
    assert kept.columns == ["id", "text"]
    assert sorted(r.id for r in kept.collect()) == list(range(rows))
