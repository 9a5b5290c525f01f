"""The scheduled work as steps that are started alone, each by its own process.

A step knows only its arguments and the folder of the database. It finds
there what earlier steps left, whichever process ran them, and leaves its own
tables there. A step that fails raises, so that a scheduler doesn't start the
ones after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import export, ingest, reports
from shoplens.sources.events import read_site_events
from shoplens.sources.tables import Warehouse, open_warehouse


def load(spark: SparkSession, warehouse: Warehouse, source_dir: str, start: str, end: str) -> int:
    """Load a range of days; the rows that the raw table then has."""
    ingest.load_range(spark, read_site_events(spark, source_dir), warehouse, start, end)
    return spark.table(warehouse.raw).count()


def export_all(spark: SparkSession, warehouse: Warehouse) -> int:
    """Export the three reports; the data rows written."""
    return export.export_reports(spark, warehouse).agg(F.sum("data_rows")).first()[0]


#: Steps that build a report from the raw table; they don't depend on each other.
BUILDS = {
    "daily": reports.build_daily_report,
    "weekly": reports.build_weekly_report,
    "product": reports.build_product_report,
}


STEPS = {"load": load, **BUILDS, "export": export_all}


def run_step(spark: SparkSession, step: str, location: str, **arguments: str) -> int:
    """Run ``load``, ``daily``, ``weekly``, ``product`` or ``export`` on the database in a folder.

    Returns the rows of the table or exports that the step has written.
    """
    warehouse = open_warehouse(spark, f"step_{step}_{uuid.uuid4().hex[:12]}", location)
    written = STEPS[step](spark, warehouse, **arguments)
    return written if isinstance(written, int) else written.count()


def refresh_in_steps(
    spark: SparkSession, source_dir: str, location: str, ranges: Iterable[tuple[str, str]]
) -> DataFrame:
    """For each range of days: load it, build the reports side by side, export them.

    One row per run and step with the rows counted when the step ended. The
    export starts only after all builds have succeeded.
    """
    rows = []
    for run, (start, end) in enumerate(ranges, 1):
        rows.append((run, "load", run_step(spark, "load", location, source_dir=source_dir, start=start, end=end)))
        with ThreadPoolExecutor(len(BUILDS)) as pool:
            builds = {step: pool.submit(run_step, spark, step, location) for step in BUILDS}
        rows += [(run, step, build.result()) for step, build in builds.items()]
        rows.append((run, "export", run_step(spark, "export", location)))
    return spark.createDataFrame(rows, "run INT, step STRING, rows BIGINT")
