"""The scheduled end-to-end job: load, rebuild the reports, export them.

Steps run in order and any failure raises, so no export is made from stale
reports. Every step replaces whole partitions or whole tables with the same
content on every run, so a run stopped at any point is completed by running
it again with the same arguments: the raw table, quarantine, reports and
exports then equal those of one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens import schema as S
from shoplens.plans import export, ingest, reports
from shoplens.plans.ingest import Step
from shoplens.sources.tables import Warehouse


def refresh_all(
    spark: SparkSession,
    events: DataFrame,
    warehouse: Warehouse,
    start: str = S.DEFAULT_RANGE[0],
    end: str = S.DEFAULT_RANGE[1],
    ingested_at: dt.datetime | None = None,
    on_step: Step | None = None,
) -> DataFrame:
    """Load ``[start, end]``, rebuild the three reports, export them."""

    def step(name: str) -> None:
        if on_step is not None:
            on_step(name)

    ingest.load_range(spark, events, warehouse, start, end, ingested_at, on_step)
    step("loaded")
    reports.build_reports(spark, warehouse)
    step("reports_built")
    summary = export.export_reports(spark, warehouse)
    step("exported")
    return summary
