"""Exporting reports as sorted, all-text, spreadsheet-ready CSV.

An export sorts a report ascending by its first column (NULLs first),
turns every cell into text, and blanks cells that are NULL or exactly one of
the null tokens a spreadsheet would otherwise show (``nan``, ``None``,
``<NA>``, ``NaT``) - after sorting, so a product really named ``None`` keeps
its place. Numbers use Spark's text form, which may be exponent notation
(``1.23456789E7``) and parses back to the same value; dates are
``yyyy-MM-dd``; NaN is blanked like NULL.

Each destination is a CSV table of the warehouse, replaced on every export;
its folder holds the header and rows. The sort runs range-partitioned across
the cluster, and the part files, read in name order, hold the rows in order.
With ``single_file=True`` one task sorts and writes all rows to one file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans.reports import report_in_order
from shoplens.sources.tables import Warehouse, replace_table

# Cell texts blanked on export: the spellings of a missing value.
NULL_TOKENS = ("nan", "None", "<NA>", "NaT")

# Report tables and the destination each is exported to.
DESTINATIONS = (
    ("daily_report", "Daily Metrics"),
    ("weekly_report", "Weekly Metrics"),
    ("product_report", "Product Metrics"),
)

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(~F.isnan(c), c)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def export_frame(report: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """The report sorted by its first column, every cell as non-NULL text."""
    first = report.columns[0]
    ordered = report.orderBy(F.col(f"`{first}`").asc_nulls_first())
    cells = []
    for field in report.schema.fields:
        text = _as_text(field)
        blank = text.isNull() | text.isin(*null_tokens)
        cells.append(F.when(blank, F.lit("")).otherwise(text).alias(field.name))
    return ordered.select(*cells)


def export_table(destination: str) -> str:
    """Table name of an export destination: ``Daily Metrics`` -> ``export_daily_metrics``."""
    return "export_" + re.sub(r"[^0-9a-z]+", "_", destination.lower()).strip("_")


def export_report(
    spark: SparkSession,
    report: DataFrame,
    warehouse: Warehouse,
    destination: str,
    single_file: bool = False,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Export one report to its destination and return the rows written.

    The destination is a CSV table of the warehouse (``export_<name>``):
    its folder holds the header and rows, and replacing the table replaces
    exactly the files the catalog manages for it.
    """
    rows = export_frame(report.repartition(1) if single_file else report, null_tokens)
    name = warehouse.name(export_table(destination))
    replace_table(spark, rows, name, source="csv", options=_CSV_OPTIONS)
    return spark.table(name).fillna("")


def export_reports(
    spark: SparkSession, warehouse: Warehouse, single_file: bool = False
) -> DataFrame:
    """Export the daily, weekly and product reports to their destinations.

    Other destinations are untouched. Returns one row per destination with
    the data rows written and the column count.
    """
    out = []
    for attr, destination in DESTINATIONS:
        report = spark.table(warehouse.name(getattr(warehouse, attr)))
        if attr != "product_report":
            report = report_in_order(report)
        written = export_report(spark, report, warehouse, destination, single_file)
        out.append((destination, written.count(), len(report.columns)))
    return spark.createDataFrame(out, "destination STRING, data_rows BIGINT, columns INT")
