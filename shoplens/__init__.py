"""shoplens: e-commerce event analytics on Spark.

Loads date-sharded, nested web-shop events into a day-partitioned raw table
with idempotent day, range, list and backfill loads; builds daily, weekly and
product business reports plus a set of quality, visitor, session and
approximate analytics; exports reports as sorted, spreadsheet-ready CSV.

Layout:

* ``shoplens.functions`` - column expressions (dates, money, parameters, text)
* ``shoplens.sources``   - source shards, catalog tables and the warehouse
* ``shoplens.operators`` - pure ``DataFrame -> DataFrame`` transformations
* ``shoplens.plans``     - jobs that wire sources, operators and sinks
* ``shoplens.streaming`` - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
