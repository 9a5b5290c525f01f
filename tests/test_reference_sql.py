"""Each analytics job equals its reference SQL run by DuckDB over the same tables.

The reference SQL files live beside the jobs in ``shoplens/plans/sql``. Both
the regular small tables and the odd tables (NULLs, repeated rows and keys)
are checked.
"""

from __future__ import annotations

import pytest

from shoplens.plans import building_blocks, jobs
from shoplens.plans.sql import reference_sql
from tests.conftest import assert_same_rows, duckdb_rows

NAMES = sorted(reference_sql())

# Jobs that may return any one of several rows tied on their ordering; they
# are compared on the columns that decide the winner.
TIE_COLUMNS = {
    "visitor_profile_upsert": [
        "user_pseudo_id",
        "last_updated_date",
        "occurrence_date",
        "last_active_timestamp",
        "snapshots",
    ],
}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    job = getattr(jobs, name, None) or getattr(building_blocks, name)
    sql = reference_sql()[name]
    result = job(spark, source_dir)
    if name in TIE_COLUMNS:
        columns = TIE_COLUMNS[name]
        sql = f"SELECT {', '.join(columns)} FROM ({sql})"
        result = result.select(*columns)
    assert_same_rows(result, duckdb_rows(source_dir, sql))
