"""Reference SQL for the analytics jobs, one file per job, named after it.

Each file states in plain SQL (DuckDB dialect, over the source tables as
views named ``site_events``, ``visitor_profiles``, ``product_catalog`` and
``load_requests``) what the job of the same name returns. The test suite
runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
