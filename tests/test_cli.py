"""The command-line runner runs a job and writes its result."""

from __future__ import annotations

import tempfile

from shoplens.__main__ import main


def test_runner_writes_a_job_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/funnel"
    main(["daily_funnel", "--source", small_dir, "--output", out, "--format", "parquet"])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["report_date", "visitors"]
    assert written.count() > 0


def test_runner_takes_days(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/load"
    main(["load_dates", "--source", small_dir, "--days", "20201202,20201203", "--output", out, "--format", "parquet"])
    assert spark.read.parquet(out).count() == 2
