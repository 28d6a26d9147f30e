"""The command-line entry: job discovery, options and a run that writes its result."""

from __future__ import annotations

import tempfile

import pytest

from reviewhouse import cli
from tests.conftest import sf_dir


def test_jobs_are_discovered():
    assert {"product_summary", "ingest_bronze", "check_report", "schema_drift"} <= set(cli.JOBS)
    assert "largest_shop" not in cli.JOBS


def test_options_reach_the_job():
    args = cli.parse_args(["product_summary", "--data", "/d", "--merchant", "m"])
    assert cli.job_kwargs(cli.JOBS["product_summary"], args) == {"merchant_id": "m"}
    args = cli.parse_args(["ingest_bronze", "--data", "/d", "--mode", "append", "--merchant", "m"])
    assert cli.job_kwargs(cli.JOBS["ingest_bronze"], args) == {"mode": "append"}
    with pytest.raises(SystemExit):
        cli.parse_args(["ingest_bronze", "--data", "/d", "--mode", "upsert"])


def test_run_writes_result(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/summary"
    assert cli.main(["product_summary", "--data", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
