"""Physical-plan checks: column pruning at the scan and no Python in report plans."""

from __future__ import annotations

import pytest

from playstar.plans import feed_reports, warehouse_reports
from tests.test_reports_match_sql import CASES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_report_reads_two_columns(spark, small_dir):
    scans = [line for line in _plan(warehouse_reports.daily_plays(spark, small_dir)).split("\n")
             if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<track_id:string,played_at:timestamp_ntz>" in s for s in scans)
    assert all("PushedFilters: [IsNotNull(played_at)]" in s for s in scans)


def test_feed_scan_prunes_page_columns(spark, small_dir):
    scans = [line for line in _plan(feed_reports.validate_feed_items(spark, small_dir)).split("\n")
             if "FileScan parquet" in line]
    assert scans and all("fetched_at" not in s and "listener_id" not in s for s in scans)


@pytest.mark.parametrize("query", [q for q, _ in CASES], ids=[q.__name__ for q, _ in CASES])
def test_reports_stay_in_the_jvm(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
