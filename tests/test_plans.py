"""Physical plan checks: Column-only jobs run no Python, the range lookup is
an equi-join, filters and column choices reach the scan."""

import pytest

from timberline.plans import access, app_logs, metrics, runners, text_logs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


COLUMN_ONLY = [access.failing_paths_hourly, access.nginx_access_table, access.url_params, access.user_agent_enrich,
               app_logs.json_log_table, text_logs.service_log_ingest, text_logs.syslog_ingest,
               text_logs.logfmt_ingest, metrics.cpu_usage, runners.runner_stage_totals]


@pytest.mark.parametrize("job", COLUMN_ONLY, ids=[j.__name__ for j in COLUMN_ONLY])
def test_column_only_jobs_run_no_python(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert "EvalPython" not in text and "MapInPandas" not in text and "FlatMapGroupsInPandas" not in text


def test_range_lookup_is_an_equi_join(spark, sf_dir):
    text = plan_text(access.ip_location_enrich(spark, sf_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_scan_reads_only_needed_columns(spark, sf_dir):
    df = access.failing_paths_hourly(spark, sf_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line]
    assert scans and all("read_at" not in s for s in scans)
