"""Physical plans: no Python evaluation, no cartesian joins, pruned and pushed-down scans."""

from __future__ import annotations

import inspect

import pytest

from tidewater.plans import jobs

READ_ONLY = [
    "daily_device_metrics", "null_ratio_gate", "quality_counts", "orphan_devices", "check_constraints",
    "malformed_field_lines", "collector_orphan_rates", "header_drift", "landing_manifest", "landing_gaps",
    "late_uploads", "landing_file_line_counts", "master_attribute_changes", "master_extract_conflicts",
    "devices_dropped_from_extract", "late_arrival_lags", "device_activity", "inactive_device_readings",
    "padded_id_readings", "approx_distinct_devices_daily", "approx_value_quantiles", "batch_key_conflicts",
    "avg_task_duration", "rejection_rate_by_date", "failures_by_task", "sla_misses",
    "daily_deadline_misses", "latest_runs", "task_attempts", "error_classes", "pending_dates",
    "approx_task_duration_quantiles", "moved_keys", "device_master_history", "unit_consistency",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_read_only_job_is_listed():
    assert all(inspect.isfunction(getattr(jobs, n)) for n in READ_ONLY)


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_cartesian_steps(spark, sample, name):
    text = plan_text(getattr(jobs, name)(spark, sample))
    for node in FORBIDDEN:
        assert node not in text


def test_flagship_scan_reads_only_needed_columns_and_pushes_filters(spark, sample):
    text = plan_text(jobs.daily_device_metrics(spark, sample))
    scan = [line for line in text.splitlines() if "telemetry_raw" in line][0]
    assert "StringEndsWith(source_file,.csv)" in scan
    for unused in ("unit", "firmware", "_relay"):
        assert unused + ":" not in scan.split("ReadSchema:")[1]
    assert "WindowGroupLimit" in text
