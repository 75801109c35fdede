"""Null keys, emptied batches and stopped streams, with expected rows worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import D1, D2, LINE_SCHEMA, edge_landing
from tidewater.operators import runlog
from tidewater.operators.merge import upsert
from tidewater.plans.daily import DailyJob, JobSettings
from tidewater.plans.warehouse import Warehouse
from tidewater.sources.tables import LandingData
from tidewater.streaming import pipeline as sp


def test_budgets_match_attempts_of_an_unnamed_instance(spark):
    done = dt.datetime(2025, 3, 2, 4, 10)
    runs = spark.createDataFrame([("r1", None, "extract_s3", D1, done, done, "SUCCESS"), ("r2", None, "refresh_gold", D1, done, done, "SUCCESS")],
                                 "run_id string, dag_id string, task_id string, logical_date date, started_at timestamp_ntz, finished_at timestamp_ntz, status string")
    assert {r.task_id for r in runlog.sla_misses(runs, {"extract_s3": 60, "load_bronze": 60}).collect()} == {"load_bronze"}
    assert runlog.daily_deadline_misses(runs).count() == 0


def test_upsert_replaces_the_row_without_a_key(spark):
    old = spark.createDataFrame([(None, 1), ("a", 1), ("b", 1)], "device_id string, n int")
    new = spark.createDataFrame([(None, 2), ("a", 2)], "device_id string, n int")
    assert sorted(map(tuple, upsert(old, new, ("device_id",)).collect()), key=str) == [("a", 2), ("b", 1), (None, 2)]


def test_emptied_batch_fails_the_gate(spark, tmp_path):
    landing = edge_landing(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    DailyJob(wh, landing).run(D1)
    DailyJob(wh, landing).run(D2)
    silver = {tuple(r) for r in wh.read("silver").collect()}
    emptied = LandingData(spark.createDataFrame([], LINE_SCHEMA), landing.objects, landing.master)
    status = {o.task_id: o.status for o in DailyJob(wh, emptied).run(D2)}
    assert status["validate_dq"] == "FAILED" and "load_silver" not in status
    assert {tuple(r) for r in wh.read("silver").collect()} == silver


def test_stream_stopped_before_gold_counts_a_moved_reading_once(spark, tmp_path):
    landing = edge_landing(spark)
    merger = sp.SilverMerger(spark, str(tmp_path / "s"), lambda: landing)
    merger(landing.lines.where(F.col("landing_date") == D1), 0)
    refresh, merger.refresh_gold = merger.refresh_gold, lambda dates: 1 / 0
    with pytest.raises(ZeroDivisionError):
        merger(landing.lines.where(F.col("landing_date") == D2), 1)
    merger.refresh_gold = refresh
    merger(landing.lines.where(F.col("landing_date") == D2), 1)
    counts = {(r.report_date, r.device_id): r.reading_count for r in sp.read_gold_stream_result(spark, str(tmp_path / "s")).collect()}
    assert counts[(D1, "M-1")] == 1 and counts[(D2, "M-1")] == 1


def test_hourly_metrics_do_not_depend_on_micro_batches(spark, tmp_path):
    day = lambda n, d, t: ("f", n, d, "M-1", t, "temp", "1", None, None, None)
    lines = spark.createDataFrame([day(1, D1, "2025-03-01 08:00:00"), day(2, D2, "2025-03-04 09:00:00"), day(3, D2, "2025-03-01 10:00:00"),
                                   day(4, D2, "2025-02-20 10:00:00")], LINE_SCHEMA)
    landing, results = edge_landing(spark), []
    for name, batches in (("one", [[1, 2, 3, 4]]), ("more", [[1, 2], [3], [4]])):
        step = sp.HourlyAggregator(spark, str(tmp_path / name), lambda: landing)
        for batch_id, numbers in enumerate(batches):
            step(lines.where(F.col("line_no").isin(numbers)), batch_id)
        results.append(sorted(map(tuple, sp.read_hourly_metrics_result(spark, str(tmp_path / name)).collect())))
    assert results[0] == results[1] and len(results[0]) == 3


def test_daily_job_honours_its_critical_columns(spark, tmp_path):
    # Of day one's eight lines, one has a blank device id and one has no value.
    for columns, rejected in ((("device_id",), 1), (("device_id", "metric_value"), 2)):
        wh = Warehouse(spark, str(tmp_path / f"critical-{len(columns)}"))
        job = DailyJob(wh, edge_landing(spark), JobSettings(threshold=0.0, critical_columns=columns))
        job.load_bronze(D1)
        outcome, _ = job.validate(D1)
        assert (outcome.status, outcome.rows_rejected) == ("FAILED", rejected)
