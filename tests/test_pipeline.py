"""The daily job and the one-pass backfill on the edge fixture."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import D1, D2, edge_landing
from tidewater.plans.backfill import Backfill, backfill, resume_backfill
from tidewater.plans.daily import DailyJob, JobSettings
from tidewater.plans.warehouse import Warehouse


def new_wh(spark):
    root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return Warehouse(spark, f"{root}/wh-{uuid.uuid4().hex[:8]}")


def gold_rows(wh):
    return sorted(
        (r.report_date, r.device_id, r.metric_name, r.avg_value, r.max_value, r.min_value, r.reading_count,
         r.device_type, r.location)
        for r in wh.read("gold").collect())


def d(x):
    return Decimal(x)


EXPECTED_GOLD = [
    (D1, " M-1", "temp", d("5"), d("5"), d("5"), 1, None, None),
    (D1, "M-1", "temp", d("20"), d("30"), d("10"), 2, "thermo", "north"),
    (D1, "M-2", "pres", d("1000.5"), d("1000.5"), d("1000.5"), 2, "baro", "south"),
    (D2, "M-1", "temp", d("50"), d("50"), d("50"), 1, "thermo", "north"),
    (D2, "M-3", "hum", d("40"), d("40"), d("40"), 1, "hygro", "east"),
]


def normalize(rows):
    return [tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in rows]


def test_gate_fails_at_five_percent_and_passes_at_exact_threshold(spark):
    landing = edge_landing(spark)
    strict = DailyJob(new_wh(spark), landing, JobSettings(threshold=0.05))
    outcomes = strict.run(D1)
    assert [o.task_id for o in outcomes] == ["extract_s3", "load_master_data", "load_bronze", "validate_dq"]
    gate = outcomes[-1]
    assert gate.status == "FAILED" and gate.rows_processed == 0 and gate.rows_rejected == 1
    assert strict.wh.read("silver").count() == 0

    wh = new_wh(spark)
    job = DailyJob(wh, landing, JobSettings(threshold=0.125))
    outcomes = {o.task_id: o for o in job.run(D1)}
    assert outcomes["load_bronze"].rows_processed == 8
    assert (outcomes["validate_dq"].rows_processed, outcomes["validate_dq"].rows_rejected) == (6, 2)
    assert outcomes["load_silver"].rows_processed == 6
    assert wh.read("silver").count() == 5
    reasons = {(r.line_no, r.reason) for r in job.classify(D1).collect() if r.reason}
    assert reasons == {(7, "orphan"), (8, "critical_null")}


def test_two_days_in_order_give_the_documented_gold(spark):
    landing = edge_landing(spark)
    wh = new_wh(spark)
    job = DailyJob(wh, landing, JobSettings(threshold=0.125))
    job.run(D1)
    job.run(D2)
    assert wh.read("silver").count() == 6
    assert normalize(gold_rows(wh)) == normalize(EXPECTED_GOLD)
    bronze = wh.read("bronze")
    assert "firmware" in bronze.columns and "_relay" not in bronze.columns
    assert bronze.where(F.col("logical_date") == D1).where(F.col("firmware").isNotNull()).count() == 0
    # Refreshing the first day again sees the moved reading only on day two.
    job.refresh_gold(D1)
    m1 = [r for r in gold_rows(wh) if r[0] == D1 and r[1] == "M-1"]
    assert normalize(m1) == normalize([(D1, "M-1", "temp", d("10"), d("10"), d("10"), 1, "thermo", "north")])


def test_backfill_equals_day_by_day_runs(spark):
    landing = edge_landing(spark)
    settings = JobSettings(threshold=0.125)
    sequential = new_wh(spark)
    job = DailyJob(sequential, landing, settings)
    for day in (D1, D2):
        job.run(day)
    one_pass = new_wh(spark)
    backfill(one_pass, landing, D1, D2, settings)
    assert gold_rows(one_pass) == gold_rows(sequential)
    cols = ["device_id", "event_timestamp", "metric_name", "metric_value", "logical_date", "event_date"]
    assert sorted(one_pass.read("silver").select(cols).collect()) == \
        sorted(sequential.read("silver").select(cols).collect())
    b_cols = ["source_file", "line_no", "device_id", "event_timestamp", "metric_name", "metric_value",
              "unit", "firmware", "logical_date"]
    assert sorted(one_pass.read("bronze").select(b_cols).collect()) == \
        sorted(sequential.read("bronze").select(b_cols).collect())
    runs = {(r.task_id, r.logical_date, r.status, r.rows_processed, r.rows_rejected)
            for r in one_pass.read("runs").collect()}
    assert runs == {(o.task_id, o.logical_date, o.status, o.rows_processed, o.rows_rejected)
                    for o in job.outcomes} | {
        (o.task_id, o.logical_date, o.status, o.rows_processed, o.rows_rejected)
        for o in DailyJob(new_wh(spark), landing, settings).run(D1)}


def test_backfill_on_a_failing_gate_skips_silver_and_gold(spark):
    landing = edge_landing(spark)
    wh = new_wh(spark)
    outcomes = backfill(wh, landing, D1, D2)
    status = {(o.task_id, o.logical_date): o.status for o in outcomes}
    assert status[("validate_dq", D1)] == "FAILED"
    assert ("load_silver", D1) not in status
    assert status[("refresh_gold", D2)] == "SUCCESS"
    assert {r.report_date for r in wh.read("gold").collect()} == {D2}


def test_missing_date_fails_extract_and_master_still_runs(spark):
    landing = edge_landing(spark)
    day = dt.date(2025, 3, 3)
    outcomes = DailyJob(new_wh(spark), landing).run(day)
    assert [(o.task_id, o.status) for o in outcomes] == [("extract_s3", "FAILED"), ("load_master_data", "SUCCESS")]
    assert str(day) in outcomes[0].error_message


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError):
        Backfill(new_wh(spark), edge_landing(spark), D2, D1)


def test_resume_after_a_stop_matches_an_uninterrupted_run(spark):
    landing = edge_landing(spark)
    settings = JobSettings(threshold=0.125)
    full = new_wh(spark)
    backfill(full, landing, D1, D2, settings)

    stopped = new_wh(spark)
    bf = Backfill(stopped, landing, D1, D2, settings)
    bf.make_plan()
    bf.write_master()
    bf.log_outcomes(bf.start_outcomes(dt.datetime(2025, 3, 3)))
    bf.write_bronze()
    bf.write_silver()  # stopped after the silver write, before its run-log rows
    resume_backfill(stopped, landing, D1, D2, settings)
    assert gold_rows(stopped) == gold_rows(full)
    keys = ["device_id", "event_timestamp", "metric_name", "metric_value", "logical_date"]
    assert sorted(stopped.read("silver").select(keys).collect()) == sorted(full.read("silver").select(keys).collect())
    assert stopped.read("bronze").count() == full.read("bronze").count()


def test_lenient_load_quarantines_malformed_lines(spark):
    landing = edge_landing(spark)
    bad = spark.createDataFrame(
        [("landing/telemetry/2025-03-01/c-1/z.csv", 1, D1, "M-1", "01/03/2025 08:00", "temp", "1", None, None, None),
         ("landing/telemetry/2025-03-01/c-1/z.csv", 2, D1, "M-1", "2025-03-01 10:00:00", "temp", "12,5", None, None,
          None)],
        landing.lines.schema)
    landing = type(landing)(lines=landing.lines.unionByName(bad), objects=landing.objects, master=landing.master)
    strict_wh = new_wh(spark)
    assert DailyJob(strict_wh, landing).load_bronze(D1).status == "FAILED"
    assert strict_wh.read("bronze").count() == 0
    wh = new_wh(spark)
    outcome = DailyJob(wh, landing).load_bronze(D1, lenient=True)
    assert (outcome.status, outcome.rows_processed, outcome.rows_rejected) == ("SUCCESS", 8, 2)
    reasons = sorted((r.line_no, r.reason) for r in wh.read("malformed").collect())
    assert reasons == [(1, "bad_timestamp"), (2, "bad_value")]


def test_refresh_clears_a_date_whose_new_result_is_empty(spark):
    landing = edge_landing(spark)
    wh = new_wh(spark)
    job = DailyJob(wh, landing, JobSettings(threshold=0.125))
    job.run(D1)
    assert wh.read("gold").count() == 3
    # Made-up correction: every silver row moves to D2, so refreshing D1 must empty it.
    moved = wh.stage(wh.read("silver").withColumn("logical_date", F.lit(D2)), "moved")
    wh.replace_partitions(moved, "silver")
    assert job.refresh_gold(D1).rows_processed == 0
    assert wh.read("gold").where(F.col("report_date") == D1).count() == 0
