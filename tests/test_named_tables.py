"""Tables by name, declared lengths and the log of unexpected errors. All rows are made up."""

from __future__ import annotations

import pytest

from fixtures import D1, D2, edge_landing
from tidewater.plans.backfill import backfill, resume_backfill
from tidewater.plans.daily import DailyJob, JobSettings
from tidewater.plans.named_tables import NAMES, publish, table_summary
from tidewater.plans.warehouse import Warehouse
from tidewater.sources.tables import LandingData
from pyspark.sql import functions as F

SETTINGS = JobSettings(threshold=0.5, check_lengths=True)


def test_documented_queries_run_by_name(spark, tmp_path):
    landing, wh = edge_landing(spark), Warehouse(spark, str(tmp_path / "it's a warehouse"))
    publish(wh)
    assert all(spark.table(name).count() == 0 for name in NAMES)
    DailyJob(wh, landing, SETTINGS).run(D1)
    publish(wh)
    assert "unit" in spark.table("bronze.device_telemetry").columns
    DailyJob(wh, landing, SETTINGS).run(D2)
    publish(wh)  # brings the new column in; older rows have no value there
    assert spark.sql("SELECT count(*), count(firmware) FROM bronze.device_telemetry").first() == (10, 2)
    assert [tuple(r) for r in spark.sql(
        "SELECT logical_date, count(*) FROM bronze.device_telemetry GROUP BY logical_date ORDER BY logical_date DESC").collect()] == [(D2, 2), (D1, 8)]
    assert [tuple(r) for r in spark.sql(
        "SELECT 'bronze' AS layer, count(*) FROM bronze.device_telemetry UNION ALL SELECT 'silver', count(*) FROM silver.device_telemetry").collect()] \
        == [("bronze", 10), ("silver", wh.read("silver").count())]
    gold = spark.sql("SELECT device_id, metric_name, report_date, round(avg_value, 2), reading_count, device_type, location "
                     "FROM gold.daily_device_metrics ORDER BY report_date DESC, device_id").collect()
    assert len(gold) == wh.read("gold").count() and gold[0]["report_date"] == D2
    assert {r.task_id for r in spark.sql("SELECT task_id FROM observability.pipeline_runs ORDER BY started_at DESC LIMIT 3").collect()} \
        == {"validate_dq", "load_silver", "refresh_gold"}
    assert {r.table_name: (r.row_count, r.last_date) for r in table_summary(wh).collect()}["silver.master_devices"] == (3, None)

    other = Warehouse(spark, str(tmp_path / "other"))
    publish(other)
    assert spark.table("gold.daily_device_metrics").count() == 0 and wh.read("gold").count() == len(gold)


def with_long_metric(landing):
    long = F.when(F.col("landing_date") == F.lit(D2), F.rpad("metric_name", 201, "x")).otherwise(F.col("metric_name"))
    return LandingData(landing.lines.withColumn("metric_name", long), landing.objects, landing.master)


def test_a_too_long_name_stops_the_merge(spark, tmp_path):
    landing = with_long_metric(edge_landing(spark))
    daily, range_ = (Warehouse(spark, str(tmp_path / name)) for name in ("daily", "range"))
    DailyJob(daily, landing, SETTINGS).run(D1)
    before = daily.read("silver").collect()
    outcomes = DailyJob(daily, landing, SETTINGS).run(D2)
    assert (outcomes[-1].task_id, outcomes[-1].status) == ("load_silver", "FAILED") and "2 valid" in outcomes[-1].error_message
    assert sorted(daily.read("silver").collect()) == sorted(before)
    backfill(range_, landing, D1, D2, SETTINGS)
    for table, audit in (("silver", ("batch_id", "processed_at")), ("gold", ("refreshed_at",))):
        assert sorted(range_.read(table).drop(*audit).collect(), key=str) == sorted(daily.read(table).drop(*audit).collect(), key=str)
    log = lambda wh: sorted((r.task_id, r.logical_date, r.status, r.error_message or "") for r in wh.read("runs").collect())
    assert log(range_) == log(daily)
    assert DailyJob(daily, landing, JobSettings(threshold=0.5)).run(D2)[-1].task_id == "refresh_gold"


def test_an_unexpected_error_is_logged_and_raised(spark, tmp_path, monkeypatch):
    landing, wh = edge_landing(spark), Warehouse(spark, str(tmp_path))

    def full_disk(*args, **kwargs):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "replace_silver", full_disk)
        with pytest.raises(OSError):
            DailyJob(wh, landing, SETTINGS).run(D1)
        with pytest.raises(OSError):
            backfill(wh, landing, D1, D2, SETTINGS)
    failed = wh.read("runs").where("status = 'FAILED'").select("task_id", "logical_date", "error_message").collect()
    message = "unexpected: OSError: no space left"
    assert sorted(map(tuple, failed)) == [("load_silver", D1, message), ("load_silver", D1, message), ("load_silver", D2, message)]
    resume_backfill(wh, landing, D1, D2, SETTINGS)
    assert {r.report_date for r in wh.read("gold").collect()} == {D1, D2}
