"""Reports over loaded tables, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from fixtures import D1, D2, edge_landing
from tidewater.operators.metrics import metric_anomalies
from tidewater.operators.reconciliation import reconcile_layers
from tidewater.plans.backfill import backfill
from tidewater.plans.daily import JobSettings
from tidewater.plans.warehouse import Warehouse


def reconciled(wh, landing):
    rows = reconcile_layers(wh.read("bronze"), wh.read("silver"), wh.read("gold"), wh.read("runs"), landing.master)
    return sorted(tuple(r) for r in rows.collect())


def test_every_bronze_row_is_accounted_for(spark, tmp_path):
    landing = edge_landing(spark)
    wh = Warehouse(spark, str(tmp_path / "open"))
    backfill(wh, landing, D1, D2, JobSettings(threshold=0.5))
    # Day one: an orphan and a blank id, one repeated key, and one reading that day two corrects.
    # The padded id is known once stripped.
    assert reconciled(wh, landing) == [(D1, 8, 0, 2, 1, 1, 4, 5), (D2, 2, 0, 0, 0, 0, 2, 2)]
    strict = Warehouse(spark, str(tmp_path / "strict"))
    backfill(strict, landing, D1, D2, JobSettings(threshold=0.05))
    assert reconciled(strict, landing) == [(D1, 8, 8, 0, 0, 0, 0, 0), (D2, 2, 0, 0, 0, 0, 2, 2)]


def test_anomalies_compare_with_the_days_before(spark):
    start = dt.date(2025, 3, 1)

    def days(device, *values):
        return [(device, "temp", start + dt.timedelta(days=i), None if v is None else str(v)) for i, v in enumerate(values)]

    rows = (days("steady", 5, 5, 5, 5, 5, "5.00000000000001", 5) + days("short", 5, 5, 5, 5, 900)
            + days("noisy", 1, 3, 1, 3, 1, 3, 5, 900) + days("gaps", 5, None, 5, 5, 5, 900)
            + days("far", *(str(10 ** 15 + v) for v in (1, 3, 1, 3, 1, 3, 5, 900))))
    daily = spark.createDataFrame(rows, "device_id string, metric_name string, report_date date, v string").selectExpr(
        "device_id", "metric_name", "report_date", "cast(v as decimal(38,14)) as avg_value")
    got = {(r.device_id, r.report_date.day): r for r in metric_anomalies(daily).collect()}
    assert set(got) == {("steady", 6), ("noisy", 8), ("far", 8)}
    assert (got["steady", 6].baseline_avg, got["steady", 6].baseline_stddev, got["steady", 6].baseline_days) == (5.0, 0.0, 5)
