"""Warehouse comparison, gold sources, drift and deadline alerts against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import pytest

from fixtures import D1, D2, edge_landing
from tidewater.operators.metrics import sensor_drift
from tidewater.plans.backfill import backfill
from tidewater.plans.comparison import compare_tables, compare_warehouses
from tidewater.plans.daily import TASKS, JobSettings
from tidewater.plans.warehouse import Warehouse
from tidewater.streaming.deadlines import read_deadline_alerts, start_deadline_alerts


def test_comparing_counts_rows_as_often_as_they_occur(spark):
    day = [dt.date(2025, 3, d) for d in range(1, 6)]
    before = [(day[0], "a", None), (day[0], None, "a"), (day[1], "x", "1"), (day[1], "x", "1"), (day[1], "x", "1"), (day[2], "y", None), (day[3], "q", None)]
    after = [(None, day[0], "a"), ("a", day[0], None), ("1", day[1], "x"), (None, day[2], "z"), (None, day[4], None)]
    b = spark.createDataFrame(before, "d date, k string, v string")
    a = spark.createDataFrame(after, "v string, d date, k string").withColumnRenamed("v", "v")
    want = [(day[1], 3, 1, 2, 0), (day[2], 1, 1, 1, 1), (day[3], 1, 0, 1, 0), (day[4], 0, 1, 0, 1)]
    assert sorted(map(tuple, compare_tables(b, a, "d").collect())) == want
    assert sorted((p, n, m, y, x) for p, m, n, x, y in want) == sorted(map(tuple, compare_tables(a, b, "d").collect()))
    assert compare_tables(b, b.drop("v"), "d").count() == 2  # a missing column is null


def test_two_loads_differ_only_where_their_lines_do(spark, tmp_path):
    landing, settings = edge_landing(spark), JobSettings(threshold=0.5)
    one, two = (Warehouse(spark, str(tmp_path / name)) for name in ("one", "two"))
    backfill(one, landing, D1, D2, settings)
    backfill(two, landing, D1, D2, settings)
    assert compare_warehouses(one, two).count() == 0
    backfill(two, landing, D1, D1, settings)  # takes the moved reading back
    assert {(r.layer, r.partition_date) for r in compare_warehouses(one, two).collect()} == {("silver", D1)}


def test_drift_is_the_median_slope(spark):
    rng = random.Random(4)
    start, rows = dt.date(2025, 2, 1), []
    for device, slope in (("up", 0.5), ("down", -0.25), ("level", 0.0), ("short", 1.0)):
        days = rng.sample(range(60), 9 if device == "short" else 21)
        rows += [(device, "m", start + dt.timedelta(days=d), f"{1000 + slope * d + (500 if d % 19 == 0 else 0):.3f}") for d in days]
    rows.append(("up", "m", start + dt.timedelta(days=90), None))
    metrics = spark.createDataFrame(rows, "device_id string, metric_name string, report_date date, v string").selectExpr(
        "device_id", "metric_name", "report_date", "cast(v as decimal(38,14)) avg_value")
    found = {r.device_id: r for r in sensor_drift(metrics).collect()}
    assert set(found) == {"up", "down", "level"}
    for device, r in found.items():
        points = sorted((day, float(v)) for d, _, day, v in rows if d == device and v)
        pairs = list(itertools.combinations(points, 2))
        assert r.slope_per_day == pytest.approx(statistics.median((b[1] - a[1]) / (b[0] - a[0]).days for a, b in pairs), abs=1e-8)
        assert r.rising_share == pytest.approx(sum((b[1] > a[1]) + (b[1] == a[1]) / 2 for a, b in pairs) / len(pairs))
        assert (r.days, r.first_date, r.last_date) == (len(points), points[0][0], points[-1][0])


def plain_alerts(rows):
    rows = [r for r in rows if r[0] and r[2] and r[4]]
    clock, alerts = max(r[4] for r in rows), set()
    for dag in {r[0] for r in rows}:
        day = min(r[2] for r in rows if r[0] == dag)
        while (deadline := dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1)) < clock:
            done = {r[1] for r in rows if r[0] == dag and r[2] == day and r[3] == "SUCCESS" and r[4] <= deadline}
            if lacking := [t for t in TASKS if t not in done]:
                alerts.add((dag, day, deadline, ",".join(lacking)))
            day += dt.timedelta(days=1)
    return alerts


def test_alerts_go_out_once_when_deadlines_pass(spark, tmp_path):
    rng, rows = random.Random(6), []
    for dag, first in (("a", 1), ("b", 4)):
        for day in range(first, 12):
            if rng.random() < 0.2:
                continue  # nothing is ever logged for this run
            late = rng.choice([0, 0, 90, 60 * 30])
            for i, task in enumerate(TASKS):
                at = dt.datetime(2025, 3, day, 4) + dt.timedelta(days=1, minutes=i * 24 + late)
                rows.append((dag, task, dt.date(2025, 3, day), rng.choice(["SUCCESS"] * 9 + ["FAILED"]), at))
    rows.append(("b", TASKS[0], dt.date(2025, 3, 2), "SUCCESS", dt.datetime(2025, 3, 9, 12)))  # an older date, run late
    rows += [(None, TASKS[0], D1, "SUCCESS", dt.datetime(2025, 4, 9)), ("c", TASKS[0], None, "SUCCESS", dt.datetime(2025, 4, 9)), ("a", TASKS[0], D1, "FAILED", None)]
    rows.sort(key=lambda r: r[4] or dt.datetime.max)
    schema = "dag_id string, task_id string, logical_date date, status string, finished_at timestamp_ntz"
    folder, root, seen = str(tmp_path / "log"), str(tmp_path / "out"), []
    for part in range(0, len(rows), len(rows) // 3):
        spark.createDataFrame(rows[part:part + len(rows) // 3], schema).coalesce(1).write.mode("append").parquet(folder)
        start_deadline_alerts(spark.readStream.schema(schema).parquet(folder), root).awaitTermination()
        seen.append(sorted(map(tuple, read_deadline_alerts(spark, root).collect())))
        assert seen[-1] == sorted(plain_alerts(rows[:part + len(rows) // 3]))
    assert len(seen[0]) < len(seen[1]) < len(seen[-1])
