"""A key repeated in a third of all lines: whole results, limited before the shuffle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import LINE_SCHEMA, MASTER_FILE, MASTER_SCHEMA, OBJECT_SCHEMA
from tidewater.operators.metrics import daily_device_metrics
from tidewater.sources.tables import LandingData

DAY = dt.date(2025, 3, 1)


def skewed(spark, n=3000):
    # Made-up lines: a third repeat one hot key, the rest spread over 100 devices.
    path = "landing/telemetry/2025-03-01/c-1/a.csv"
    hot = [(path, i + 1, DAY, "HOT-1", "2025-03-01 08:00:00", "temp", str(i), None, None, None)
           for i in range(n // 3)]
    rest = [(path, n // 3 + i + 1, DAY, f"D-{i % 100}", f"2025-03-01 {i % 24:02d}:{i % 60:02d}:00", "temp",
             "1.5", None, None, None) for i in range(n - n // 3)]
    lines = spark.createDataFrame(hot + rest, LINE_SCHEMA).repartition(8)
    devices = ["HOT-1"] + [f"D-{i}" for i in range(100)]
    master = spark.createDataFrame([(d, "thermo", "north", "O-1", "true", DAY, MASTER_FILE, i + 1)
                                    for i, d in enumerate(devices)], MASTER_SCHEMA)
    objects = spark.createDataFrame([(path, DAY, "a.csv", 1, dt.datetime(2025, 3, 2), None)], OBJECT_SCHEMA)
    return LandingData(lines=lines, objects=objects, master=master)


def test_hot_key_keeps_its_last_line_and_every_other_group(spark):
    d = skewed(spark)
    df = daily_device_metrics(d.lines, d.master, d.objects)
    rows = {r.device_id: r for r in df.collect()}
    assert rows["HOT-1"].reading_count == 1 and rows["HOT-1"].max_value == Decimal(999)
    assert len(rows) == 101
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The window limit runs on each input partition before the exchange, so the
    # hot key crosses the shuffle once per partition, not once per line.
    before_exchange = plan.split("Exchange hashpartitioning(landing_date")[-1]
    assert "WindowGroupLimit" in before_exchange
