"""CSV objects arriving as files, and silver writes that stop half-way. All rows are made up."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from fixtures import D1, D2, edge_landing
from tidewater.plans.daily import DailyJob, JobSettings
from tidewater.plans.warehouse import Warehouse
from tidewater.streaming.intake import CsvIntake, read_ledger

OBJECTS = {
    "landing/telemetry/2025-03-01/c-1/a+b c.csv": "device_id,event_timestamp,metric_name,metric_value,unit\r\n"
                                                  "M-1,2025-03-01 08:00:00,temp,1.5,c\r\n\"M,2\",,temp\r\nM-1,01/03/2025,temp,x,c\r\n",
    "landing/telemetry/2025-03-02/only_header.csv": "device_id,event_timestamp,metric_name,metric_value",
    "landing/telemetry/2025-03-02/d.csv.tmp": "device_id,event_ti",
    "landing/other/2025-03-02/e.csv": "device_id\nM-1\n",
    "landing/telemetry/2025-03-02/retry/f.csv": "metric_value,device_id,event_timestamp,metric_name,firmware\n"
                                                "2,M-3,2025-03-02 09:00:00,hum,v2\n3,M-3,2025-03-02 07:00:00,hum,v2",
}
#: Day one has one blank device id in eight lines.
LENIENT_GATE = JobSettings(threshold=0.5)
LEDGER = {
    ("landing/telemetry/2025-03-01/c-1/a+b c.csv", D1, 2, 1, dt.datetime(2025, 3, 1, 8), dt.datetime(2025, 3, 1, 8)),
    ("landing/telemetry/2025-03-02/only_header.csv", D2, 0, 0, None, None),
    ("landing/telemetry/2025-03-02/retry/f.csv", D2, 2, 0, dt.datetime(2025, 3, 2, 7), dt.datetime(2025, 3, 2, 9)),
}


def test_a_repeated_micro_batch_replaces_its_output(spark, tmp_path):
    batch = spark.createDataFrame(list(OBJECTS.items()), "path string, content string")
    intake = CsvIntake(str(tmp_path))
    intake(batch, 0)
    intake(batch, 0)
    assert sorted(map(tuple, read_ledger(spark, str(tmp_path)).collect()), key=str) == sorted(LEDGER, key=str)


def rows(warehouse, table, *audit):
    return sorted(map(str, warehouse.read(table).drop(*audit).collect()))


def test_a_stopped_silver_write_loses_nothing(spark, tmp_path, monkeypatch):
    landing = edge_landing(spark)
    whole, stopped = (Warehouse(spark, str(tmp_path / name)) for name in ("whole", "stopped"))
    for wh in (whole, stopped):
        DailyJob(wh, landing, LENIENT_GATE).run(D1)
    DailyJob(whole, landing, LENIENT_GATE).run(D2)

    overwrite = stopped.replace_partitions

    def fail_on_silver(df, table, **options):
        if table == "silver":
            stopped.clear_partitions("silver", [D1])  # what a stop in the middle of the overwrite can leave
            raise OSError("stopped")
        overwrite(df, table, **options)

    monkeypatch.setattr(stopped, "replace_partitions", fail_on_silver)
    with pytest.raises(OSError):
        DailyJob(stopped, landing, LENIENT_GATE).run(D2)
    DailyJob(Warehouse(spark, stopped.root), landing, LENIENT_GATE).run(D2)
    assert len(rows(whole, "silver")) == 6
    assert rows(stopped, "silver", "batch_id", "processed_at") == rows(whole, "silver", "batch_id", "processed_at")
    assert rows(stopped, "gold", "refreshed_at") == rows(whole, "gold", "refreshed_at")


def test_readings_of_a_date_come_from_few_partitions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    DailyJob(wh, edge_landing(spark), LENIENT_GATE).run(D1)
    found = wh.silver_of([D1])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters:")[1].split("]")[0] and found.count() == wh.read("silver").count()
    assert "unit" in wh.read("bronze").columns


def test_tables_older_than_their_notes_are_read_whole(spark, tmp_path):
    landing = edge_landing(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    DailyJob(wh, landing, LENIENT_GATE).run(D1)
    shutil.copytree(wh.root, tmp_path / "old", ignore=shutil.ignore_patterns("_notes"))
    old = Warehouse(spark, str(tmp_path / "old"))
    DailyJob(old, landing, LENIENT_GATE).run(D2)
    held = old.read("silver").where(f"logical_date = '{D1}'").count()
    assert held > 0 and old.silver_of([D1]).count() == held
    assert "unit" in wh.read("bronze").columns and set(wh.read("bronze").columns) <= set(old.read("bronze").columns)
