"""Streaming jobs on the edge fixture, restarted from their checkpoints between two waves."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import D1, D2, edge_landing
from tidewater.streaming import pipeline as sp


def run_in_waves(spark, tmp_path, start):
    landing = edge_landing(spark)
    root = str(tmp_path / f"stream-{uuid.uuid4().hex[:8]}")
    src = f"{root}/input"
    for n, day in enumerate((D1, D2)):
        landing.lines.where(F.col("landing_date") == day).coalesce(1).write.parquet(f"{src}/wave-{n}")
        stream = sp.read_line_stream(spark, f"{src}/*", landing.lines.schema, max_files_per_trigger=1)
        queries = start(stream, root, landing)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
    return root


def test_silver_merge_and_daily_metrics(spark, tmp_path):
    root = run_in_waves(spark, tmp_path, lambda s, r, d: sp.start_silver_merge(s, r, lambda: d))
    silver = {(r.device_id, r.event_timestamp.hour, r.metric_name): (r.metric_value, r.logical_date)
              for r in sp.read_silver_stream_result(spark, root).collect()}
    assert len(silver) == 6
    assert silver[("M-1", 9, "temp")] == (Decimal("50.0000000000"), D2)
    assert silver[("M-2", 9, "pres")] == (None, D1)
    gold = {(r.report_date, r.device_id, r.metric_name): (r.avg_value, r.reading_count)
            for r in sp.read_gold_stream_result(spark, root).collect()}
    # The re-sent reading counts only on its latest date.
    assert gold[(D1, "M-1", "temp")] == (Decimal("10"), 1)
    assert gold[(D1, "M-2", "pres")] == (Decimal("1000.5"), 2)
    assert gold[(D2, "M-1", "temp")] == (Decimal("50"), 1)
    assert len(gold) == 5


def test_quality_monitor_counts_each_line_once(spark, tmp_path):
    root = run_in_waves(spark, tmp_path, lambda s, r, d: sp.start_quality_monitor(s, r, lambda: d))
    got = {r.landing_date: (r.valid_lines, r.rejected_lines, r.critical_null_lines, r.orphan_lines)
           for r in sp.read_quality_monitor_result(spark, root).collect()}
    assert got == {D1: (6, 2, 1, 1), D2: (2, 0, 0, 0)}


def test_bronze_ingest_is_exactly_once(spark, tmp_path):
    root = run_in_waves(spark, tmp_path, lambda s, r, d: sp.start_bronze_ingest(s, r))
    rows = sp.read_bronze_stream_result(spark, root).collect()
    assert len(rows) == 10
    assert len({(r.source_file, r.line_no) for r in rows}) == 10


def test_hourly_metrics_drop_lines_behind_the_watermark(spark, tmp_path):
    root = run_in_waves(spark, tmp_path, lambda s, r, d: sp.start_hourly_metrics(s, r, lambda: d))
    got = {(r.device_id, r.metric_name, r.event_hour): r.readings
           for r in sp.read_hourly_metrics_result(spark, root).collect()}
    # Padded ids are grouped by their stripped id; nothing is 48 hours late here.
    assert got[("M-1", "temp", dt.datetime(2025, 3, 1, 8))] == 2
    assert got[("M-1", "temp", dt.datetime(2025, 3, 1, 9))] == 3
    late = sum(r.dropped_lines for r in sp.read_late_lines(spark, root).collect())
    assert late == 0


def test_hourly_metrics_count_a_late_line_as_dropped(spark, tmp_path):
    landing = edge_landing(spark)
    # A made-up reading sent on day two for a time 60 hours before day one's latest reading.
    late = spark.createDataFrame(
        [("landing/telemetry/2025-03-02/c-1/c.csv", 1, D2, "M-1", "2025-02-26 21:00:00", "temp", "7", None, None,
          None)], landing.lines.schema)
    landing = type(landing)(lines=landing.lines.unionByName(late), objects=landing.objects, master=landing.master)
    root = str(tmp_path / "late")
    src = f"{root}/input"
    for n, day in enumerate((D1, D2)):
        landing.lines.where(F.col("landing_date") == day).coalesce(1).write.parquet(f"{src}/wave-{n}")
        stream = sp.read_line_stream(spark, f"{src}/*", landing.lines.schema, max_files_per_trigger=1)
        sp.start_hourly_metrics(stream, root, lambda: landing).awaitTermination()
    dropped = {r.landing_date: r.dropped_lines for r in sp.read_late_lines(spark, root).collect()}
    assert dropped == {D1: 0, D2: 1}
    hours = {r.event_hour for r in sp.read_hourly_metrics_result(spark, root).collect()}
    assert dt.datetime(2025, 2, 26, 21) not in hours


def test_a_merge_into_empty_silver_stores_its_rows_once(spark, tmp_path):
    root = run_in_waves(spark, tmp_path, lambda s, r, d: sp.start_silver_merge(s, r, lambda: d, with_gold=False))
    staged = sorted(p.name.rsplit("-", 1)[0] for p in (tmp_path / root / "staging").iterdir())
    assert staged == ["merged-1", "silver-0", "silver-1", "unknown-0", "unknown-1"]
