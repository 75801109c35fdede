"""Named streaming jobs over a folder of input tables.

Each streams the files of the landing-line table as they lie there, until none
is left, and returns the table that the stream keeps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir
from tidewater.sources.landing import csv_lines
from tidewater.sources.tables import LINES_TABLE, RUN_LOG_TABLE, read_landing, stream_table
from tidewater.streaming import deadlines, pipeline


def _run(spark: SparkSession, folder: str, start: Callable) -> str:
    root = new_work_dir(spark, "stream")
    queries = start(csv_lines(stream_table(spark, folder, LINES_TABLE)), root)
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
    return root


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landing lines with lineage; malformed lines go to quarantine."""
    return pipeline.read_bronze_stream_result(spark, _run(spark, folder, pipeline.start_bronze_ingest))


def stream_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings merged by key, the latest arrival winning."""
    root = _run(spark, folder, lambda lines, root: pipeline.start_silver_merge(
        lines, root, lambda: read_landing(spark, folder), with_gold=False))
    return pipeline.read_silver_stream_result(spark, root)


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily device metrics, a re-sent reading counting only on its latest date."""
    root = _run(spark, folder, lambda lines, root: pipeline.start_silver_merge(
        lines, root, lambda: read_landing(spark, folder)))
    return pipeline.read_gold_stream_result(spark, root)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and rejected lines per landing date."""
    root = _run(spark, folder, lambda lines, root: pipeline.start_quality_monitor(
        lines, root, lambda: read_landing(spark, folder)))
    return pipeline.read_quality_monitor_result(spark, root)


def stream_hourly_event_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device, metric and hour without those more than 48 hours behind the stream."""
    root = _run(spark, folder, lambda lines, root: pipeline.start_hourly_metrics(
        lines, root, lambda: read_landing(spark, folder)))
    return pipeline.read_hourly_metrics_result(spark, root)


def stream_deadline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for every daily run that was not finished by 06:00, with its open tasks."""
    root = new_work_dir(spark, "stream")
    deadlines.start_deadline_alerts(stream_table(spark, folder, RUN_LOG_TABLE), root).awaitTermination()
    return deadlines.read_deadline_alerts(spark, root)
