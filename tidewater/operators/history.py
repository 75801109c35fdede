"""Drill-down into one device's clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def device_reading_history(silver: DataFrame, device: str, metric: str, start: str, end: str) -> DataFrame:
    """Silver readings of one device id and metric (exact text) with start <= time < end."""
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.to_timestamp_ntz(F.lit(end))
    # Silver is partitioned by event date, so the range of days names the partitions to read.
    days = F.col("event_date").between(F.to_date(lo), F.to_date(hi))
    return silver.where(days & (F.col("device_id") == device) & (F.col("metric_name") == metric)
                        & (F.col("event_timestamp") >= lo) & (F.col("event_timestamp") < hi)) \
                 .select("device_id", "metric_name", "event_timestamp", "metric_value", "logical_date")
