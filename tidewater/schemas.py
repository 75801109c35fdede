"""Schemas of the warehouse tables.

Bronze keeps every landing line, typed, with lineage; columns that new files
bring are added as strings. Silver holds one row per device, reading time and
metric. Gold holds daily metrics per device and metric. The run log has one
row per task attempt. Partition columns come last.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

VALUE = DecimalType(38, 10)
AVERAGE = DecimalType(38, 14)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BRONZE_BASE = _schema(
    ("source_file", StringType()), ("line_no", LongType()),
    ("device_id", StringType()), ("event_timestamp", TimestampNTZType()),
    ("metric_name", StringType()), ("metric_value", VALUE),
    ("batch_id", StringType()), ("ingested_at", TimestampNTZType()),
    ("logical_date", DateType()),
)
BRONZE_KEYS = ("source_file", "line_no")
BRONZE_FIELDS = ("device_id", "event_timestamp", "metric_name", "metric_value")
BRONZE_LINEAGE = ("batch_id", "ingested_at", "logical_date")

SILVER = _schema(
    ("device_id", StringType()), ("event_timestamp", TimestampNTZType()),
    ("metric_name", StringType()), ("metric_value", VALUE),
    ("logical_date", DateType()), ("batch_id", StringType()),
    ("processed_at", TimestampNTZType()), ("event_date", DateType()),
)
SILVER_KEY = ("device_id", "event_timestamp", "metric_name")
# Order of rows inside silver files: reads by logical date then skip row groups.
SILVER_SORT = ("logical_date", "device_id")

MASTER = _schema(
    ("device_id", StringType()), ("device_type", StringType()), ("location", StringType()),
    ("owner_id", StringType()), ("active", BooleanType()), ("delivered_on", DateType()),
    ("processed_at", TimestampNTZType()),
)

GOLD = _schema(
    ("device_id", StringType()), ("metric_name", StringType()),
    ("avg_value", AVERAGE), ("max_value", VALUE), ("min_value", VALUE),
    ("reading_count", LongType()), ("device_type", StringType()), ("location", StringType()),
    ("refreshed_at", TimestampNTZType()), ("report_date", DateType()),
)

RUN_LOG = _schema(
    ("run_id", StringType()), ("dag_id", StringType()), ("task_id", StringType()),
    ("started_at", TimestampNTZType()), ("finished_at", TimestampNTZType()),
    ("duration_seconds", VALUE), ("rows_processed", LongType()), ("rows_rejected", LongType()),
    ("status", StringType()), ("error_message", StringType()), ("created_at", TimestampNTZType()),
    ("logical_date", DateType()),
)

QUARANTINE = _schema(
    ("source_file", StringType()), ("line_no", LongType()),
    ("device_id", StringType()), ("event_timestamp", StringType()),
    ("metric_name", StringType()), ("metric_value", StringType()),
    ("reason", StringType()), ("batch_id", StringType()), ("landing_date", DateType()),
)

#: Device extracts as delivered; the daily job merges them straight into silver, so this table stays empty.
MASTER_LINES = _schema(
    ("device_id", StringType()), ("device_type", StringType()), ("location", StringType()),
    ("owner_id", StringType()), ("active", StringType()), ("source_file", StringType()),
    ("ingested_at", TimestampNTZType()), ("logical_date", DateType()), ("batch_id", StringType()),
)

#: The longest texts that silver's columns take, in characters.
LENGTHS = {"device_id": 100, "metric_name": 200}

TABLES = {
    "bronze": ("bronze/device_telemetry", BRONZE_BASE, "logical_date"),
    "silver": ("silver/device_telemetry", SILVER, "event_date"),
    "master_lines": ("bronze/master_devices", MASTER_LINES, None),
    "master": ("silver/master_devices", MASTER, None),
    "gold": ("gold/daily_device_metrics", GOLD, "report_date"),
    "runs": ("observability/pipeline_runs", RUN_LOG, "logical_date"),
    "rejected": ("quarantine/rejected_lines", QUARANTINE, "landing_date"),
    "malformed": ("quarantine/malformed_lines", QUARANTINE, "landing_date"),
}
