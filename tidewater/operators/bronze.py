"""Typing landing lines into bronze rows.

Columns match by name, never by position. Empty text is NULL and other text
is kept as read; the reading time and value are trimmed and typed strictly
(blank is NULL). Columns beyond the base layout whose names do not start with
'_' are carried as strings: that is how bronze gains new columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import (
    empty_to_null, is_blank, parse_decimal, parse_timestamp, strip_ws, timestamp_malformed, value_malformed,
)
from tidewater.operators.quality import CRITICAL_COLUMNS, critical_null
from tidewater.sources.landing import BASE_FIELDS, LINE_KEYS

MALFORMED_TIMESTAMP = "bad_timestamp"
MALFORMED_VALUE = "bad_value"


def malformed_reason(lines: DataFrame) -> Column:
    """'bad_timestamp', else 'bad_value', else NULL for a well-formed line."""
    return (F.when(timestamp_malformed("event_timestamp"), MALFORMED_TIMESTAMP)
             .when(value_malformed("metric_value"), MALFORMED_VALUE))


def extra_columns(lines: DataFrame, headers: Iterable[str] | None = None) -> list[str]:
    """Columns a batch adds to bronze: beyond the base layout, not starting with '_'.

    With ``headers`` (the header lines of the batch's objects), only names
    that some header actually carries count.
    """
    known = set(BASE_FIELDS) | set(LINE_KEYS)
    names = [c for c in lines.columns if c not in known and not c.startswith("_")]
    if headers is not None:
        present = {n for h in headers if h for n in h.split(",")}
        names = [c for c in names if c in present]
    return names


def to_bronze(lines: DataFrame, extras: Iterable[str], batch_id: Column, ingested_at: Column,
              logical_date: Column | None = None) -> DataFrame:
    """Typed bronze rows with lineage. ``logical_date`` defaults to the landing date."""
    date = logical_date if logical_date is not None else F.col("landing_date")
    return lines.select(
        "source_file", "line_no",
        empty_to_null("device_id").alias("device_id"),
        parse_timestamp("event_timestamp").alias("event_timestamp"),
        empty_to_null("metric_name").alias("metric_name"),
        parse_decimal("metric_value").alias("metric_value"),
        *[empty_to_null(F.col(c)).alias(c) for c in extras],
        batch_id.alias("batch_id"), ingested_at.cast("timestamp_ntz").alias("ingested_at"),
        date.cast("date").alias("logical_date"))


def typed_from_bronze(bronze: DataFrame, critical_columns: Iterable[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Bronze rows in the common typed-line shape used by quality and merge steps."""
    return bronze.select(
        "source_file", "line_no", F.col("logical_date").alias("landing_date"),
        "device_id", F.col("event_timestamp").alias("event_ts"), "metric_name",
        F.col("metric_value").alias("value"), "batch_id",
        critical_null(bronze, critical_columns).alias("critical_null"), strip_ws("device_id").alias("stripped_id"))


def typed_from_lines(lines: DataFrame) -> DataFrame:
    """Raw landing lines in the common typed-line shape (malformed fields read NULL)."""
    critical = is_blank("device_id") | is_blank("event_timestamp") | is_blank("metric_name")
    return lines.select(
        "source_file", "line_no", "landing_date", "device_id",
        parse_timestamp("event_timestamp").alias("event_ts"), "metric_name",
        parse_decimal("metric_value").alias("value"), F.lit(None).cast("string").alias("batch_id"),
        critical.alias("critical_null"), strip_ws("device_id").alias("stripped_id"))
