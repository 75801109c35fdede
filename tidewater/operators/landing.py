"""Reports over the landing area: object listing, headers, upload times, line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import date_range, scheduled_start, whole_minutes_between
from tidewater.sources.landing import (
    BASE_FIELDS, TELEMETRY_PREFIX, csv_lines, header_columns, telemetry_csv_objects,
)

# Base layout of a telemetry file header; ``unit`` may follow it.
BASE_LAYOUT = (*BASE_FIELDS, "unit")


def extract_objects(objects: DataFrame, date, prefix: str = TELEMETRY_PREFIX) -> DataFrame:
    """CSV objects of a date's landing folder at any depth, header-only files included."""
    return (telemetry_csv_objects(objects, prefix).where(F.col("landing_date") == F.lit(date).cast("date"))
            .select("path", "file_name", "size_bytes"))


def objects_per_date(objects: DataFrame, prefix: str = TELEMETRY_PREFIX) -> DataFrame:
    return telemetry_csv_objects(objects, prefix).groupBy("landing_date").agg(
        F.count("*").alias("csv_objects"), F.sum("size_bytes").cast("bigint").alias("csv_bytes"))


def landing_manifest(spark, objects: DataFrame, start, end) -> DataFrame:
    """Per date of a range: CSV objects and bytes in the landing folder, zeros when none."""
    dates = date_range(spark, start, end, "landing_date")
    j = dates.join(objects_per_date(objects), "landing_date", "left")
    return j.select("landing_date", F.coalesce("csv_objects", F.lit(0)).cast("bigint").alias("csv_objects"),
                    F.coalesce("csv_bytes", F.lit(0)).cast("bigint").alias("csv_bytes"))


def landing_gaps(spark, objects: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Dates of a range with no CSV object, or only CSV objects without a data line."""
    manifest = landing_manifest(spark, objects, start, end)
    data = csv_lines(lines).groupBy("landing_date").agg(F.count("*").alias("data_lines"))
    j = manifest.join(data, "landing_date", "left").withColumn(
        "data_lines", F.coalesce("data_lines", F.lit(0)).cast("bigint"))
    problem = (F.when(F.col("csv_objects") == 0, "no_objects")
                .when(F.col("data_lines") == 0, "header_only"))
    return j.withColumn("problem", problem).where(F.col("problem").isNotNull()) \
            .select("landing_date", "csv_objects", "data_lines", "problem")


def header_drift(objects: DataFrame) -> DataFrame:
    """How each telemetry CSV header differs from the base layout."""
    base = F.array(*[F.lit(c) for c in BASE_LAYOUT])
    o = telemetry_csv_objects(objects).where(F.col("header").isNotNull()) \
        .withColumn("_h", header_columns("header"))
    in_header_order = F.filter("_h", lambda x: F.array_contains(base, x))
    in_base_order = F.filter(base, lambda x: F.array_contains(F.col("_h"), x))
    extra = F.array_sort(F.filter("_h", lambda x: ~F.array_contains(base, x)))
    return o.select(
        "path", "landing_date",
        F.size("_h").cast("int").alias("column_count"),
        (in_header_order != in_base_order).alias("reordered"),
        F.array_contains("_h", "unit").alias("has_unit"),
        F.array_join(extra, ",").alias("extra_columns"),
        F.array_join(F.filter(extra, lambda x: x.startswith("_")), ",").alias("ignored_columns"))


def late_uploads(objects: DataFrame) -> DataFrame:
    """CSV objects uploaded after the scheduled 04:00 run of their date."""
    start = scheduled_start("landing_date")
    o = telemetry_csv_objects(objects).withColumn("_start", start)
    return o.where(F.col("uploaded_at") > F.col("_start")).select(
        "path", "landing_date", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
        whole_minutes_between(F.col("_start"), F.col("uploaded_at")).alias("minutes_late"))


def landing_file_line_counts(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per CSV object: data lines, repeated lines and distinct keys (zeros for header-only files).

    Three partial aggregations instead of two DISTINCT aggregates: lines are
    first counted per identical line, then per key, then per file.
    """
    fields = ["device_id", "event_timestamp", "metric_name", "metric_value", "unit"]
    per_line = lines.groupBy("source_file", *fields).agg(F.count("*").alias("_n"))
    per_key = per_line.groupBy("source_file", "device_id", "event_timestamp", "metric_name").agg(
        F.sum("_n").alias("_lines"), F.count("*").alias("_distinct_lines"))
    per_file = per_key.groupBy("source_file").agg(
        F.sum("_lines").cast("bigint").alias("data_lines"),
        F.sum("_distinct_lines").cast("bigint").alias("_distinct_lines"),
        F.count("*").alias("distinct_keys"))
    objs = telemetry_csv_objects(objects).select("path", "landing_date")
    j = objs.join(per_file, objs["path"] == per_file["source_file"], "left")
    data = F.coalesce("data_lines", F.lit(0)).cast("bigint")
    return j.select("path", "landing_date", data.alias("data_lines"),
                    (data - F.coalesce("_distinct_lines", F.lit(0))).cast("bigint").alias("repeated_lines"),
                    F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"))
