"""Landing objects and their lines.

Telemetry lands as CSV objects under ``landing/telemetry/<YYYY-MM-DD>/...``
(any folder depth: collector folders, ``retry/``, ``corrections/``). Only
objects whose name ends in ``.csv`` are data; ``_SUCCESS`` markers, ``.json``
reports and ``.csv.tmp`` leftovers are not.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TELEMETRY_PREFIX = "landing/telemetry/"
MASTER_PREFIX = "master/"
BASE_FIELDS = ("device_id", "event_timestamp", "metric_name", "metric_value")
LINE_KEYS = ("source_file", "line_no", "landing_date")


def is_csv_path(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".csv")


def telemetry_csv_objects(objects: DataFrame, prefix: str = TELEMETRY_PREFIX) -> DataFrame:
    """Rows of telemetry CSV objects (under ``prefix``, ending in '.csv'), header-only objects included."""
    return objects.where(F.col("path").startswith(prefix) & is_csv_path("path"))


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines that belong to CSV objects (a batch never includes '.csv.tmp' leftovers)."""
    return lines.where(is_csv_path("source_file"))


def batch_lines(lines: DataFrame, date) -> DataFrame:
    """Batch of one logical date: every line of the date's CSV objects, duplicates kept."""
    return csv_lines(lines).where(F.col("landing_date") == F.lit(date))


def collector_of(source_file: Column | str) -> Column:
    """The path segment directly after the date folder, e.g. 'collector-0703' or 'corrections'."""
    p = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(p, r"/\d{4}-\d{2}-\d{2}/([^/]+)", 1)


def date_folder_of(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def header_columns(header: Column | str) -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.split(h, ",")


# -- Listing objects ---------------------------------------------------------


def relative_to(root: str, path: Column | str) -> Column:
    """The object path below ``root`` (scheme and authority of the URI ignored)."""
    p = F.col(path) if isinstance(path, str) else path
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    plain = F.regexp_replace(p, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(plain.startswith(root_path), F.substring(plain, len(root_path) + 1, 1 << 30)).otherwise(plain)


def list_landing_objects(spark: SparkSession, root: str) -> DataFrame:
    """Object listing of a landing root, in the shape of the listing table but without headers.

    Reads only file metadata (binaryFile without its content column), so no
    object body crosses the wire. Like every Spark file source it skips hidden
    names (``_SUCCESS``, ``.tmp`` files starting with a dot).
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(root)
             .select("path", "length", "modificationTime"))
    return files.select(
        relative_to(root, "path").alias("path"),
        date_folder_of("path").alias("landing_date"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"))
