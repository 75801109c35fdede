"""Inputs of the warehouse as DataFrames.

The daily job works on four inputs, each in the shape of a Parquet table:

* landing lines -- one row per data line of every landing object, fields as
  text: ``source_file, line_no, landing_date, device_id, event_timestamp,
  metric_name, metric_value`` plus any further header columns
  (``unit, firmware, _relay, ...``). :func:`tidewater.sources.csv_objects.telemetry_lines`
  produces the same shape straight from CSV objects.
* landing objects -- the object listing: ``path, landing_date, file_name,
  size_bytes, uploaded_at, header``.
* master lines -- one row per line of the device master extracts, with
  ``delivered_on, source_file, line_no``.
* run log -- the append-only task history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LINES_TABLE = "telemetry_raw"
MASTER_TABLE = "device_master"
OBJECTS_TABLE = "landing_files"
CONTENT_TABLE = "landing_objects"
RUN_LOG_TABLE = "run_log"


@dataclass(frozen=True)
class LandingData:
    """The raw inputs of the daily job."""

    lines: DataFrame
    objects: DataFrame
    master: DataFrame


def is_absent(error: AnalysisException) -> bool:
    """Whether a read failed because the table has not been written yet; any other failure must stop the job."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The files of a table as a stream.

    The braces make the path a pattern: a stream takes a table that is a single
    file only by pattern.
    """
    table = read_table(spark, folder, name)
    return spark.readStream.schema(table.schema).parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def read_landing(spark: SparkSession, folder: str) -> LandingData:
    """Read the landing lines, the object listing and the master lines of a folder."""
    return LandingData(
        lines=read_table(spark, folder, LINES_TABLE),
        objects=read_table(spark, folder, OBJECTS_TABLE),
        master=read_table(spark, folder, MASTER_TABLE),
    )


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_LOG_TABLE)
