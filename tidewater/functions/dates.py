"""Date helpers: ranges of logical dates and the schedule of the daily job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The scheduled run of logical date D starts at D + 1 day, 04:00:00 (naive UTC),
# and must publish gold by D + 1 day, 06:00:00.
RUN_START_HOUR = 4
DEADLINE_HOUR = 6


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validate an inclusive date range; a reversed range is an error, not an empty result."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"date range is reversed: start {s} is after end {e}")
    return s, e


def date_range(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               name: str = "logical_date") -> DataFrame:
    """One row per date of the inclusive range, generated by Spark."""
    s, e = check_range(start, end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias(name))


def scheduled_start(date_col: Column | str, hour: int = RUN_START_HOUR) -> Column:
    """Timestamp (NTZ) at which the scheduled run of a logical date begins."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.lit(hour), F.lit(0), F.lit(0)) + F.expr("INTERVAL 1 DAY")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")
