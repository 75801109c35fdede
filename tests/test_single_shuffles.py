"""Steps over many dates that move their rows only once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.operators.dedup import keep_last
from tidewater.operators.merge import latest_by_day
from tidewater.plans.daily import gold_by_device, gold_from_silver

DAYS = [dt.date(2025, 3, n) for n in (1, 2)]
VERSIONS = "device_id string, device_type string, location string, delivered_on date, valid_to date"


@pytest.fixture
def large_master(spark):
    """Let no table count as small enough to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def readings(spark):
    # Made-up readings, one device with a padded id and one that the master does not know.
    rows = [(d, dt.datetime(2025, 3, 1, h), m, Decimal(h), day, "a.csv", h) for d in ("A", " A", "B", "X") for m in ("t", "p")
            for day in DAYS for h in range(3)]
    return spark.createDataFrame(rows, "device_id string, event_timestamp timestamp_ntz, metric_name string, "
                                       "metric_value decimal(38,10), logical_date date, source_file string, line_no long")


def shuffles(df) -> int:
    """Shuffles in the plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_gold_of_many_dates_shuffles_readings_once_for_stats_and_master(spark, large_master):
    versions = spark.createDataFrame([("A", "thermo", "north", DAYS[0], DAYS[1]), ("A", "thermo", "south", DAYS[1], None),
                                      ("B", "baro", None, DAYS[1], None)], VERSIONS)
    at = F.lit(dt.datetime(2025, 4, 1))
    expected = sorted(map(str, gold_from_silver(readings(spark), versions, at).collect()))
    for busy in ((), ("A",)):
        assert sorted(map(str, gold_by_device(readings(spark), versions, at, busy).collect())) == expected
    # One shuffle of the readings and one of the master.
    assert shuffles(gold_by_device(readings(spark), versions, at)) == 2


def test_latest_rows_arrive_laid_out_by_event_date(spark):
    key, order = ("device_id", "event_timestamp", "metric_name"), ("logical_date", "source_file", "line_no")
    rows = readings(spark)
    for n in (48, 4_000_000):
        found = latest_by_day(rows, "event_timestamp", key, order, n, 2)
        assert shuffles(found) == 1
        assert sorted(map(str, found.drop("event_date").collect())) == sorted(map(str, keep_last(rows, key, order).collect()))


def test_readings_are_shuffled_as_short_numbers_unless_that_loses_digits(spark, large_master):
    # Made-up values: short ones, one with ten decimal places, one with 20 digits before the point, and none.
    values = [Decimal("21.5"), Decimal("-0.0001"), Decimal("0.1234567891"), Decimal("9" * 20), None]
    rows = spark.createDataFrame([("A", str(i), DAYS[0], v) for i, v in enumerate(values)],
                                 "device_id string, metric_name string, logical_date date, metric_value decimal(38,10)")
    gold = gold_by_device(rows, spark.createDataFrame([], VERSIONS), F.lit(dt.datetime(2025, 4, 1)))
    assert {r.metric_name: r.max_value for r in gold.collect()} == {str(i): v for i, v in enumerate(values)}
    assert "decimal(18,4)" in gold._jdf.queryExecution().executedPlan().toString()
