"""Text typing and white-space rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators.quality import critical_null


def test_blank_and_strip_cover_unicode_white_space(spark):
    values = [" a\t", " TH-1", "　", "\t", "", None, " x ", "\x1c", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(text.is_blank("s").alias("b"), text.strip_ws("s").alias("t")).collect()
    assert [r.b for r in rows] == [False, False, True, True, True, True, False, True, False]
    assert [r.t for r in rows] == ["a", "TH-1", "", "", "", None, "x", "", "a b"]


def test_timestamps_are_typed_strictly(spark):
    values = ["2025-02-28 23:59:59", " 2025-03-01 00:00:00 ", "2025-02-30 10:00:00", "2025-02-03T01:02:03Z",
              "03/02/2025 10:00", "2025-2-3 01:02:03", "2025-02-03 24:00:00", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(text.parse_timestamp("s").alias("t"), text.timestamp_malformed("s").alias("bad")).collect()
    assert [r.t for r in rows] == [dt.datetime(2025, 2, 28, 23, 59, 59), dt.datetime(2025, 3, 1),
                                   None, None, None, None, None, None, None]
    assert [r.bad for r in rows] == [False, False, True, True, True, True, True, False, False]


def test_values_are_plain_decimals(spark):
    values = ["12.5", "-0.7", "+3", " 7 ", "n/a", "12,5", "NaN", "1e3", ".5", "5.", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(text.parse_decimal("s").alias("v"), text.value_malformed("s").alias("bad")).collect()
    assert [r.v for r in rows][:4] == [Decimal("12.5"), Decimal("-0.7"), Decimal("3"), Decimal("7")]
    assert all(r.v is None for r in rows[4:])
    assert [r.bad for r in rows] == [False] * 4 + [True] * 6 + [False, False]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),), (None,)], "v decimal(38,10)")
    got = [r[0] for r in df.select(text.round_half_up(F.col("v"), 2)).collect()]
    assert got == [Decimal("2.35"), Decimal("-2.35"), None]


def test_impossible_calendar_dates_are_rejected(spark):
    values = ["2025-02-29 10:00:00", "2024-02-29 10:00:00", "2025-04-31 00:00:00", "2025-13-01 00:00:00",
              "2025-12-31 23:59:59"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.parse_timestamp("s")).collect()]
    assert got[:5] == [None, dt.datetime(2024, 2, 29, 10), None, None, dt.datetime(2025, 12, 31, 23, 59, 59)]


def test_typed_columns_are_not_turned_into_text_to_find_blanks(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [("é", noon, "t"), ("\x7f", noon, "t"), ("\u3000", noon, "t"), ("A", None, "t"), ("~", noon, " \t")]
    df = spark.createDataFrame(rows, "device_id string, event_timestamp timestamp_ntz, metric_name string")
    found = df.select(critical_null(df).alias("c"))
    assert [r.c for r in found.collect()] == [False, False, True, True, True]
    assert "cast(event_timestamp" not in found._jdf.queryExecution().toString()


def test_line_ends_around_fields_are_white_space(spark):
    # Made-up fields with line ends that a text source may leave behind.
    df = spark.createDataFrame([("2025-03-01 00:00:00\n", "1.5\x85"), ("\r2025-03-01 00:00:00", "\u20281.5")], "t string, v string")
    got = df.select(text.parse_timestamp("t"), text.parse_decimal("v"), text.timestamp_malformed("t"), text.value_malformed("v")).collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2025, 3, 1), Decimal("1.5"), False, False)] * 2
