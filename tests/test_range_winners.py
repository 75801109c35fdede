"""Deduplicating the lines of a range of dates at once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators.merge import (
    classify_typed, day_winners, final_winners, known_lines, merge_silver, orphan_lines, range_winners, to_silver, unknown_devices,
    valid_typed,
)
from tidewater.schemas import SILVER

TYPED = ("source_file string, line_no bigint, landing_date date, device_id string, event_ts timestamp_ntz, "
         "metric_name string, value decimal(38,10), batch_id string, critical_null boolean, stripped_id string")
D1, D2, D3 = (dt.date(2025, 3, n) for n in (1, 2, 3))


def typed_lines(spark):
    # Made-up lines: repeated in a file, in a later file, on later dates, with null keys, and of late or unknown devices.
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [("a.csv", 1, D1, "A", noon, "t", 1), ("a.csv", 2, D1, "A", noon, "t", 2), ("b.csv", 1, D1, "A", noon, "t", None),
            ("a.csv", 1, D2, "A", noon, "t", 4), ("a.csv", 3, D1, "B", None, "t", 5), ("a.csv", 4, D1, "B", None, "t", 6),
            ("a.csv", 1, D3, "B", noon, None, 7), ("a.csv", 5, D1, "LATE", noon, "t", 8), ("a.csv", 2, D2, "LATE", noon, "t", 9),
            ("a.csv", 3, D2, "NEVER", noon, "t", 10), ("a.csv", 6, D1, None, noon, "t", 11)]
    return spark.createDataFrame([(*r[:6], None if r[6] is None else Decimal(r[6]), None, False, r[3]) for r in rows], TYPED)


def test_one_shuffle_finds_the_winners_of_every_day_and_of_the_range(spark):
    typed = typed_lines(spark)
    columns = ["landing_date", "device_id", "event_ts", "metric_name", "value"]
    for lines, days in ((11, 3), (40_000_000, 3)):
        found = range_winners(typed, lines, days)
        for some, expected in ((found, day_winners(typed)), (found.where("current"), final_winners(typed))):
            assert sorted(map(str, some.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))
    plan = range_winners(typed, 11, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_stored_rows_join_the_shuffle_of_the_lines(spark):
    typed = typed_lines(spark)
    # Made-up silver rows whose keys come again on an earlier date, only on later ones, or not at all.
    noon, morning = dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 3, 1, 6)
    rows = [("A", noon, "t", D2, "brought-again"), ("B", noon, None, D2, "moves-later"), ("C", noon, "t", D2, "stays"), ("C", morning, "t", D1, "other-date")]
    stored = spark.createDataFrame([(d, at, m, Decimal("0.1234567891"), day, batch, noon, D1) for d, at, m, day, batch in rows], SILVER)
    found = range_winners(typed, 11, 3, stored, [D2, D3])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    columns = [c for c in SILVER.fieldNames() if c != "processed_at"]
    batch = F.lit("new")
    silver = to_silver(found.where("current"), F.lit(noon), batch, stored=True).select(columns)
    expected = merge_silver(stored, to_silver(final_winners(typed), F.lit(noon), batch), [D1]).select(columns)
    assert sorted(map(str, silver.collect())) == sorted(map(str, expected.where("event_date is not null").collect() + silver.where("event_date is null").collect()))
    assert {r.batch_id for r in found.where("stored and counted").collect()} == {"moves-later", "stays"}
    assert found.where("not stored and not counted").isEmpty()
    assert found.where("not stored").count() == day_winners(typed).count()


def test_lines_of_unknown_devices_are_found_by_device(spark):
    typed = typed_lines(spark)
    master = spark.createDataFrame([("A", D1), ("B", D1), ("LATE", D2)], "device_id string, delivered_on date")
    kept = known_lines(typed, unknown_devices(typed, master)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, valid_typed(typed, master).select(typed.columns).collect()))
    assert {r.device_id for r in kept} == {"A", "B", "LATE", None} and len(kept) == 9


def test_orphan_lines_are_those_that_the_quality_check_rejects(spark):
    typed = typed_lines(spark)
    master = spark.createDataFrame([("A", D1), ("B", D1), ("LATE", D2)], "device_id string, delivered_on date")
    found = orphan_lines(typed, unknown_devices(typed, master)).collect()
    expected = classify_typed(typed, master).where("reason = 'orphan'").select(typed.columns).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected)) and len(found) == 2
