"""Device lookups in silver. All readings are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans.warehouse import Warehouse
from tidewater.schemas import SILVER, SILVER_SORT


def rows_read(df):
    """Rows that the scan of ``df`` hands on, once it has run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_absent_devices_read_no_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    # Even numbers only, each device once: neither value ranges nor a dictionary rule an odd one out.
    known = {"device_id": F.format_string("D-%08d", F.col("id") * 2), "metric_name": F.lit("temp"),
             "logical_date": F.lit("2025-03-01"), "event_date": F.lit("2025-03-01"), "event_timestamp": F.lit("2025-03-01 08:00:00")}
    readings = spark.range(20_000).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SILVER])
    wh.replace_partitions(readings, "silver", sort_by=SILVER_SORT)
    silver = wh.read("silver")
    absent = [rows_read(silver.where(F.col("device_id") == f"D-{n:08d}")) for n in range(10_001, 10_041, 2)]
    assert absent.count(0) >= 18  # a Bloom filter errs in about one search of a hundred
    found = silver.where("device_id = 'D-00010000'")
    assert rows_read(found) > 0 and found.count() == 1
