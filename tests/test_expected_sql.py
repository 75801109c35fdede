"""Each job with expected-result SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

from tidewater.plans import jobs
from tidewater.streaming import jobs as stream_jobs

LIBRARY = Path(jobs.__file__).resolve().parents[1]
SQL_FILES = sorted(LIBRARY.glob("*/*.sql"))
ORDERED = {"gold_report", "bronze_rows_per_date", "latest_runs"}
# SQL that states a job's result apart from its audit columns: file -> [(job, columns left out)].
SUBSETS = {
    "backfill_gold": [("backfill_range", ["refreshed_at"])],
    "backfill_silver": [("silver_state_after_range", ["batch_id", "processed_at"])],
    "bronze_day": [("load_bronze_day", ["batch_id", "ingested_at"])],
    "bronze_day_lenient": [("load_bronze_day_lenient", ["batch_id", "ingested_at"])],
    "silver_day_merge": [("upsert_silver_day", ["batch_id", "processed_at"])],
    "gold_day": [("run_day", ["refreshed_at"]), ("refresh_gold_day", ["refreshed_at"])],
    "backfill_run_log_counts": [("backfill_run_log", ["run_id", "started_at", "finished_at", "duration_seconds"])],
}
TABLES = ("telemetry_raw", "device_master", "landing_files", "run_log")


def canon(x):
    if x is None:
        return None
    if isinstance(x, float):
        return "nan" if math.isnan(x) else f"{x:.9g}"
    if isinstance(x, dt.datetime):
        return x.isoformat(sep=" ")
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, decimal.Decimal):
        return format(x.normalize(), "f") if x != 0 else "0"
    return str(x)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_expected_sql(spark, folder, duck, sql_file):
    rel = duck.sql(sql_file.read_text())
    want = [tuple(canon(v) for v in r) for r in rel.fetchall()]
    for name, audit in SUBSETS.get(sql_file.stem, [(sql_file.stem, [])]):
        df = getattr(stream_jobs if name.startswith("stream_") else jobs, name)(spark, folder).drop(*audit)
        got = [tuple(canon(v) for v in r) for r in df.collect()]
        assert rel.columns == df.columns
        assert collections.Counter(got) == collections.Counter(want)
        if sql_file.stem in ORDERED:
            assert got == want
