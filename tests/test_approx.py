"""Approximate jobs against exact brute-force answers and their error bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from tidewater.plans import jobs
from tidewater.sources.tables import read_landing, read_run_log


def within_rank(values: list, estimate, q: float) -> bool:
    """The estimate is a value whose rank span comes within 1% of n from ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_task_duration_quantiles_within_rank_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    runs = read_run_log(spark, folder).where((F.col("status") == "SUCCESS") & F.col("duration_seconds").isNotNull())
    pdf = runs.select("task_id", F.col("duration_seconds").cast("double").alias("v")).toPandas()
    groups = {k: sorted(g["v"]) for k, g in pdf.groupby("task_id")}
    for r in jobs.approx_task_duration_quantiles(spark, folder).collect():
        values = groups[r.task_id]
        n = len(values)
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            lo = values[min(n, max(1, math.ceil(math.ceil(q * n) - 0.01 * n))) - 1]
            hi = values[min(n, max(1, math.floor(math.ceil(q * n) + 0.01 * n))) - 1]
            assert lo <= est <= hi
