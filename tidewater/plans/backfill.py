"""Backfill of a date range as one set-based Spark job.

Running the daily job date by date would scan, shuffle and write once per
date. Instead the range is planned at once:

1. A per-date outcome table (one row per date: objects, master rows, lines,
   malformed and critical-null lines, valid and rejected lines) decides every
   task's verdict exactly as the daily job would.
2. Bronze: the batches of all loadable dates are typed and written in one
   dynamic partition overwrite.
3. Silver: the valid lines of every date whose gate passed are deduplicated
   per date and key (stored once, reused below), merged across dates so the
   latest date wins, and merged into stored silver; only event dates of
   the lines and of the range's stored readings are rewritten.
4. Gold: for each gated date D, silver *as of D* is D's own winners plus any
   stored row dated D whose key no earlier date of the range rewrote, so the
   result equals date-by-date runs, including stale earlier dates (a reading
   re-sent later counts on both dates).
5. The run log receives one row per task and date that ran.

Run-log rows are appended only after the writes they describe, so a backfill
stopped part-way can resume from the run log (:func:`resume_backfill`): every
write is a partition replacement or a key merge, so repeating a stage adds
nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import check_range, date_range
from tidewater.operators import bronze as bronze_ops
from tidewater.operators import merge as merge_ops
from tidewater.operators.landing import objects_per_date
from tidewater.operators.master import load_device_master, master_versions
from tidewater.functions.text import strip_ws
from tidewater.operators.quality import critical_null, first_delivery, known_devices, orphan_flag
from tidewater.plans.daily import (
    UNEXPECTED, JobSettings, TaskOutcome, gold_by_device, length_error, run_log_frame, too_long, unexpected, utcnow,
)
from tidewater.plans.warehouse import Warehouse, literal_in, small_reads
from tidewater.schemas import MASTER
from tidewater.sources.landing import csv_lines, telemetry_csv_objects
from tidewater.sources.tables import LandingData


def stable_uuid(token: str, date_col: Column) -> Column:
    """A UUID-formatted id of a run's token (32 hex digits) and the number of a date's day (same on every task retry)."""
    run = "-".join((token[:8], token[8:12], token[12:16], token[16:20], ""))
    return F.concat(F.lit(run), F.lpad(F.lower(F.hex(F.unix_date(date_col) + F.lit(1 << 40))), 12, "0"))


class Backfill:
    """Runs the daily job for every date of ``[start, end]``, or only its ``chosen`` dates, in one pass."""

    def __init__(self, warehouse: Warehouse | None, landing: LandingData, start, end,
                 settings: JobSettings | None = None, chosen: list[dt.date] | None = None):
        self.wh = warehouse
        self.spark = warehouse.spark if warehouse is not None else landing.lines.sparkSession
        self.landing = landing
        self.start, self.end = check_range(start, end)
        self.settings = settings or JobSettings()
        self.chosen = chosen
        self.token = uuid.uuid4().hex
        self.plan: list[dict] | None = None
        self.outcomes: list[TaskOutcome] = []
        self._winners: DataFrame | None = None

    @classmethod
    def planner(cls, landing: LandingData, start, end, settings: JobSettings | None = None) -> "Backfill":
        """A backfill that only plans: the per-date verdicts, without a warehouse."""
        bf = cls(None, landing, start, end, settings)
        bf.make_plan()
        return bf

    # -- planning ----------------------------------------------------------------------

    def _range_lines(self) -> DataFrame:
        lines = csv_lines(self.landing.lines).where(
            F.col("landing_date").between(F.lit(self.start), F.lit(self.end)))
        return lines if self.chosen is None else lines.where(literal_in("landing_date", self.chosen))

    def date_table(self) -> DataFrame:
        """One row per date of the range with everything the task verdicts need."""
        spark = self.spark
        dates = date_range(spark, self.start, self.end)
        if self.chosen is not None:
            dates = dates.where(literal_in("logical_date", self.chosen))
        objs = objects_per_date(self.landing.objects, self.settings.landing_prefix).withColumnRenamed("landing_date", "logical_date")
        deliveries = self.landing.master.groupBy("delivered_on").agg(F.count("*").alias("rows"))
        # Dates and deliveries on one small timeline: the latest delivery on or
        # before each date gives the master task's row count.
        timeline = (dates.select(F.col("logical_date").alias("d"), F.lit(1).alias("is_date"),
                                 F.lit(None).cast("bigint").alias("rows"))
                    .unionByName(deliveries.select(F.col("delivered_on").alias("d"), F.lit(0).alias("is_date"),
                                                   "rows")))
        w = Window.orderBy("d", "is_date").rowsBetween(Window.unboundedPreceding, 0)
        master_rows = (timeline.withColumn("master_rows", F.last("rows", ignorenulls=True).over(w))
                       .where(F.col("is_date") == 1)
                       .select(F.col("d").alias("logical_date"), "master_rows"))
        lines = self._range_lines()
        reason = bronze_ops.malformed_reason(lines)
        busy = F.when(F.col("n") > merge_ops.ROWS_PER_PART, F.col("stripped_id"))
        # One pass over the lines: counts per (date, stripped id, critical),
        # then the orphan lookup on those groups only.
        grouped = lines.groupBy("landing_date", strip_ws("device_id").alias("stripped_id"),
                                critical_null(lines, self.settings.critical_columns).alias("critical_null")) \
            .agg(F.count("*").alias("n"), F.count_if(reason.isNotNull()).alias("bad"), F.count_if(too_long()).alias("long"))
        known = known_devices(self.landing.master).withColumnRenamed("device_id", "_kid")
        orphan = orphan_flag(F.col("landing_date"), F.col("known_since"), first_delivery(self.landing.master),
                             F.col("critical_null"))
        g = grouped.join(known, grouped["stripped_id"] == known["_kid"], "left").withColumn("orphan", orphan)
        stats = g.groupBy(F.col("landing_date").alias("logical_date")).agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.sum("bad").cast("bigint").alias("malformed"),
            F.sum(F.when(F.col("critical_null"), F.col("n")).otherwise(0)).cast("bigint").alias("critical"),
            F.sum(F.when(~F.col("critical_null") & ~F.col("orphan"), F.col("n")).otherwise(0))
             .cast("bigint").alias("valid_lines"),
            F.sum(F.when(~F.col("critical_null") & ~F.col("orphan"), F.col("long")).otherwise(0)).cast("bigint").alias("long_lines"),
            F.collect_set(busy).alias("busy_devices"))
        stats = stats.withColumn("rejected_lines", F.col("lines") - F.col("valid_lines"))
        return (dates.join(objs, "logical_date", "left").join(master_rows, "logical_date", "left")
                     .join(stats, "logical_date", "left")
                     .fillna(0, ["csv_objects", "master_rows", "lines", "malformed", "critical",
                                 "valid_lines", "rejected_lines", "long_lines"]))

    def make_plan(self) -> list[dict]:
        """Collect the per-date table (one row per date) and decide each task's verdict."""
        thr = self.settings.threshold
        plan = []
        for r in sorted(self.date_table().collect(), key=lambda r: r["logical_date"]):
            p = r.asDict()
            p["extract_ok"] = p["csv_objects"] > 0
            p["master_ok"] = p["master_rows"] > 0
            p["bronze_run"] = p["extract_ok"] and p["master_ok"]
            p["bronze_ok"] = p["bronze_run"] and p["malformed"] == 0
            p["gate_ok"] = p["bronze_ok"] and p["lines"] > 0 and p["critical"] / p["lines"] <= thr
            p["silver_ok"] = p["gate_ok"] and not (self.settings.check_lengths and p["long_lines"])
            plan.append(p)
        self.plan = plan
        return plan

    def dates(self, flag: str) -> list[dt.date]:
        return [p["logical_date"] for p in self.plan if p[flag]]

    # -- stages ---------------------------------------------------------------------------

    def log_outcomes(self, outcomes: list[TaskOutcome]) -> None:
        """Append the outcomes of one stage to the run log."""
        if outcomes:
            self.wh.append(run_log_frame(self.spark, self.settings.dag_id, outcomes), "runs", small=True)
            self.outcomes.extend(outcomes)

    def write_master(self) -> None:
        """The current device table after the range's last date with an extract."""
        last = max([p["logical_date"] for p in self.plan if p["master_ok"]], default=None)
        if last is None:
            return
        batch = load_device_master(self.landing.master, self.landing.objects, last) \
            .withColumn("processed_at", F.lit(utcnow()).cast("timestamp_ntz"))
        merged = merge_ops.upsert(self.wh.read("master"), batch.select(*MASTER.fieldNames()), ("device_id",))
        self.wh.overwrite(self.wh.merge_source(merged, "master", "master"), "master")

    def start_outcomes(self, started: dt.datetime) -> list[TaskOutcome]:
        done = utcnow()
        out = []
        for p in self.plan:
            d = p["logical_date"]
            out.append(TaskOutcome("extract_s3", d, started, done, p["csv_objects"], 0,
                                   "SUCCESS" if p["extract_ok"] else "FAILED",
                                   None if p["extract_ok"] else f"extract: 0 csv objects under {self.settings.landing_prefix}{d}/"))
            out.append(TaskOutcome("load_master_data", d, started, done, p["master_rows"], 0,
                                   "SUCCESS" if p["master_ok"] else "FAILED",
                                   None if p["master_ok"] else f"master: no device extract on or before {d}"))
        return out

    def write_bronze(self) -> None:
        dates = [p["logical_date"] for p in self.plan if p["bronze_ok"] and p["lines"] > 0]
        if not dates:
            return
        lines = self._range_lines().where(literal_in("landing_date", dates))
        files = lines.select(F.col("source_file").alias("path")).distinct()
        headers = [r[0] for r in telemetry_csv_objects(self.landing.objects, self.settings.landing_prefix).join(files, "path", "left_semi")
                   .select("header").distinct().collect()]
        extras = bronze_ops.extra_columns(lines, [h for h in headers if h] or None)
        rows = bronze_ops.to_bronze(lines, extras, stable_uuid(self.token, F.col("landing_date")),
                                    F.lit(utcnow()))
        with small_reads(self.spark):
            self.wh.replace_partitions(rows, "bronze", cluster=False)

    def bronze_outcomes(self, started: dt.datetime) -> list[TaskOutcome]:
        done = utcnow()
        out = []
        for p in self.plan:
            if not p["bronze_run"]:
                continue
            d = p["logical_date"]
            if p["bronze_ok"]:
                out.append(TaskOutcome("load_bronze", d, started, done, p["lines"]))
            else:
                out.append(TaskOutcome("load_bronze", d, started, done, 0, 0, "FAILED",
                                       f"bronze: {p['malformed']} malformed timestamp or value field(s) on {d}"))
        return out

    def write_silver(self) -> None:
        """Deduplicate the gated dates' valid lines and merge them into stored silver, both after one shuffle."""
        gated = self.dates("silver_ok")
        if not gated:
            self._winners = None
            return
        rows = self.wh.read("bronze").where(literal_in("logical_date", gated))
        typed = bronze_ops.typed_from_bronze(rows, self.settings.critical_columns)
        # Stored first, the few unknown devices can be sent to the lines instead of shuffling these.
        unknown = self.wh.stage(merge_ops.unknown_devices(typed, self.landing.master), "unknown-devices")
        valid = merge_ops.known_lines(typed, unknown)
        n = sum(p["valid_lines"] for p in self.plan if p["silver_ok"])
        self.wh.finish_silver()
        had_silver = self.wh.exists("silver")
        if had_silver:
            written = [r[0] for r in valid.select(F.to_date("event_ts")).distinct().collect()]
            stored = self.wh.silver_on(written, gated)
            winners = merge_ops.range_winners(valid, n + stored.count(), max(len(gated), len(written)), stored, gated)
        else:
            winners = merge_ops.range_winners(valid, n, len(gated))
        self._winners = winners = self.wh.stage(winners, "winners")
        final = merge_ops.to_silver(winners.where("current"), F.lit(utcnow()), stable_uuid(self.token, F.col("landing_date")), had_silver)
        with small_reads(self.spark):
            self.wh.replace_silver(final, winners.select("event_date", F.col("landing_date").alias("logical_date")), cluster=False)

    def silver_outcomes(self, started: dt.datetime) -> list[TaskOutcome]:
        done = utcnow()
        out = []
        thr = self.settings.threshold
        for p in self.plan:
            if not p["bronze_ok"]:
                continue
            d = p["logical_date"]
            if p["lines"] == 0:
                out.append(TaskOutcome("validate_dq", d, started, done, 0, 0, "FAILED",
                                       f"quality: empty batch for {d}"))
            elif not p["gate_ok"]:
                ratio = p["critical"] / p["lines"]
                out.append(TaskOutcome("validate_dq", d, started, done, 0, p["critical"], "FAILED",
                                       f"quality: null ratio {ratio:.4f} above {thr} on {d}"))
            else:
                out.append(TaskOutcome("validate_dq", d, started, done, p["valid_lines"], p["rejected_lines"]))
                out.append(TaskOutcome("load_silver", d, started, done, p["valid_lines"]) if p["silver_ok"] else TaskOutcome(
                    "load_silver", d, started, done, 0, 0, "FAILED", length_error(p["long_lines"], d)))
        return out

    def write_gold(self) -> dict:
        """Rebuild gold for every gated date; returns gold rows per date."""
        gated = self.dates("silver_ok")
        if not gated:
            return {}
        readings = self._winners.where("counted").select(
            "device_id", "metric_name", F.col("landing_date").alias("logical_date"), F.col("value").alias("metric_value"))
        busy = {d for p in self.plan for d in p["busy_devices"] or ()}
        gold = gold_by_device(readings, master_versions(self.landing.master, self.landing.objects), F.lit(utcnow()), busy)
        # The dates come from the new readings, not the table: a date whose new
        # result is empty must be cleared even if it held rows before.
        present = [r[0] for r in readings.select("logical_date").distinct().collect()]
        counts = {}
        if present:
            self.wh.replace_partitions(gold, "gold")
            stored = self.wh.read("gold").where(literal_in("report_date", present))
            counts = {r[0]: r[1] for r in stored.groupBy("report_date").count().collect()}
        empty = [d for d in gated if d not in counts]
        if empty:
            self.wh.clear_partitions("gold", empty)
        return counts

    def gold_outcomes(self, started: dt.datetime, counts: dict) -> list[TaskOutcome]:
        done = utcnow()
        return [TaskOutcome("refresh_gold", d, started, done, counts.get(d, 0)) for d in self.dates("silver_ok")]

    @contextmanager
    def logged(self, task: str, flag: str) -> Iterator[dt.datetime]:
        """Log an error of a stage as FAILED for every date that it was working on, then let it stop the backfill."""
        started = utcnow()
        try:
            yield started
        except Exception as error:
            self.log_outcomes([TaskOutcome(task, d, started, utcnow(), 0, 0, "FAILED", unexpected(error)) for d in self.dates(flag)])
            raise

    def run(self) -> list[TaskOutcome]:
        """Plan, then bronze, silver and gold; run-log rows follow the writes they describe.

        Extract, master and bronze rows are appended after the bronze write,
        quality, silver and gold rows after the gold write, so the run log never
        shows a date as finished before its tables are.
        """
        t = utcnow()
        self.make_plan()
        with self.logged("load_master_data", "master_ok"):
            self.write_master()
        first = self.start_outcomes(t)
        with self.logged("load_bronze", "bronze_ok") as t:
            self.write_bronze()
        self.log_outcomes(first + self.bronze_outcomes(t))
        with self.logged("load_silver", "silver_ok") as t:
            self.write_silver()
        quality = self.silver_outcomes(t)
        with self.logged("refresh_gold", "silver_ok") as t:
            counts = self.write_gold()
        self.log_outcomes(quality + self.gold_outcomes(t, counts))
        return self.outcomes


PLAN_COLUMNS = ("logical_date", "csv_objects", "master_rows", "lines", "malformed", "critical",
                "valid_lines", "rejected_lines", "extract_ok", "master_ok", "bronze_ok", "gate_ok")


def backfill_plan_frame(bf: Backfill) -> DataFrame:
    """The planned per-date verdicts of a backfill as a DataFrame (one row per date)."""
    rows = [tuple(p[c] for c in PLAN_COLUMNS) for p in bf.plan]
    schema = ("logical_date date, csv_objects bigint, master_rows bigint, lines bigint, malformed bigint, "
              "critical bigint, valid_lines bigint, rejected_lines bigint, extract_ok boolean, "
              "master_ok boolean, bronze_ok boolean, gate_ok boolean")
    return bf.spark.createDataFrame(rows, schema)


def backfill(warehouse: Warehouse, landing: LandingData, start, end,
             settings: JobSettings | None = None) -> list[TaskOutcome]:
    """Run the daily job for every date of the range, oldest first, in one pass."""
    return Backfill(warehouse, landing, start, end, settings).run()


def finished_dates(warehouse: Warehouse, dag_id: str, start, end) -> list[dt.date]:
    """Dates whose run log shows a final outcome: gold refreshed, or a task failed on the date's own data."""
    s, e = check_range(start, end)
    runs = warehouse.read("runs").where((F.col("dag_id") == dag_id)
                                        & F.col("logical_date").between(F.lit(s), F.lit(e)))
    done = runs.where(((F.col("task_id") == "refresh_gold") & (F.col("status") == "SUCCESS"))
                      | ((F.col("status") == "FAILED") & ~F.coalesce(F.startswith("error_message", F.lit(UNEXPECTED)), F.lit(False))))
    return sorted(r[0] for r in done.select("logical_date").distinct().collect())


def resume_backfill(warehouse: Warehouse, landing: LandingData, start, end,
                    settings: JobSettings | None = None) -> list[TaskOutcome]:
    """Continue a stopped backfill from the first date its run log does not show as finished."""
    settings = settings or JobSettings()
    s, e = check_range(start, end)
    done = set(finished_dates(warehouse, settings.dag_id, s, e))
    day, first_open = s, None
    while day <= e:
        if day not in done:
            first_open = day
            break
        day += dt.timedelta(days=1)
    if first_open is None:
        return []
    return Backfill(warehouse, landing, first_open, e, settings).run()
