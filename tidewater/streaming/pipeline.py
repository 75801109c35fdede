"""Structured Streaming versions of the warehouse steps.

The source is a stream of landing lines (Parquet files of the landing-line
shape, one or more per landing object) read with ``readStream``; objects that
are not CSV are ignored. Every sink survives a restart from its checkpoint
without losing or repeating lines:

* bronze and quarantine use Spark's file sink, which commits each micro-batch
  exactly once through its metadata log;
* the silver merge and the daily metrics use ``foreachBatch``; a merge keeps
  per key the line latest in (landing_date, source_file, line_no) order, so
  applying a micro-batch twice changes nothing;
* the quality monitor and the hourly metrics write what each micro-batch adds
  under its id, so a replayed batch overwrites its own output, and readers sum
  the parts.

Device lookups work as in the batch jobs: on distinct ids, never line by line,
so a device that sends a large share of the lines costs nothing extra. They
list the device master again for every micro-batch, so a long-running stream
learns of new extracts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import bronze as bronze_ops
from tidewater.operators.master import join_master_as_of, master_versions
from tidewater.operators.metrics import aggregate_readings
from tidewater.operators.merge import known_lines, latest_by_day, unknown_devices, valid_typed
from tidewater.operators.quality import quality_counts
from tidewater.plans.warehouse import PACKED, small_reads
from tidewater.sources.landing import csv_lines
from tidewater.sources.tables import LandingData, is_absent

STREAM_SILVER_KEY = ("device_id", "event_timestamp", "metric_name")
LATE_AFTER = dt.timedelta(hours=48)
#: Lists the warehouse's inputs as they are now.
ReadLanding = Callable[[], LandingData]


def read_line_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines arriving as files under ``path``; only CSV objects' lines pass."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return csv_lines(reader.parquet(path))


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    names = ("bronze", "quarantine", "silver", "gold", "quality", "hourly_parts", "hourly_late",
             "hourly_marks", "staging", "merges")
    out = {n: f"{root}/{n}" for n in names}
    out["checkpoints"] = f"{root}/_checkpoints"
    return out


def _typed_lines(batch: DataFrame) -> DataFrame:
    return bronze_ops.typed_from_lines(batch.where(bronze_ops.malformed_reason(batch).isNull()))


def _valid_lines(batch: DataFrame, master: DataFrame) -> DataFrame:
    """Typed lines of a micro-batch that are well-formed, complete and from a known device."""
    return valid_typed(_typed_lines(batch), master)


def _write_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Store what a micro-batch adds; the same batch delivered again replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


# -- bronze ingest ---------------------------------------------------------------------

def start_bronze_ingest(lines: DataFrame, root: str, extras=("unit", "firmware"),
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Typed bronze rows and quarantined malformed lines, each through an exactly-once file sink."""
    p = _paths(root)
    reason = bronze_ops.malformed_reason(lines)
    extras = [c for c in extras if c in lines.columns]
    good = bronze_ops.to_bronze(lines.where(reason.isNull()), extras, F.lit(None).cast("string"),
                                F.current_timestamp()).drop("batch_id", "ingested_at")
    bad = lines.where(reason.isNotNull()).select(
        "source_file", "line_no", "landing_date", reason.alias("reason"))
    trigger = trigger or {"availableNow": True}
    q1 = (good.writeStream.format("parquet").partitionBy("logical_date")
          .option("checkpointLocation", f"{p['checkpoints']}/bronze").trigger(**trigger).start(p["bronze"]))
    q2 = (bad.writeStream.format("parquet").partitionBy("landing_date")
          .option("checkpointLocation", f"{p['checkpoints']}/quarantine").trigger(**trigger)
          .start(p["quarantine"]))
    return [q1, q2]


def read_bronze_stream_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root)["bronze"])


# -- silver merge and daily metrics -----------------------------------------------------

SILVER_STREAM_SCHEMA = ("device_id string, event_timestamp timestamp_ntz, metric_name string, "
                        "metric_value decimal(38,10), logical_date date, source_file string, line_no bigint, "
                        "event_date date")


#: What a micro-batch is about to write: its staged silver rows and the report dates to refresh.
MERGE_NOTE = "path string, report_dates array<date>"


class SilverMerger:
    """``foreachBatch`` handler: merge a micro-batch into silver, then refresh touched gold dates."""

    def __init__(self, spark: SparkSession, root: str, read_landing: ReadLanding, with_gold: bool = True):
        self.spark = spark
        self.p = _paths(root)
        self.read_landing = read_landing
        self.with_gold = with_gold

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.p[name])
        except AnalysisException as error:
            if not is_absent(error):
                raise
            return self.spark.createDataFrame([], schema)

    def _stage(self, df: DataFrame, tag: str) -> DataFrame:
        path = f"{self.p['staging']}/{tag}-{uuid.uuid4().hex[:12]}"
        df.write.options(**PACKED).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _latest(self, rows: DataFrame, n: int, days: int) -> DataFrame:
        """Per key the row that arrived last, laid out by event date as silver stores them."""
        return latest_by_day(rows, "event_timestamp", STREAM_SILVER_KEY, ("logical_date", "source_file", "line_no"), n, days)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Plan the merge and note it down, then carry it out.

        A batch that is delivered again after a stop finds its note and repeats
        the same writes: silver from the staged rows, and gold for every date
        that gains or loses a reading, which silver itself no longer shows.
        """
        note = f"{self.p['merges']}/batch={batch_id}"
        try:
            planned = self.spark.read.schema(MERGE_NOTE).parquet(note).first()
        except AnalysisException as error:
            if not is_absent(error):
                raise
            planned = None
        if planned is None:
            path, report_dates = self._plan(batch, batch_id)
            (self.spark.createDataFrame([(path, report_dates)], MERGE_NOTE).coalesce(1)
             .write.mode("overwrite").parquet(note))
        else:
            path, report_dates = planned
        staged = self.spark.read.schema(SILVER_STREAM_SCHEMA).parquet(path)
        if staged.take(1):
            # Rows sorted by logical date inside each file let the gold refresh,
            # which reads by logical date, skip row groups.
            with small_reads(self.spark):
                (staged.sortWithinPartitions("event_date", "logical_date")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**PACKED)
                 .partitionBy("event_date").parquet(self.p["silver"]))
        if self.with_gold and report_dates:
            self.refresh_gold(report_dates)

    def _plan(self, batch: DataFrame, batch_id: int) -> tuple[str, list]:
        """Stage the rewritten silver partitions; return their path and the report dates they change."""
        typed = _typed_lines(batch)
        # Stored first, the few unknown devices can be sent to the lines instead of shuffling these.
        unknown = self._stage(unknown_devices(typed, self.read_landing().master), f"unknown-{batch_id}")
        size = typed.agg(F.count("*"), F.count_distinct("landing_date")).first()
        incoming = self._latest(known_lines(typed, unknown).select(
            "device_id", F.col("event_ts").alias("event_timestamp"), "metric_name",
            F.col("value").alias("metric_value"), F.col("landing_date").alias("logical_date"),
            "source_file", "line_no"), *size)
        path = f"{self.p['staging']}/silver-{batch_id}-{uuid.uuid4().hex[:12]}"
        incoming.write.options(**PACKED).parquet(path)
        incoming = self.spark.read.schema(incoming.schema).parquet(path)
        touched = sorted(r[0] for r in incoming.select("event_date").distinct().collect())
        existing = self._read("silver", SILVER_STREAM_SCHEMA).where(F.col("event_date").isin(touched))
        if existing.isEmpty():  # nothing to merge with: the incoming rows are the new partitions
            return path, [r[0] for r in incoming.select("logical_date").distinct().collect()]
        replaced_dates = (existing.join(incoming.select(*STREAM_SILVER_KEY), list(STREAM_SILVER_KEY), "left_semi")
                          .select("logical_date"))
        report_dates = [r[0] for r in incoming.select("logical_date").union(replaced_dates)
                        .distinct().collect()]
        both = existing.unionByName(incoming)
        merged = self._latest(both.drop("event_date"), both.count(), len(touched))
        path = f"{self.p['staging']}/merged-{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.select(*incoming.columns).write.options(**PACKED).parquet(path)
        return path, report_dates

    def refresh_gold(self, dates: list) -> None:
        """Recompute the daily metrics of the given report dates only."""
        silver = self._read("silver", SILVER_STREAM_SCHEMA).where(F.col("logical_date").isin(dates))
        landing = self.read_landing()
        groups = aggregate_readings(silver, "logical_date")
        gold = join_master_as_of(groups, master_versions(landing.master, landing.objects), "report_date")
        present = {r[0] for r in silver.select("logical_date").distinct().collect()}
        if present:
            (gold.hint("rebalance", "report_date").write.mode("overwrite").options(**PACKED)
             .option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(self.p["gold"]))
        for d in dates:
            if d not in present:
                empty = self.spark.createDataFrame([], gold.schema).drop("report_date")
                empty.coalesce(1).write.mode("overwrite").parquet(f"{self.p['gold']}/report_date={d}")


def start_silver_merge(lines: DataFrame, root: str, read_landing: ReadLanding, with_gold: bool = True,
                       trigger: dict | None = None) -> StreamingQuery:
    merger = SilverMerger(lines.sparkSession, root, read_landing, with_gold)
    return (lines.writeStream.foreachBatch(merger)
            .option("checkpointLocation", f"{_paths(root)['checkpoints']}/silver")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_silver_stream_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SILVER_STREAM_SCHEMA).parquet(_paths(root)["silver"]).select(
        "device_id", "event_timestamp", "metric_name", "metric_value", "logical_date")


def read_gold_stream_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root)["gold"]).select(
        "device_id", "metric_name", "report_date", "avg_value", "max_value", "min_value", "reading_count",
        "device_type", "location")


# -- quality monitor ---------------------------------------------------------------------

QUALITY_COUNTS = ("valid_lines", "rejected_lines", "critical_null_lines", "orphan_lines")


def start_quality_monitor(lines: DataFrame, root: str, read_landing: ReadLanding,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running valid and rejected counts per landing date."""
    p = _paths(root)

    def count(batch: DataFrame, batch_id: int) -> None:
        _write_part(quality_counts(batch, read_landing().master), p["quality"], batch_id)

    return (lines.writeStream.foreachBatch(count)
            .option("checkpointLocation", f"{p['checkpoints']}/quality")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_quality_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    parts = spark.read.parquet(_paths(root)["quality"])
    return parts.groupBy("landing_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in QUALITY_COUNTS])


# -- hourly event metrics with a 48-hour lateness bound -------------------------------------

HOURLY_MARK = "landing_date date, max_ts timestamp_ntz, batch_id long"


class HourlyAggregator:
    """``foreachBatch`` handler for per-hour metrics that drop lines more than 48 h behind.

    The watermark of landing date d is the largest reading time of all earlier
    dates minus 48 hours, however the dates are dealt to micro-batches. Lines
    older than it are dropped and counted per date as a side output.
    """

    def __init__(self, spark: SparkSession, root: str, read_landing: ReadLanding):
        self.spark = spark
        self.p = _paths(root)
        self.read_landing = read_landing

    def _earlier_marks(self, batch_id: int) -> dict[dt.date, dt.datetime]:
        """Largest reading time per landing date over all earlier micro-batches."""
        try:
            marks = self.spark.read.schema(HOURLY_MARK).parquet(self.p["hourly_marks"])
        except AnalysisException as error:
            if not is_absent(error):
                raise
            return {}
        latest = marks.where(F.col("batch_id") < batch_id).groupBy("landing_date").agg(F.max("max_ts"))
        return dict(map(tuple, latest.collect()))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = _valid_lines(batch, self.read_landing().master)
        per_date = sorted(lines.groupBy("landing_date").agg(F.max("event_ts").alias("m")).collect())
        seen = self._earlier_marks(batch_id)
        for r in per_date:
            seen[r["landing_date"]] = max(r["m"], seen.get(r["landing_date"], r["m"]))
        marks = [(r["landing_date"], max((m for d, m in seen.items() if d < r["landing_date"]), default=None))
                 for r in per_date]
        marks = [(d, m and m - LATE_AFTER) for d, m in marks]
        wm = self.spark.createDataFrame(marks, "landing_date date, wm timestamp_ntz")
        # One row per landing date of this micro-batch: a bounded, broadcast-sized table.
        j = lines.join(F.broadcast(wm), "landing_date", "left")
        late = F.col("wm").isNotNull() & (F.col("event_ts") < F.col("wm"))
        kept = j.where(~late)
        parts = kept.groupBy(F.col("stripped_id").alias("device_id"), "metric_name",
                             F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("event_hour")).agg(
            F.count("*").alias("readings"), F.sum("value").alias("value_sum"),
            F.count("value").alias("values"), F.max("value").alias("max_value"),
            F.min("value").alias("min_value"))
        dropped = j.groupBy("landing_date").agg(F.count_if(late).alias("dropped_lines"))
        _write_part(parts, self.p["hourly_parts"], batch_id)
        _write_part(dropped, self.p["hourly_late"], batch_id)
        _write_part(self.spark.createDataFrame([(r["landing_date"], r["m"]) for r in per_date],
                                               "landing_date date, max_ts timestamp_ntz"), self.p["hourly_marks"], batch_id)


def start_hourly_metrics(lines: DataFrame, root: str, read_landing: ReadLanding,
                         trigger: dict | None = None) -> StreamingQuery:
    agg = HourlyAggregator(lines.sparkSession, root, read_landing)
    return (lines.writeStream.foreachBatch(agg)
            .option("checkpointLocation", f"{_paths(root)['checkpoints']}/hourly")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_hourly_metrics_result(spark: SparkSession, root: str) -> DataFrame:
    parts = spark.read.parquet(_paths(root)["hourly_parts"])
    g = parts.groupBy("device_id", "metric_name", "event_hour").agg(
        F.sum("readings").cast("bigint").alias("readings"), F.sum("value_sum").alias("_sum"),
        F.sum("values").alias("_n"), F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"))
    avg = F.when(F.col("_n") > 0, (F.col("_sum") / F.col("_n")).cast("double"))
    return g.select("device_id", "metric_name", "event_hour", "readings", avg.alias("avg_value"),
                    "max_value", "min_value")


def read_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Side output: lines dropped as late, per micro-batch and landing date."""
    return spark.read.parquet(_paths(root)["hourly_late"])
