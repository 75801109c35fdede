"""The daily job: extract, master, bronze, quality gate, silver, gold.

One call runs a logical date end to end on a :class:`Warehouse`. Each task
appends its outcome to the run log (SUCCESS or FAILED with a message), and a
failed task stops the later tasks of the date: no CSV object fails extract, a
malformed field fails the strict bronze load, and the null-ratio gate fails
quality, leaving bronze loaded but silver and gold untouched. With no valid
line silver is skipped and gold still runs. Running a date again changes no
row except batch ids and audit times. Any other error, such as a full disk, is
logged as a FAILED task with its message before it stops the job.

Only counts, dates and a few header strings reach the Python process; every
row stays in Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import as_date
from tidewater.functions.decimals import compactly
from tidewater.functions.text import strip_ws
from tidewater.operators import bronze as bronze_ops
from tidewater.operators import merge as merge_ops
from tidewater.operators.landing import extract_objects
from tidewater.operators.master import join_master_as_of, load_device_master, master_versions
from tidewater.operators.metrics import aggregate_readings
from tidewater.operators.quality import CRITICAL_COLUMNS, DEFAULT_THRESHOLD
from tidewater.plans.warehouse import Warehouse
from tidewater.schemas import GOLD, LENGTHS, MASTER, RUN_LOG
from tidewater.sources.landing import MASTER_PREFIX, TELEMETRY_PREFIX, batch_lines, telemetry_csv_objects
from tidewater.sources.tables import LandingData

TASKS = ("extract_s3", "load_master_data", "load_bronze", "validate_dq", "load_silver", "refresh_gold")


@dataclass(frozen=True)
class JobSettings:
    """Settings of the daily job; the prefixes are those of the objects it reads.

    With ``check_lengths`` a date whose valid lines break silver's declared
    lengths fails before anything of it reaches silver.
    """

    dag_id: str = "device_telemetry_daily"
    threshold: float = DEFAULT_THRESHOLD
    critical_columns: tuple = CRITICAL_COLUMNS
    lenient: bool = False
    check_lengths: bool = False
    landing_prefix: str = TELEMETRY_PREFIX
    master_prefix: str = MASTER_PREFIX


@dataclass
class TaskOutcome:
    task_id: str
    logical_date: dt.date
    started_at: dt.datetime
    finished_at: dt.datetime
    rows_processed: int = 0
    rows_rejected: int = 0
    status: str = "SUCCESS"
    error_message: str | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    @property
    def ok(self) -> bool:
        return self.status == "SUCCESS"


#: Start of the message of a task that an unexpected error stopped; such a date is not finished.
UNEXPECTED = "unexpected: "


def unexpected(error: Exception) -> str:
    return f"{UNEXPECTED}{type(error).__name__}: {error}"


def logs_errors(task: str) -> Callable:
    """Log an error that escapes a task as its FAILED outcome, then let it stop the job."""
    def wrap(run: Callable) -> Callable:
        @wraps(run)
        def logged(job: DailyJob, date, *args, **kwargs):
            started = utcnow()
            try:
                return run(job, date, *args, **kwargs)
            except Exception as error:
                job._outcome(task, as_date(date), started, error=unexpected(error))
                raise
        return logged
    return wrap


def too_long(device_id: str = "device_id", metric_name: str = "metric_name") -> F.Column:
    """Whether a line breaks silver's declared lengths."""
    return F.coalesce((F.char_length(device_id) > LENGTHS["device_id"]) | (F.char_length(metric_name) > LENGTHS["metric_name"]), F.lit(False))


def length_error(n: int, d: dt.date) -> str:
    return f"silver: {n} valid line(s) over the declared length on {d}"


def utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_log_frame(spark: SparkSession, dag_id: str, outcomes: list[TaskOutcome]) -> DataFrame:
    """Run-log rows for a handful of task outcomes; duration is finished minus started."""
    created = utcnow()
    rows = [(o.run_id, dag_id, o.task_id, o.started_at, o.finished_at, None, int(o.rows_processed),
             int(o.rows_rejected), o.status, o.error_message, created, o.logical_date) for o in outcomes]
    df = spark.createDataFrame(rows, RUN_LOG)
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    return df.withColumn("duration_seconds",
                         (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,10)"))


class DailyJob:
    """Runs the daily tasks of one logical date against a warehouse."""

    def __init__(self, warehouse: Warehouse, landing: LandingData, settings: JobSettings | None = None):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.landing = landing
        self.settings = settings or JobSettings()
        self.outcomes: list[TaskOutcome] = []
        self._valid: DataFrame | None = None
        self._batch_id: str | None = None

    # -- bookkeeping ---------------------------------------------------------------

    def _log(self, outcome: TaskOutcome) -> TaskOutcome:
        self.wh.append(run_log_frame(self.spark, self.settings.dag_id, [outcome]), "runs", small=True)
        self.outcomes.append(outcome)
        return outcome

    def _outcome(self, task: str, date: dt.date, started: dt.datetime, processed: int = 0,
                 rejected: int = 0, error: str | None = None) -> TaskOutcome:
        return self._log(TaskOutcome(task, date, started, utcnow(), processed, rejected,
                                     "FAILED" if error else "SUCCESS", error))

    # -- tasks -----------------------------------------------------------------------

    @logs_errors("extract_s3")
    def extract(self, date) -> tuple[TaskOutcome, DataFrame]:
        """List the date's CSV objects; no object fails the task."""
        d, started = as_date(date), utcnow()
        objects = extract_objects(self.landing.objects, d, self.settings.landing_prefix)
        n = objects.count()
        if n == 0:
            return self._outcome("extract_s3", d, started,
                                 error=f"extract: 0 csv objects under {self.settings.landing_prefix}{d}/"), objects
        return self._outcome("extract_s3", d, started, processed=n), objects

    @logs_errors("load_master_data")
    def load_master(self, date) -> TaskOutcome:
        """Upsert every extract delivered up to the date into the current device table."""
        d, started = as_date(date), utcnow()
        extracts = self.landing.master.where(F.col("delivered_on") <= F.lit(d))
        latest = extracts.agg(F.max("delivered_on")).first()[0]
        if latest is None:
            return self._outcome("load_master_data", d, started,
                                 error=f"master: no device extract delivered on or before {d}")
        rows_latest = extracts.where(F.col("delivered_on") == F.lit(latest)).count()
        batch = load_device_master(self.landing.master, self.landing.objects, d) \
            .withColumn("processed_at", F.lit(utcnow()).cast("timestamp_ntz"))
        merged = merge_ops.upsert(self.wh.read("master"), batch.select(*MASTER.fieldNames()), ("device_id",))
        self.wh.overwrite(self.wh.merge_source(merged, "master", "master"), "master")
        return self._outcome("load_master_data", d, started, processed=rows_latest)

    def _batch(self, d: dt.date) -> DataFrame:
        return batch_lines(self.landing.lines, d)

    def _headers(self, d: dt.date) -> list[str] | None:
        objs = telemetry_csv_objects(self.landing.objects, self.settings.landing_prefix).where(F.col("landing_date") == F.lit(d))
        files = self._batch(d).select(F.col("source_file").alias("path")).distinct()
        headers = objs.join(files, "path", "left_semi").select("header").distinct().collect()
        values = [r[0] for r in headers if r[0] is not None]
        return values or None

    @logs_errors("load_bronze")
    def load_bronze(self, date, lenient: bool | None = None) -> TaskOutcome:
        """Replace bronze's partition for the date with the batch, typed, with lineage."""
        d, started = as_date(date), utcnow()
        lenient = self.settings.lenient if lenient is None else lenient
        batch = self._batch(d)
        reason = bronze_ops.malformed_reason(batch)
        stats = batch.agg(F.count("*").alias("n"), F.count_if(reason.isNotNull()).alias("bad")).first()
        self._batch_id = str(uuid.uuid4())
        if stats["bad"] and not lenient:
            return self._outcome("load_bronze", d, started,
                                 error=f"bronze: {stats['bad']} malformed timestamp or value field(s) on {d}")
        if stats["n"] == 0:
            return self._outcome("load_bronze", d, started)
        extras = bronze_ops.extra_columns(batch, self._headers(d))
        good = batch.where(reason.isNull()) if stats["bad"] else batch
        rows = bronze_ops.to_bronze(good, extras, F.lit(self._batch_id), F.lit(utcnow()), F.lit(d))
        if stats["bad"]:
            bad = batch.where(reason.isNotNull()).select(
                "source_file", "line_no", "device_id", "event_timestamp", "metric_name", "metric_value",
                reason.alias("reason"), F.lit(self._batch_id).alias("batch_id"), "landing_date")
            self.wh.replace_partitions(bad, "malformed")
        else:
            self._clear("malformed", d)
        if stats["n"] > stats["bad"]:
            self.wh.replace_partitions(rows, "bronze", cluster=False)
        else:
            self._clear("bronze", d)
        return self._outcome("load_bronze", d, started, processed=stats["n"] - stats["bad"],
                             rejected=stats["bad"])

    def _clear(self, table: str, d: dt.date) -> None:
        """Empty the date's partition if an earlier run left rows there."""
        if not self.wh.read_partition(table, d).isEmpty():
            self.wh.clear_partitions(table, [d])

    def classify(self, date) -> DataFrame:
        """The date's bronze rows with status and reason against the master as of the date."""
        d = as_date(date)
        rows = self.wh.read("bronze").where(F.col("logical_date") == F.lit(d))
        master = self.landing.master.where(F.col("delivered_on") <= F.lit(d))
        return merge_ops.classify_typed(bronze_ops.typed_from_bronze(rows, self.settings.critical_columns), master)

    @logs_errors("validate_dq")
    def validate(self, date, typed: DataFrame | None = None) -> tuple[TaskOutcome, DataFrame | None]:
        """Null-ratio gate and orphan check; on success the classified lines are kept.

        The batch is the date's bronze rows, or ``typed`` lines when given.
        """
        d, started = as_date(date), utcnow()
        if typed is None:
            if self._batch(d).isEmpty():  # bronze may still hold the date's earlier load
                return self._outcome("validate_dq", d, started, error=f"quality: empty batch for {d}"), None
            classified = self.classify(d)
        else:
            master = self.landing.master.where(F.col("delivered_on") <= F.lit(d))
            classified = merge_ops.classify_typed(typed, master)
        classified = self.wh.stage(classified, "classified")
        stats = classified.agg(
            F.count("*").alias("n"),
            F.count_if(F.col("reason") == "critical_null").alias("critical"),
            F.count_if(F.col("status") == "valid").alias("valid")).first()
        n, critical, valid = stats["n"], stats["critical"], stats["valid"]
        if n == 0:
            return self._outcome("validate_dq", d, started, error=f"quality: empty batch for {d}"), None
        ratio = critical / n
        if ratio > self.settings.threshold:
            return self._outcome("validate_dq", d, started, rejected=critical,
                                 error=f"quality: null ratio {ratio:.4f} above {self.settings.threshold}"
                                       f" on {d}"), None
        self._valid = classified.where(F.col("status") == "valid")
        return self._outcome("validate_dq", d, started, processed=valid, rejected=n - valid), classified

    @logs_errors("load_silver")
    def upsert_silver(self, date) -> tuple[TaskOutcome, DataFrame | None]:
        """Merge the date's valid lines into silver; skipped when none is valid."""
        d, started = as_date(date), utcnow()
        valid = self._valid if self._valid is not None else \
            self.classify(d).where(F.col("status") == "valid")
        counts = valid.agg(F.count("*").alias("n"), F.count_if(too_long()).alias("long")).first()
        n = counts["n"]
        if n == 0:
            return self._outcome("load_silver", d, started), None
        if self.settings.check_lengths and counts["long"]:
            return self._outcome("load_silver", d, started, error=length_error(counts["long"], d)), None
        rows = merge_ops.to_silver(merge_ops.day_winners(valid), F.lit(utcnow()))
        staged_rows = self.wh.stage(rows, "silver-batch")
        self.wh.finish_silver()
        self.wh.replace_silver(merge_ops.merge_silver(self.wh.read("silver"), staged_rows), staged_rows)
        return self._outcome("load_silver", d, started, processed=n), staged_rows

    @logs_errors("refresh_gold")
    def refresh_gold(self, date) -> TaskOutcome:
        """Replace gold's partition for the date from silver rows dated D; empty clears it."""
        d, started = as_date(date), utcnow()
        self.wh.finish_silver()
        rows = self.wh.silver_of([d])
        gold = gold_from_silver(rows, master_versions(self.landing.master, self.landing.objects),
                                F.lit(utcnow()))
        written = Observation("gold")
        self.wh.replace_partitions(gold.observe(written, F.count(F.lit(1)).alias("rows")), "gold")
        n = written.get["rows"]
        if n == 0:
            self.wh.clear_partitions("gold", [d])
        return self._outcome("refresh_gold", d, started, processed=n)

    def run(self, date) -> list[TaskOutcome]:
        """All tasks of the date in order; a failure stops the later tasks."""
        d = as_date(date)
        self.outcomes = []
        ext, _ = self.extract(d)
        master = self.load_master(d)
        if not (ext.ok and master.ok):
            return self.outcomes
        if not self.load_bronze(d).ok:
            return self.outcomes
        gate, _ = self.validate(d)
        if not gate.ok:
            return self.outcomes
        if self.upsert_silver(d)[0].ok:
            self.refresh_gold(d)
        return self.outcomes


def gold_from_silver(silver_rows: DataFrame, versions: DataFrame, refreshed_at) -> DataFrame:
    """Gold rows from silver rows: stats per device, metric and logical date, master as of that date."""
    groups = aggregate_readings(silver_rows, "logical_date")
    enriched = join_master_as_of(groups, versions, "report_date")
    return enriched.select(*[c for c in GOLD.fieldNames() if c != "refreshed_at"],
                           refreshed_at.cast("timestamp_ntz").alias("refreshed_at")) \
                   .select(*GOLD.fieldNames())


def _beside_device(readings: DataFrame) -> DataFrame:
    """The columns that gold needs, with the readings of a device in one task."""
    rows = readings.select("device_id", "metric_name", "logical_date", "metric_value")
    return compactly(rows, "metric_value", lambda sent: sent.repartition("device_id"))


def gold_by_device(silver_rows: DataFrame, versions: DataFrame, refreshed_at, busy: Collection[str] = ()) -> DataFrame:
    """The rows of :func:`gold_from_silver` for many dates, with one shuffle by device for the stats and the master.

    The ``busy`` devices (ids without surrounding white space) have too many
    readings for one task; their stats are combined before they are shuffled.
    """
    if not busy:
        return gold_from_silver(_beside_device(silver_rows), versions, refreshed_at)
    many = F.coalesce(strip_ws("device_id").isin(list(busy)), F.lit(False))
    return gold_from_silver(_beside_device(silver_rows.where(~many)), versions, refreshed_at).union(
        gold_from_silver(silver_rows.where(many), versions, refreshed_at))
