"""Named jobs over a folder of input tables.

Each function takes ``(spark, folder)`` -- a folder holding the Parquet input
tables (landing lines, landing listing, master lines, run log) -- applies the
job's default parameters and returns a DataFrame. They are the entry points a
scheduler or an analyst calls; the work itself lives in the operators and in
:mod:`tidewater.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import landing, master, metrics, quality, readings, runlog
from tidewater.functions.dates import as_date
from tidewater.operators.bronze import typed_from_lines
from tidewater.operators.master import master_versions
from tidewater.operators.reconciliation import reconcile_layers
from tidewater.operators import history
from tidewater.plans import late_repairs, repair
from tidewater.plans.backfill import Backfill, backfill, backfill_plan_frame
from tidewater.plans import comparison
from tidewater.plans.daily import DailyJob, JobSettings
from tidewater.plans.named_tables import publish, table_summary
from tidewater.plans.warehouse import Warehouse
from tidewater.schemas import SILVER
from tidewater.session import new_work_dir
from tidewater.sources.landing import batch_lines
from tidewater.sources.csv_objects import compare_objects, landing_from_objects
from tidewater.sources.tables import CONTENT_TABLE, LINES_TABLE, read_landing, read_run_log, read_table

DEFAULT_DATE = "2025-03-22"
DEFAULT_START = "2025-02-01"
DEFAULT_END = "2025-04-01"


def daily_device_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date, device and metric: stats of valid deduplicated readings (no writes)."""
    d = read_landing(spark, folder)
    return metrics.daily_device_metrics(d.lines, d.master, d.objects)


# -- Quality and landing checks (read-only) ----------------------------------------

def _landing(spark, folder):
    return read_landing(spark, folder)


def null_ratio_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date: critical-null share and the 5% gate verdict."""
    return quality.null_ratio_gate(_landing(spark, folder).lines, quality.DEFAULT_THRESHOLD)


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date: valid and rejected lines by reason, gate not applied."""
    d = _landing(spark, folder)
    return quality.quality_counts(d.lines, d.master)


def orphan_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device ids sending readings the master does not know."""
    d = _landing(spark, folder)
    return quality.orphan_devices(d.lines, d.master)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of silver's declared rules in the default date's batch."""
    d = _landing(spark, folder)
    return quality.check_constraints(batch_lines(d.lines, DEFAULT_DATE))


def malformed_field_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines whose timestamp or value cannot be typed."""
    return quality.malformed_field_lines(_landing(spark, folder).lines)


def collector_orphan_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector folder and date: share of lines the quality check rejects."""
    d = _landing(spark, folder)
    return quality.collector_orphan_rates(d.lines, d.master)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each telemetry CSV header differs from the base layout."""
    return landing.header_drift(_landing(spark, folder).objects)


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """CSV objects and bytes per date of the default range."""
    return landing.landing_manifest(spark, _landing(spark, folder).objects, DEFAULT_START, DEFAULT_END)


def landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of the default range without CSV objects or without data lines."""
    d = _landing(spark, folder)
    return landing.landing_gaps(spark, d.objects, d.lines, DEFAULT_START, DEFAULT_END)


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """CSV objects uploaded after their date's scheduled 04:00 run."""
    return landing.late_uploads(_landing(spark, folder).objects)


def landing_file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV object: data lines, repeated lines and distinct keys."""
    d = _landing(spark, folder)
    return landing.landing_file_line_counts(d.objects, d.lines)


# -- Device master ---------------------------------------------------------------------

def master_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute changes of each device between successive extracts."""
    d = _landing(spark, folder)
    return master.master_attribute_changes(d.master, d.objects)


def master_extract_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Devices listed more than once in one extract."""
    return master.master_extract_conflicts(_landing(spark, folder).master)


def devices_dropped_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Current devices that their folder's latest extract no longer lists (as of the range end)."""
    d = _landing(spark, folder)
    return master.devices_dropped_from_extract(d.master, d.objects, DEFAULT_END)


# -- Valid readings ----------------------------------------------------------------------

def late_arrival_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines per landing date by days of lag behind the event."""
    d = _landing(spark, folder)
    return readings.late_arrival_lags(d.lines, d.master)


def device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per master device: valid lines, first and last active date, silent dates."""
    d = _landing(spark, folder)
    return readings.device_activity(d.lines, d.master)


def inactive_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings from devices marked inactive."""
    d = _landing(spark, folder)
    return readings.inactive_device_readings(d.lines, d.master, d.objects)


def padded_id_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings whose device id carries surrounding white space."""
    d = _landing(spark, folder)
    return readings.padded_id_readings(d.lines, d.master)


def approx_distinct_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices with valid readings per landing date."""
    d = _landing(spark, folder)
    return readings.approx_distinct_devices_daily(d.lines, d.master)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate value percentiles per metric and landing date."""
    d = _landing(spark, folder)
    return readings.approx_value_quantiles(d.lines, d.master)


def batch_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys sent more than once in a date with different values."""
    d = _landing(spark, folder)
    return readings.batch_key_conflicts(d.lines, d.master)


# -- Run log reports -----------------------------------------------------------------------

def avg_task_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, mean and longest duration per task."""
    return runlog.avg_task_duration(read_run_log(spark, folder))


def rejection_rate_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected share per job instance and date from the latest successful quality attempt."""
    return runlog.rejection_rate_by_date(read_run_log(spark, folder))


def failures_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks ranked by failed attempts."""
    return runlog.failures_by_task(read_run_log(spark, folder))


def sla_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Task and date pairs that missed their time budget from the scheduled start."""
    return runlog.sla_misses(read_run_log(spark, folder))


def daily_deadline_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Dates whose gold was not published by 06:00 the next morning."""
    return runlog.daily_deadline_misses(read_run_log(spark, folder))


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The three most recently started run-log rows."""
    return runlog.latest_runs(read_run_log(spark, folder), 3)


def task_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, failures and final outcome per instance, task and date."""
    return runlog.task_attempts(read_run_log(spark, folder))


def error_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts grouped by the first line of their error message."""
    return runlog.error_classes(read_run_log(spark, folder))


def pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of the default range without a successful gold refresh, per job instance."""
    return runlog.pending_dates(read_run_log(spark, folder), DEFAULT_START, DEFAULT_END)


def approx_task_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of successful task durations."""
    return runlog.approx_task_duration_quantiles(read_run_log(spark, folder))


# -- Warehouse jobs: each runs on a new warehouse under the session's checkpoint root --

GOLD_OUT = ("device_id", "metric_name", "report_date", "avg_value", "max_value", "min_value",
            "reading_count", "device_type", "location", "refreshed_at")
BRONZE_OUT = ("source_file", "line_no", "device_id", "event_timestamp", "metric_name", "metric_value",
              "unit", "firmware", "logical_date", "batch_id", "ingested_at")
SILVER_OUT = ("device_id", "event_timestamp", "metric_name", "metric_value", "logical_date",
              "batch_id", "processed_at")


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def _with_columns(df: DataFrame, names) -> DataFrame:
    """Select ``names``; string columns a table has not gained yet read NULL."""
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast("string").alias(n) for n in names])


def _previous_day(date: str) -> dt.date:
    return as_date(date) - dt.timedelta(days=1)


def _backfilled(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    d = read_landing(spark, folder)
    wh = new_warehouse(spark)
    backfill(wh, d, start, end)
    return wh, d


def extract_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """CSV objects of the default date's landing folder; none fails the task (logged)."""
    d = read_landing(spark, folder)
    _, objects = DailyJob(new_warehouse(spark), d).extract(DEFAULT_DATE)
    return objects


def load_device_master(spark: SparkSession, folder: str) -> DataFrame:
    """The current device table after upserting every extract up to the default date."""
    d = read_landing(spark, folder)
    wh = new_warehouse(spark)
    DailyJob(wh, d).load_master(DEFAULT_DATE)
    return wh.read("master").select("device_id", "device_type", "location", "owner_id", "active",
                                    "delivered_on")


def _bronze_day(spark, folder, lenient: bool) -> DataFrame:
    d = read_landing(spark, folder)
    wh = new_warehouse(spark)
    DailyJob(wh, d).load_bronze(DEFAULT_DATE, lenient=lenient)
    rows = wh.read("bronze").where(F.col("logical_date") == F.lit(as_date(DEFAULT_DATE)))
    return _with_columns(rows, BRONZE_OUT)


def load_bronze_day(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the default date after a strict load (none when a field is malformed)."""
    return _bronze_day(spark, folder, lenient=False)


def load_bronze_day_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the default date, malformed lines set aside in quarantine."""
    return _bronze_day(spark, folder, lenient=True)


def validate_quality_day(spark: SparkSession, folder: str) -> DataFrame:
    """Status and reason of every line of the default date's batch; none when the gate fails."""
    d = read_landing(spark, folder)
    job = DailyJob(new_warehouse(spark), d)
    typed = typed_from_lines(batch_lines(d.lines, DEFAULT_DATE))
    outcome, classified = job.validate(DEFAULT_DATE, typed)
    if classified is None:
        return spark.createDataFrame([], "source_file string, line_no bigint, status string, reason string")
    return classified.select("source_file", "line_no", "status", "reason")


def upsert_silver_day(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows the default date's merge writes (bronze, gate and merge run first)."""
    d = read_landing(spark, folder)
    job = DailyJob(new_warehouse(spark), d)
    if job.load_bronze(DEFAULT_DATE).ok and job.validate(DEFAULT_DATE)[0].ok:
        _, rows = job.upsert_silver(DEFAULT_DATE)
        if rows is not None:
            return rows.select(*SILVER_OUT)
    return spark.createDataFrame([], SILVER).select(*SILVER_OUT)


def refresh_gold_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of the default date, refreshed after the range up to it ran."""
    wh, d = _backfilled(spark, folder, DEFAULT_START, DEFAULT_DATE)
    DailyJob(wh, d).refresh_gold(DEFAULT_DATE)
    return wh.read("gold").where(F.col("report_date") == F.lit(as_date(DEFAULT_DATE))).select(*GOLD_OUT)


def run_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of the default date after its daily run, on a warehouse holding the earlier dates."""
    wh, d = _backfilled(spark, folder, DEFAULT_START, _previous_day(DEFAULT_DATE))
    DailyJob(wh, d).run(DEFAULT_DATE)
    return wh.read("gold").where(F.col("report_date") == F.lit(as_date(DEFAULT_DATE))).select(*GOLD_OUT)


def backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """The whole gold table after backfilling the default range from empty tables."""
    wh, _ = _backfilled(spark, folder)
    return wh.read("gold").select(*GOLD_OUT)


def backfill_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run-log rows a backfill of the default range writes."""
    wh, _ = _backfilled(spark, folder)
    return wh.read("runs").select("task_id", "logical_date", "status", "rows_processed", "rows_rejected",
                                  "run_id", "started_at", "finished_at", "duration_seconds")


def silver_state_after_range(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after the default range ran in order (stored partitioned by event date)."""
    wh, _ = _backfilled(spark, folder)
    return wh.read("silver").select("device_id", "event_timestamp", "metric_name", "metric_value", "logical_date",
                                    "event_date", "batch_id", "processed_at")


def device_reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the gateway's temperature in the first week of March, as silver holds them."""
    wh, _ = _backfilled(spark, folder)
    return history.device_reading_history(wh.read("silver"), "GW-00000001", "temperature",
                                          "2025-03-01 00:00:00", "2025-03-08 00:00:00")


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in bronze and silver after the default backfill."""
    wh, _ = _backfilled(spark, folder)
    return metrics.layer_counts(wh.read("bronze"), wh.read("silver"))


def bronze_rows_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows per logical date after the default backfill, newest first."""
    wh, _ = _backfilled(spark, folder)
    return metrics.bronze_rows_per_date(wh.read("bronze"))


def gold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view of the backfilled gold table."""
    wh, _ = _backfilled(spark, folder)
    return metrics.gold_report(wh.read("gold"))


def gold_partition_count(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows per report date after the default backfill."""
    wh, _ = _backfilled(spark, folder)
    return metrics.gold_partition_count(wh.read("gold"))


def location_metric_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled gold rolled up to location and metric."""
    wh, _ = _backfilled(spark, folder)
    return metrics.location_metric_daily(wh.read("gold"))


def stale_gold_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report dates whose stored gold differs from gold rebuilt from the final silver."""
    wh, d = _backfilled(spark, folder)
    return repair.stale_gold_dates(wh.read("gold"), wh.read("silver"),
                                   master_versions(d.master, d.objects))


def gold_rebuilt_from_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after rebuilding every stale date from the final silver (master as of the range end)."""
    wh, d = _backfilled(spark, folder)
    repair.rebuild_stale_gold(wh, d, DEFAULT_END)
    return wh.read("gold").select(*GOLD_OUT[:-1])


def moved_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Readings re-sent on a later date of the default backfill, with both dates and values."""
    d = read_landing(spark, folder)
    return repair.moved_keys_in_range(d, DEFAULT_START, DEFAULT_END)


def evolve_bronze_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns bronze gained in a backfill of the default range and the date each first arrived."""
    return repair.load_and_list_new_columns(new_warehouse(spark), read_landing(spark, folder), DEFAULT_START, DEFAULT_END)


def promote_positive_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The documented promotion of the default date's positive readings into silver."""
    d = read_landing(spark, folder)
    wh = new_warehouse(spark)
    backfill(wh, d, DEFAULT_START, _previous_day(DEFAULT_DATE))
    return repair.promote_day(wh, d, DEFAULT_DATE)


def rerun_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that differ after repeating the default date's run (none when re-runs are idempotent)."""
    d = read_landing(spark, folder)
    return repair.rerun_diff(new_warehouse(spark), d, DEFAULT_START, DEFAULT_DATE)


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected landing line with its reason, stored in a quarantine table."""
    d = read_landing(spark, folder)
    wh = new_warehouse(spark)
    rejected = quality.rejected_lines(d.lines, d.master).withColumn("batch_id", F.lit(None).cast("string"))
    wh.replace_partitions(rejected, "rejected")
    return wh.read("rejected").select("source_file", "line_no", "landing_date", "device_id",
                                      "event_timestamp", "metric_name", "metric_value", "reason")


def build_named_warehouse(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Fill a warehouse for the range, publish its tables by name and count their rows."""
    wh = new_warehouse(spark)
    backfill(wh, read_landing(spark, folder), start, end, JobSettings(check_lengths=True))
    publish(wh)
    return table_summary(wh)


# -- Stored CSV objects ---------------------------------------------------------------

def csv_landing_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored telemetry CSV object: how its lines agree with the landing-line table."""
    return compare_objects(read_table(spark, folder, CONTENT_TABLE), read_table(spark, folder, LINES_TABLE))


def _csv_backfilled(spark, folder, start, end, settings: JobSettings) -> Warehouse:
    wh = new_warehouse(spark)
    d = landing_from_objects(read_table(spark, folder, CONTENT_TABLE), settings.landing_prefix, settings.master_prefix)
    backfill(wh, wh.stage_landing(d), start, end, settings)
    return wh


def csv_backfill(spark: SparkSession, folder: str, start: str = "2025-03-10", end: str = DEFAULT_END,
                 settings: JobSettings = JobSettings()) -> DataFrame:
    """The gold table after a backfill that reads telemetry and device master from the stored CSV objects."""
    return _csv_backfilled(spark, folder, start, end, settings).read("gold").select(*GOLD_OUT)


def compare_warehouses(spark: SparkSession, folder: str, start: str = "2025-03-10", end: str = DEFAULT_END) -> DataFrame:
    """Partitions that differ between a warehouse as first loaded and one filled from the corrected objects."""
    before, _ = _backfilled(spark, folder, start, end)
    return comparison.compare_warehouses(before, _csv_backfilled(spark, folder, start, end, JobSettings()))


def reload_corrected_dates(spark: SparkSession, folder: str) -> DataFrame:
    """New gold of the dates whose CSV objects were corrected after the default backfill had loaded them."""
    wh, d = _backfilled(spark, folder)
    return repair.reload_corrected_dates(wh, d, read_table(spark, folder, CONTENT_TABLE)).select(*GOLD_OUT)


def purge_withdrawn_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that the corrected CSV objects no longer hold, with their date and value before and after the purge."""
    wh, d = _backfilled(spark, folder)
    rerun = repair.rerun_corrected_dates(wh, d, read_table(spark, folder, CONTENT_TABLE))
    return late_repairs.purge_withdrawn_readings(wh, d, [date for date, succeeded in rerun.items() if succeeded])


def replay_late_devices(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Gold of the dates that gain readings once late devices are known, after a backfill of the range."""
    wh, d = _backfilled(spark, folder, start, end)
    return late_repairs.replay_late_devices(wh, d, start, end).select(*GOLD_OUT[:-3], "recovered_count", "device_type", "location")


# -- Added jobs ------------------------------------------------------------------------

def device_master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's attribute versions with the interval in which each was current."""
    d = read_landing(spark, folder)
    return master_versions(d.master, d.objects).select(
        "device_id", "device_type", "location", "owner_id", "active",
        F.col("delivered_on").alias("valid_from"), "valid_to", "source_file", "line_no")


def backfill_date_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of a backfill of the default range: every date's task verdicts, nothing written."""
    d = read_landing(spark, folder)
    return backfill_plan_frame(Backfill.planner(d, DEFAULT_START, DEFAULT_END))


def gold_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """After the default backfill: every gold group a repair from the final silver would change."""
    wh, d = _backfilled(spark, folder)
    return repair.gold_repair_audit(wh.read("gold"), wh.read("silver"), master_versions(d.master, d.objects))


def unit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric and unit: valid lines with that unit, date span and share of the metric."""
    d = read_landing(spark, folder)
    return readings.unit_consistency(d.lines, d.master)


def layer_reconciliation(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """After a backfill: per date, how many bronze rows were held, rejected, repeated, moved or kept in silver."""
    wh, d = _backfilled(spark, folder, start, end)
    return reconcile_layers(wh.read("bronze"), wh.read("silver"), wh.read("gold"), wh.read("runs"), d.master)


def metric_anomalies(spark: SparkSession, folder: str, days: int = 14, least: int = 5, limit: float = 3.0) -> DataFrame:
    """Daily device averages that depart sharply from the device's own recent days."""
    return metrics.metric_anomalies(daily_device_metrics(spark, folder), days, least, limit)


def gold_source_objects(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The landing objects whose lines every gold figure of a backfill counts."""
    return repair.gold_source_objects(read_landing(spark, folder), start, end)


def sensor_drift(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """How each device's metric drifts over the weeks, robust to single wild days."""
    return metrics.sensor_drift(daily_device_metrics(spark, folder), least)
