"""Reports over the run log: durations, failures, deadlines and catch-up.

The run log has one row per task attempt (``run_id, dag_id, task_id,
logical_date, started_at, finished_at, duration_seconds, rows_processed,
rows_rejected, status, error_message, created_at``). Tasks are
``extract_s3, load_master_data, load_bronze, validate_dq, load_silver,
refresh_gold``; a scheduled run of logical date D starts at D + 1 day 04:00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import (
    DEADLINE_HOUR, check_range, scheduled_start, whole_minutes_between,
)

# Time budget of each task in minutes, counted from the scheduled run start;
# load_master_data has none.
TASK_BUDGET_MINUTES = {
    "extract_s3": 60,
    "load_bronze": 60,
    "validate_dq": 30,
    "load_silver": 60,
    "refresh_gold": 30,
}


def _latest_first():
    return (F.col("started_at").desc(), F.col("created_at").desc(), F.col("run_id").desc())


def avg_task_duration(runs: DataFrame) -> DataFrame:
    """Attempts, mean and longest duration per task over every logged attempt."""
    return runs.groupBy("task_id").agg(
        F.count("*").alias("attempts"),
        F.avg(F.col("duration_seconds").cast("double")).alias("avg_seconds"),
        F.max("duration_seconds").alias("max_seconds"))


def rejection_rate_by_date(runs: DataFrame) -> DataFrame:
    """Rejected share per job instance and date, from the latest successful quality attempt."""
    ok = runs.where((F.col("task_id") == "validate_dq") & (F.col("status") == "SUCCESS"))
    w = Window.partitionBy("dag_id", "logical_date").orderBy(*_latest_first())
    latest = ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    total = F.col("rows_processed") + F.col("rows_rejected")
    rate = F.when(total != 0, F.col("rows_rejected").cast("double") / total.cast("double"))
    return latest.select("dag_id", "logical_date", "rows_processed", "rows_rejected",
                         rate.alias("rejection_rate"))


def failures_by_task(runs: DataFrame) -> DataFrame:
    """Tasks ranked by failed attempts (dense rank, most failures first)."""
    failed = F.col("status") == "FAILED"
    per_task = runs.groupBy("task_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(failed).alias("failed_attempts"),
        F.count_distinct(F.when(failed, F.struct("dag_id", "logical_date"))).alias("failed_dates"))
    # One row per task: a single small partition is enough for the ranking.
    w = Window.orderBy(F.col("failed_attempts").desc())
    return per_task.withColumn("rank", F.dense_rank().over(w).cast("int"))


def task_pairs(runs: DataFrame) -> DataFrame:
    """Every (dag_id, logical_date) with at least one logged attempt."""
    return runs.select("dag_id", "logical_date").distinct()


def join_results(pairs: DataFrame, results: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which a null key meets a null key, as the same unnamed instance or date."""
    right = results.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in results.columns if c not in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return pairs.join(right, same, "left").drop(*[f"_{k}" for k in keys])


def sla_misses(runs: DataFrame, budgets: dict[str, int] | None = None) -> DataFrame:
    """Task and date pairs whose task had not succeeded within its budget from the run start."""
    budgets = budgets or TASK_BUDGET_MINUTES
    budget_array = F.array(*[F.struct(F.lit(t).alias("task_id"), F.lit(m).alias("minutes"))
                             for t, m in budgets.items()])
    wanted = task_pairs(runs).select("dag_id", "logical_date", F.explode(budget_array).alias("b")) \
        .select("dag_id", "logical_date", "b.task_id", "b.minutes")
    success = (runs.where(F.col("status") == "SUCCESS")
               .groupBy("dag_id", "logical_date", "task_id")
               .agg(F.min("finished_at").alias("first_success")))
    j = join_results(wanted, success, ["dag_id", "logical_date", "task_id"])
    deadline = scheduled_start("logical_date") + F.make_interval(mins=F.col("minutes"))
    j = j.withColumn("deadline", deadline.cast("timestamp_ntz"))
    return j.where(F.col("first_success").isNull() | (F.col("first_success") > F.col("deadline"))) \
            .select("dag_id", "logical_date", "task_id", "deadline", "first_success")


def daily_deadline_misses(runs: DataFrame) -> DataFrame:
    """Dates on which gold was not published by 06:00 the next morning."""
    pairs = task_pairs(runs)
    gold = (runs.where((F.col("task_id") == "refresh_gold") & (F.col("status") == "SUCCESS"))
            .groupBy("dag_id", "logical_date").agg(F.min("finished_at").alias("gold_done")))
    failed = (runs.where(F.col("status") == "FAILED")
              .groupBy("dag_id", "logical_date")
              .agg(F.max_by("task_id", F.struct("started_at", "run_id")).alias("failed_task")))
    keys = ["dag_id", "logical_date"]
    j = join_results(join_results(pairs, gold, keys), failed, keys)
    deadline = scheduled_start("logical_date", DEADLINE_HOUR)
    late = F.col("gold_done").isNull() | (F.col("gold_done") > deadline)
    return j.where(late).select(
        "dag_id", "logical_date", "gold_done",
        F.when(F.col("gold_done").isNotNull(), whole_minutes_between(deadline, F.col("gold_done")))
         .alias("minutes_late"),
        "failed_task")


def latest_runs(runs: DataFrame, n: int = 3) -> DataFrame:
    """The n most recently started attempts (NULL start first), as the health query shows them."""
    return runs.orderBy(F.col("started_at").desc_nulls_first(), F.col("run_id").asc()).limit(n).select(
        "run_id", "dag_id", "task_id", "logical_date", "status", "rows_processed", "rows_rejected",
        "duration_seconds", "started_at", "finished_at", "error_message")


def task_attempts(runs: DataFrame) -> DataFrame:
    """Per instance, task and date: attempts, failures, success and the last outcome."""
    return runs.groupBy("dag_id", "task_id", "logical_date").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failed_attempts"),
        F.max(F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("succeeded"),
        F.max_by("status", F.struct("started_at", "created_at", "run_id")).alias("last_status"),
        F.min("started_at").alias("first_started"),
        F.max("finished_at").alias("last_finished"))


def error_classes(runs: DataFrame) -> DataFrame:
    """Failed attempts grouped by the first line of their error message."""
    first_line = F.regexp_replace(F.substring_index(F.col("error_message"), "\n", 1),
                                  r"^(?U)\s+|(?U)\s+$", "")
    cls = F.when(F.col("error_message").isNull() | (first_line == ""), F.lit("(none)")).otherwise(first_line)
    return (runs.where(F.col("status") == "FAILED").withColumn("error_class", cls)
            .groupBy("task_id", "error_class").agg(
                F.count("*").alias("failures"),
                F.count_distinct("dag_id").alias("instances"),
                F.min("started_at").alias("first_at"),
                F.max("started_at").alias("last_at")))


def pending_dates(runs: DataFrame, start, end) -> DataFrame:
    """Per job instance, the dates of a range without a successful gold refresh."""
    s, e = check_range(start, end)
    instances = runs.where(F.col("dag_id").isNotNull()).select("dag_id").distinct()
    wanted = instances.select("dag_id", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("logical_date"))
    done = runs.where((F.col("task_id") == "refresh_gold") & (F.col("status") == "SUCCESS")) \
        .select("dag_id", "logical_date")
    return wanted.join(done, ["dag_id", "logical_date"], "left_anti")


def approx_task_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful task durations."""
    ok = runs.where((F.col("status") == "SUCCESS") & F.col("duration_seconds").isNotNull())
    q = F.percentile_approx(F.col("duration_seconds").cast("double"), [0.5, 0.95], accuracy)
    return ok.groupBy("task_id").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "task_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
