"""Raise an alert when a daily run is not finished by its deadline.

The run log arrives as a stream in order of finishing time. Its latest finishing
time is the stream's clock, and every job instance keeps a timer for its next
deadline. When the clock passes it, an alert names the tasks without a success
by then, also for a date on which nothing was ever logged. The checkpoint holds
the timers and the alert files are written exactly once, so a restart neither
loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.dates import DEADLINE_HOUR, scheduled_start
from tidewater.plans.daily import TASKS

ALERTS = "dag_id string, logical_date date, open_tasks string"
EPOCH = dt.date(1970, 1, 1)
DAY = 86_400_000


def deadline_ms(day: int, hour: int) -> int:
    """The deadline of a logical date, both counted from the epoch."""
    return (day + 1) * DAY + hour * 3_600_000


class DeadlineWatch:
    """The state of one job instance: dates judged so far, and tasks done in time for the others."""

    def __init__(self, hour: int):
        self.hour = hour

    def __call__(self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, low, high, done = (*state.get[:3], json.loads(state.get[3])) if state.exists else (None, None, None, {})
        for batch in batches:
            for day, task, status, micros in zip(batch["day"], batch["task_id"], batch["status"], batch["finished_us"]):
                first = day if first is None else min(first, day)
                if status == "SUCCESS" and micros <= deadline_ms(day, self.hour) * 1000:
                    done.setdefault(str(day), []).append(task)
        clock = state.getCurrentWatermarkMs() + 1  # the latest finishing time so far
        low, high = (first, first - 1) if low is None else (low, high)
        passed = high
        while deadline_ms(passed + 1, self.hour) < clock:
            passed += 1
        # Dates before those judged come up when a run of an older date is logged late.
        due = [day for day in (*range(first, low), *range(high + 1, passed + 1)) if deadline_ms(day, self.hour) < clock]
        low, high = (first, passed) if due else (low, high)
        alerts = [(key[0], EPOCH + dt.timedelta(days=day), ",".join(lacking)) for day in due
                  if (lacking := [task for task in TASKS if task not in done.get(str(day), ())])]
        state.update((first, low, high, json.dumps({day: tasks for day, tasks in done.items() if not low <= int(day) <= high})))
        state.setTimeoutTimestamp(max(clock, deadline_ms(high + 1, self.hour) - 1))
        yield pd.DataFrame(alerts, columns=["dag_id", "logical_date", "open_tasks"])


def start_deadline_alerts(runs: DataFrame, root: str, hour: int = DEADLINE_HOUR, trigger: dict | None = None) -> StreamingQuery:
    """Watch a stream of run-log rows; alerts and checkpoint lie under ``root``.

    Rows without job instance, logical date or finishing time are ignored.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("finished_at").cast("timestamp_ntz"))
    rows = runs.where("dag_id is not null and logical_date is not null and finished_at is not null").select(
        "dag_id", F.unix_date("logical_date").alias("day"), "task_id", "status", micros.alias("finished_us"),
        F.timestamp_micros(F.ceil(micros / 1000) * 1000).alias("clock"))
    # A millisecond behind, so that rows finished at the same time as the latest one still count.
    rows = rows.withWatermark("clock", "1 millisecond")
    alerts = rows.groupBy("dag_id").applyInPandasWithState(
        DeadlineWatch(hour).__call__, ALERTS, "first int, low int, high int, done string", "append", GroupStateTimeout.EventTimeTimeout)
    place = root.rstrip("/")
    return (alerts.writeStream.format("parquet").outputMode("append").option("path", f"{place}/deadline_alerts")
            .option("checkpointLocation", f"{place}/_checkpoints/deadline_alerts")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_deadline_alerts(spark: SparkSession, root: str, hour: int = DEADLINE_HOUR) -> DataFrame:
    """Every alert raised so far, once."""
    alerts = spark.read.schema(ALERTS).parquet(f"{root.rstrip('/')}/deadline_alerts")
    return alerts.select("dag_id", "logical_date", scheduled_start("logical_date", hour).alias("deadline"), "open_tasks")
