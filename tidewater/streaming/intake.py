"""Take in telemetry CSV objects as a stream of files and keep a ledger of them.

Every micro-batch writes its bronze rows, its malformed lines and its ledger
rows under its own id. A batch that is delivered again after a stop replaces
what it wrote before, so no object is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import parse_timestamp
from tidewater.operators.bronze import extra_columns, malformed_reason, to_bronze
from tidewater.sources.csv_objects import folder_date, telemetry_lines
from tidewater.sources.landing import TELEMETRY_PREFIX, telemetry_csv_objects

LEDGER = ("path string, logical_date date, loaded_lines bigint, quarantined_lines bigint, "
          "first_event timestamp_ntz, last_event timestamp_ntz")


class CsvIntake:
    """``foreachBatch`` handler for objects with ``path`` and ``content``; other objects than telemetry CSV are ignored."""

    def __init__(self, root: str, prefix: str = TELEMETRY_PREFIX):
        self.root = root.rstrip("/")
        self.prefix = prefix

    def _write(self, df: DataFrame, table: str, batch_id: int, partition: str | None = None) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(f"{self.root}/{table}/intake={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        objects = telemetry_csv_objects(batch, self.prefix)
        lines = telemetry_lines(objects, self.prefix)
        extras = extra_columns(lines)
        lines = lines.withColumn("_reason", malformed_reason(lines)).persist()
        good = F.col("_reason").isNull()
        try:
            self._write(to_bronze(lines.where(good), extras, F.lit(str(batch_id)), F.current_timestamp()),
                        "bronze", batch_id, "logical_date")
            self._write(lines.where(~good).select(
                "source_file", "line_no", "device_id", "event_timestamp", "metric_name", "metric_value",
                F.col("_reason").alias("reason"), "landing_date"), "quarantine", batch_id, "landing_date")
            event = F.when(good, parse_timestamp("event_timestamp"))
            brought = lines.groupBy("source_file").agg(
                F.count_if(good).alias("loaded"), F.count_if(~good).alias("quarantined"),
                F.min(event).alias("first_event"), F.max(event).alias("last_event"))
            self._write(objects.select("path").join(brought, F.col("path") == F.col("source_file"), "left").select(
                "path", folder_date("path", self.prefix).alias("logical_date"),
                F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded_lines"),
                F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined_lines"),
                "first_event", "last_event"), "ledger", batch_id)
        finally:
            lines.unpersist()


def start_csv_intake(objects: DataFrame, root: str, prefix: str = TELEMETRY_PREFIX,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start taking in a stream of CSV objects; tables and checkpoint lie under ``root``."""
    return (objects.writeStream.foreachBatch(CsvIntake(root, prefix))
            .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoints/intake")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per object taken in, header-only ones included."""
    return spark.read.schema(LEDGER).parquet(f"{root.rstrip('/')}/ledger").drop("intake")
