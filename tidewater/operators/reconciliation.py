"""Account for every bronze row after loads: where each one ended up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.bronze import typed_from_bronze
from tidewater.operators.merge import TYPED_KEY, known_lines, unknown_devices
from tidewater.session import new_work_dir

COUNTS = ("bronze_rows", "held_rows", "rejected_rows", "repeated_rows", "moved_rows", "silver_rows", "gold_readings")


def reconcile_layers(bronze: DataFrame, silver: DataFrame, gold: DataFrame, runs: DataFrame, master: DataFrame) -> DataFrame:
    """Per logical date with bronze rows, what became of them.

    Rows of a date whose quality check never succeeded are held. The others
    are rejected, repeated (a later line of the date has the same key), moved
    (a later date took the key over) or in silver. Silver and gold are counted
    in their own tables, so a row whose counts don't add up shows a fault.

    The few unknown devices are stored in the shared work folder, so that they
    can be sent to the rows; then one shuffle brings the rows of a key together.
    """
    passed = runs.where("task_id = 'validate_dq' and status = 'SUCCESS'").select(F.col("logical_date").alias("landing_date"))
    typed = typed_from_bronze(bronze).join(passed, "landing_date", "left_semi")
    path = new_work_dir(typed.sparkSession, "unknown-devices")
    found = unknown_devices(typed, master)
    found.write.parquet(path)
    valid = known_lines(typed, typed.sparkSession.read.schema(found.schema).parquet(path)).select("landing_date", *TYPED_KEY)
    # One row per date and key before keys are compared across dates, so a key that repeats a lot stays small there.
    keys = valid.repartition(*TYPED_KEY).groupBy("landing_date", *TYPED_KEY).agg(F.count("*").alias("n"))
    last = F.max("landing_date").over(Window.partitionBy(*TYPED_KEY))
    kept = keys.withColumn("moved", last > F.col("landing_date")).groupBy("landing_date").agg(
        F.sum("n").alias("valid_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"), F.count_if("moved").alias("moved_rows"))
    fates = typed.groupBy("landing_date").agg(F.count("*").alias("n")).join(kept, "landing_date", "left").select(
        F.col("landing_date").alias("logical_date"), (F.col("n") - F.coalesce("valid_rows", F.lit(0))).alias("rejected_rows"),
        "repeated_rows", "moved_rows")
    held = F.when(F.col("rejected_rows").isNull(), F.col("bronze_rows"))
    return (bronze.groupBy("logical_date").agg(F.count("*").alias("bronze_rows"))
            .join(fates, "logical_date", "left")
            .join(silver.groupBy("logical_date").agg(F.count("*").alias("silver_rows")), "logical_date", "left")
            .join(gold.groupBy(F.col("report_date").alias("logical_date")).agg(
                F.sum("reading_count").alias("gold_readings")), "logical_date", "left")
            .withColumn("held_rows", held)
            .select("logical_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS]))
