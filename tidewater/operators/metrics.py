"""Daily device metrics and the reports built on them.

Gold holds, per report date, device and metric, the average, maximum, minimum
and count of the deduplicated valid readings, with the device type and
location of the master as of that date. The average is the exact decimal mean
of the non-NULL values rounded half up to 14 places (Spark's ``avg`` on
``decimal(38,10)``); ``reading_count`` counts readings whose value is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import round_half_up, strip_ws
from tidewater.operators.dedup import keep_last
from tidewater.operators.master import join_master_as_of, master_versions
from tidewater.operators.quality import annotate_lines, first_delivery, known_devices, orphan_flag
from tidewater.sources.landing import csv_lines

GOLD_COLUMNS = ("device_id", "metric_name", "report_date", "avg_value", "max_value", "min_value",
                "reading_count", "device_type", "location")


def reading_stats(value_col: str) -> list[Column]:
    """Exact average, maximum and minimum of a group's readings."""
    return [F.avg(value_col).cast("decimal(38,14)").alias("avg_value"), F.max(value_col).alias("max_value"),
            F.min(value_col).alias("min_value")]


def aggregate_readings(readings: DataFrame, date_col: str, value_col: str = "metric_value") -> DataFrame:
    """Avg, max, min and count per device, metric and date (partial aggregation before the shuffle)."""
    return readings.groupBy("device_id", "metric_name", F.col(date_col).alias("report_date")).agg(
        *reading_stats(value_col), F.count("*").alias("reading_count"))


def drop_orphan_groups(groups: DataFrame, master: DataFrame, date_col: str) -> DataFrame:
    """Remove rows whose device (stripped id) the master did not know on their date.

    Works on rows already reduced to one per device and date or finer, so the
    lookup never sees a hot device's raw lines.
    """
    known = known_devices(master).withColumnRenamed("device_id", "_known_id")
    g = groups.withColumn("_sid", strip_ws("device_id"))
    j = g.join(known, g["_sid"] == known["_known_id"], "left")
    orphan = orphan_flag(F.col(date_col), F.col("known_since"), first_delivery(master))
    return j.where(~orphan).drop("_sid", "_known_id", "known_since")


def daily_device_metrics(lines: DataFrame, master: DataFrame, objects: DataFrame) -> DataFrame:
    """Flagship: per landing date, device and metric, stats of the valid deduplicated readings.

    Lines are valid when they are neither critical-null nor orphan, and their
    timestamp and value are well formed (a blank value is a NULL reading).
    Per key (device id and metric as read, typed timestamp) the last line of
    the date wins. No gate is applied and nothing is written.

    Plan: filter and type the lines in one scan, deduplicate per date and key,
    aggregate, and only then drop orphan groups and look up the master as of
    each date. The orphan status of a key depends only on its device id and
    date, so filtering after aggregation gives the same rows while the lookups
    join one row per group instead of one per line.
    """
    a = annotate_lines(csv_lines(lines))
    # A non-critical line has a reading time, so it is well formed exactly when it typed.
    readings = a.where(~F.col("critical_null") & F.col("event_ts").isNotNull() & ~F.col("value_malformed"))
    winners = keep_last(readings.select("landing_date", "device_id", "event_ts", "metric_name", "value",
                                        "source_file", "line_no"),
                        ["landing_date", "device_id", "event_ts", "metric_name"])
    groups = aggregate_readings(winners, "landing_date", "value")
    groups = drop_orphan_groups(groups, master, "report_date")
    enriched = join_master_as_of(groups, master_versions(master, objects), "report_date")
    return enriched.select(*GOLD_COLUMNS)


def gold_report(gold: DataFrame) -> DataFrame:
    """Dashboard view: values rounded to 2 places (halves away from zero), newest date first."""
    return gold.select(
        "device_id", "metric_name", "report_date",
        round_half_up("avg_value", 2).cast("decimal(38,2)").alias("avg_2"),
        round_half_up("max_value", 2).cast("decimal(38,2)").alias("max_2"),
        round_half_up("min_value", 2).cast("decimal(38,2)").alias("min_2"),
        "reading_count", "device_type", "location",
    ).orderBy(F.col("report_date").desc(), F.col("device_id").asc(), F.col("metric_name").asc())


def gold_partition_count(gold: DataFrame) -> DataFrame:
    """Gold rows per report date, the figure the gold step logs."""
    return gold.groupBy("report_date").agg(F.count("*").alias("gold_rows"))


def location_metric_daily(gold: DataFrame) -> DataFrame:
    """Gold rolled up to location and metric per report date (a NULL location is its own group)."""
    return gold.groupBy("report_date", "location", "metric_name").agg(
        F.count("*").alias("devices"),
        F.sum("reading_count").cast("bigint").alias("readings"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"))


def layer_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One labelled row count per layer."""
    b = bronze.agg(F.count("*").alias("row_count")).select(F.lit("bronze").alias("layer"), "row_count")
    s = silver.agg(F.count("*").alias("row_count")).select(F.lit("silver").alias("layer"), "row_count")
    return b.unionByName(s)


def bronze_rows_per_date(bronze: DataFrame) -> DataFrame:
    """Rows per logical date, repeated lines included, newest date first."""
    return (bronze.groupBy("logical_date").agg(F.count("*").alias("rows"))
                  .orderBy(F.col("logical_date").desc()))


def sensor_drift(metrics: DataFrame, least: int = 10) -> DataFrame:
    """How each device's metric drifts: the median slope over all pairs of its days (Theil and Sen's estimator).

    A wild day spoils only the pairs it is in, and these are too few to move
    the median. ``rising_share`` is the share of pairs that rise, level ones
    counting half. Series of fewer than ``least`` days are left out.
    """
    series = metrics.where("avg_value is not null").groupBy("device_id", "metric_name").agg(
        F.sort_array(F.collect_list(F.struct("report_date", "avg_value"))).alias("points")).where(F.size("points") >= least)

    def pair(early: Column, late: Column) -> Column:
        rise = late["avg_value"].cast("double") - early["avg_value"].cast("double")
        return F.struct((rise / F.datediff(late["report_date"], early["report_date"])).alias("slope"),
                        F.when(late["avg_value"] > early["avg_value"], 1.0).when(late["avg_value"] == early["avg_value"], 0.5).otherwise(0.0).alias("rising"))

    pairs = F.flatten(F.transform("points", lambda late, i: F.transform(F.slice("points", 1, i), lambda early: pair(early, late))))
    measured = series.select("device_id", "metric_name", "points", pairs.alias("pairs")).select(
        "device_id", "metric_name", "points", F.sort_array("pairs.slope").alias("slopes"),
        F.aggregate("pairs.rising", F.lit(0.0), lambda total, share: total + share).alias("rising"))
    n = F.size("slopes")
    middle = (F.get("slopes", F.floor((n - 1) / 2).cast("int")) + F.get("slopes", F.floor(n / 2).cast("int"))) / 2
    return measured.select(
        "device_id", "metric_name", F.size("points").cast("bigint").alias("days"), F.get("points.report_date", F.lit(0)).alias("first_date"),
        F.element_at("points.report_date", -1).alias("last_date"), F.round(middle, 9).alias("slope_per_day"), (F.col("rising") / n).alias("rising_share"))


def metric_anomalies(metrics: DataFrame, days: int = 14, least: int = 5, limit: float = 3.0) -> DataFrame:
    """Daily averages that lie over ``limit`` standard deviations from the device's own recent days.

    The baseline is the mean and sample deviation of the averages of the
    ``days`` calendar days before, each day weighing the same; fewer than
    ``least`` such days give no verdict. Where all of them are equal, any
    other value is an anomaly.
    """
    device = Window.partitionBy("device_id", "metric_name")
    recent = device.orderBy(F.unix_date("report_date")).rangeBetween(-days, -1)
    # Measured from the device's own lowest value, so that a large constant offset costs no digits.
    offset = (F.col("avg_value") - F.col("lowest")).cast("double")
    rows = metrics.where("avg_value is not null").withColumn("lowest", F.min("avg_value").over(device)).withColumn("offset", offset)
    compared = rows.withColumns({
        "baseline_days": F.count("*").over(recent),
        "baseline_offset": F.avg("offset").over(recent),
        "spread": F.stddev_samp("offset").over(recent),
        "recent_min": F.min("avg_value").over(recent),
        "recent_max": F.max("avg_value").over(recent),
    }).where(F.col("baseline_days") >= least)
    steady = F.col("recent_min") == F.col("recent_max")
    unusual = F.when(steady, F.col("avg_value") != F.col("recent_min")).otherwise(
        F.abs(F.col("offset") - F.col("baseline_offset")) > limit * F.col("spread"))
    return compared.where(unusual).select(
        "device_id", "metric_name", "report_date", "avg_value",
        F.when(steady, F.col("recent_min").cast("double")).otherwise(
            F.col("lowest").cast("double") + F.col("baseline_offset")).alias("baseline_avg"),
        F.when(steady, F.lit(0.0)).otherwise(F.col("spread")).alias("baseline_stddev"), "baseline_days")
