"""Data-quality checks of landing lines against the device master.

A line is *critical-null* when a critical field (by default the silver key:
``device_id``, ``event_timestamp``, ``metric_name``) is absent, NULL, empty or
only white space. It is an *orphan* when it is not critical-null and its
device id, stripped of surrounding white space and compared case-sensitively,
matches no device id (as written) of the master extracts delivered on or
before the line's landing date. When no extract was delivered by then, the
orphan check is off. Inactive devices are known devices.

Counts per date are computed on lines pre-aggregated by (date, stripped id),
so the master lookup joins one row per device and day, not one per line: a
device that sends a third of all lines is still a single row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import (
    is_blank, parse_decimal, parse_timestamp, strip_ws, timestamp_malformed, value_malformed,
)
from tidewater.sources.landing import collector_of, csv_lines

CRITICAL_COLUMNS = ("device_id", "event_timestamp", "metric_name")
DEFAULT_THRESHOLD = 0.05


def critical_null(df: DataFrame, columns=CRITICAL_COLUMNS) -> Column:
    """True when any critical column is absent, NULL or blank; only text can be blank."""
    kinds = dict(df.dtypes)
    flags = [F.lit(True) if c not in kinds else is_blank(c) if kinds[c] == "string" else F.col(c).isNull() for c in columns]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def annotate_lines(lines: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Add the per-line facts every check needs, as JVM-side expressions."""
    return lines.select(
        "*",
        critical_null(lines, columns).alias("critical_null"),
        strip_ws("device_id").alias("stripped_id"),
        parse_timestamp("event_timestamp").alias("event_ts"),
        parse_decimal("metric_value").alias("value"),
        timestamp_malformed("event_timestamp").alias("ts_malformed"),
        value_malformed("metric_value").alias("value_malformed"),
    )


def known_devices(master: DataFrame) -> DataFrame:
    """Each device id as written in any extract, with the first delivery that lists it."""
    return master.groupBy("device_id").agg(F.min("delivered_on").alias("known_since"))


def first_delivery(master: DataFrame) -> Column:
    """Scalar subquery: the earliest delivery of any master extract."""
    return master.agg(F.min("delivered_on")).scalar()


def orphan_flag(date_col: Column, known_since: Column, master_start: Column,
                critical: Column | None = None) -> Column:
    """Orphan: not critical-null, a master existed by the date, and the id was unknown then."""
    has_master = F.coalesce(date_col >= master_start, F.lit(False))
    unknown = known_since.isNull() | (known_since > date_col)
    flag = has_master & unknown
    return flag if critical is None else (~critical & flag)


def classify_lines(lines: DataFrame, master: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Every line with ``reason`` ('critical_null', 'orphan' or NULL) and ``status``.

    This is the per-line form, used where each line travels on (silver input,
    quarantine). Lines first reduce to distinct (date, stripped id) pairs for
    the master lookup; only the orphan pairs, a small set, are joined back to
    the lines, so a device sending a third of all lines never meets a join
    partition of its own.
    """
    a = annotate_lines(lines, columns)
    pairs = a.where(~F.col("critical_null")).select("landing_date", "stripped_id").distinct()
    known = known_devices(master).withColumnRenamed("device_id", "_known_id")
    flagged = pairs.join(known, pairs["stripped_id"] == known["_known_id"], "left")
    orphans = flagged.where(orphan_flag(F.col("landing_date"), F.col("known_since"), first_delivery(master))) \
        .select("landing_date", "stripped_id", F.lit(True).alias("_orphan"))
    j = a.join(orphans, ["landing_date", "stripped_id"], "left")
    orphan = F.coalesce(F.col("_orphan"), F.lit(False)) & ~F.col("critical_null")
    reason = F.when(F.col("critical_null"), "critical_null").when(orphan, "orphan")
    return (j.withColumn("reason", reason)
             .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("rejected"))
             .drop("_orphan"))


def _grouped_classification(lines: DataFrame, master: DataFrame, by: list[str],
                            columns=CRITICAL_COLUMNS) -> DataFrame:
    """Line counts by ``by`` (plus landing date), split into critical-null and orphan."""
    keys = list(dict.fromkeys([*by, "landing_date"]))
    a = csv_lines(lines).select(*keys, critical_null(lines, columns).alias("critical_null"),
                                strip_ws("device_id").alias("stripped_id"))
    g = a.groupBy(*keys, "stripped_id", "critical_null").agg(F.count("*").alias("n"))
    known = known_devices(master).withColumnRenamed("device_id", "_known_id")
    j = g.join(known, g["stripped_id"] == known["_known_id"], "left")
    orphan = orphan_flag(F.col("landing_date"), F.col("known_since"), first_delivery(master),
                         F.col("critical_null"))
    return j.select(*keys, "stripped_id", "n", F.col("critical_null"), orphan.alias("orphan"))


def quality_counts(lines: DataFrame, master: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Per landing date: valid lines and rejected lines split by reason, gate not applied."""
    g = _grouped_classification(lines, master, ["landing_date"], columns)
    out = g.groupBy("landing_date").agg(
        F.sum(F.when(F.col("critical_null"), F.col("n")).otherwise(0)).cast("bigint").alias("critical_null_lines"),
        F.sum(F.when(F.col("orphan"), F.col("n")).otherwise(0)).cast("bigint").alias("orphan_lines"),
        F.sum("n").cast("bigint").alias("lines"))
    rejected = F.col("critical_null_lines") + F.col("orphan_lines")
    return out.select("landing_date", (F.col("lines") - rejected).alias("valid_lines"),
                      rejected.alias("rejected_lines"), "critical_null_lines", "orphan_lines")


def collector_orphan_rates(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per landing date and collector folder: share of lines the quality check rejects."""
    with_collector = csv_lines(lines).withColumn("collector", collector_of("source_file"))
    g = _grouped_classification(with_collector, master, ["collector"])
    out = g.groupBy("landing_date", "collector").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("critical_null"), F.col("n")).otherwise(0)).cast("bigint").alias("critical_null_lines"),
        F.sum(F.when(F.col("orphan"), F.col("n")).otherwise(0)).cast("bigint").alias("orphan_lines"))
    share = ((F.col("critical_null_lines") + F.col("orphan_lines")).cast("double") / F.col("lines"))
    return out.withColumn("reject_share", share)


def null_ratio_gate(lines: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    columns=CRITICAL_COLUMNS) -> DataFrame:
    """Per landing date: share of critical-null lines and whether the gate passes.

    Exactly the threshold passes. Orphans and malformed values do not count.
    """
    b = csv_lines(lines)
    out = b.groupBy("landing_date").agg(
        F.count("*").alias("total_lines"),
        F.count_if(critical_null(b, columns)).alias("critical_null_lines"))
    ratio = F.col("critical_null_lines").cast("double") / F.col("total_lines")
    return out.select("landing_date", "total_lines", "critical_null_lines", ratio.alias("null_ratio"),
                      (ratio <= F.lit(threshold)).alias("passed"))


def rejected_lines(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Every rejected CSV line with its raw fields unchanged and the reason."""
    c = classify_lines(csv_lines(lines), master)
    return c.where(F.col("status") == "rejected").select(
        "source_file", "line_no", "landing_date", "device_id", "event_timestamp",
        "metric_name", "metric_value", "reason")


def orphan_devices(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Device ids (stripped) that send lines the master does not know yet.

    ``known_later`` tells whether some extract lists the exact id at all; it
    must then have been delivered after the orphan lines.
    """
    g = _grouped_classification(lines, master, ["landing_date"])
    orphans = g.where(F.col("orphan")).groupBy("stripped_id").agg(
        F.sum("n").cast("bigint").alias("orphan_lines"),
        F.min("landing_date").alias("first_date"),
        F.max("landing_date").alias("last_date"))
    known = known_devices(master).withColumnRenamed("device_id", "_known_id")
    j = orphans.join(known, orphans["stripped_id"] == known["_known_id"], "left")
    return j.select(F.col("stripped_id").alias("device_id"), "orphan_lines", "first_date", "last_date",
                    (F.col("known_since").isNotNull() & (F.col("known_since") > F.col("first_date")))
                    .alias("known_later"))


def malformed_field_lines(lines: DataFrame) -> DataFrame:
    """One row per line and field whose timestamp or value cannot be typed."""
    b = csv_lines(lines)
    ts = b.where(timestamp_malformed("event_timestamp")).select(
        "source_file", "line_no", "landing_date", F.lit("event_timestamp").alias("column_name"),
        F.col("event_timestamp").alias("raw_value"))
    val = b.where(value_malformed("metric_value")).select(
        "source_file", "line_no", "landing_date", F.lit("metric_value").alias("column_name"),
        F.col("metric_value").alias("raw_value"))
    return ts.unionByName(val)


def check_constraints(batch: DataFrame) -> DataFrame:
    """Violations of silver's declared rules in one batch: always six rows.

    Not-null rules count blank fields; ``key_unique`` counts lines beyond the
    first of each text key among lines with no blank key part; the length
    rules count Unicode code points of the untrimmed field.
    """
    b = csv_lines(batch)
    blank_key = is_blank("device_id") | is_blank("event_timestamp") | is_blank("metric_name")
    per_line = b.agg(
        F.count_if(is_blank("device_id")).alias("device_id_not_null"),
        F.count_if(is_blank("event_timestamp")).alias("event_timestamp_not_null"),
        F.count_if(is_blank("metric_name")).alias("metric_name_not_null"),
        F.count_if(F.char_length("device_id") > 100).alias("device_id_max_100"),
        F.count_if(F.char_length("metric_name") > 200).alias("metric_name_max_200"))
    dup = (b.where(~blank_key).groupBy("device_id", "event_timestamp", "metric_name").count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("key_unique")))
    rules = ["device_id_not_null", "event_timestamp_not_null", "metric_name_not_null",
             "key_unique", "device_id_max_100", "metric_name_max_200"]
    one = per_line.select(*[F.col(r) for r in rules if r != "key_unique"],
                          dup.select("key_unique").scalar().alias("key_unique"))
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return one.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")
