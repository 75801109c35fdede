"""The device master: weekly full extracts upserted into one current table.

Extracts are applied in order of ``delivered_on, source_file, line_no``; the
last applied row of a device id (as written: case and white space kept) sets
every attribute, NULLs included, and devices missing from later extracts keep
their last values. Because a backfill must see the master *as of* each logical
date, the extracts are kept as a version history: one row per device and
delivery date with the interval ``[valid_from, valid_to)`` in which it was
current. A lookup "as of date D" is then an equi-join on the device id with a
range condition, never a join against every delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.landing import header_columns

ATTRIBUTES = ("device_type", "location", "owner_id")
MASTER_ORDER = ("delivered_on", "source_file", "line_no")


def parse_active(active: Column, extract_has_active: Column) -> Column:
    """``true`` in any case is active; anything else (' true', yes, 1, empty) is not.

    An extract whose header lacks the column marks every device active.
    """
    return F.when(~extract_has_active, F.lit(True)).otherwise(
        F.coalesce(F.lower(active) == F.lit("true"), F.lit(False)))


def with_active_flag(master: DataFrame, objects: DataFrame) -> DataFrame:
    """Master lines with ``active_flag`` parsed against the header of their extract."""
    lacking = (objects.where(F.col("header").isNotNull()
                             & ~F.array_contains(header_columns("header"), "active"))
               .select(F.col("path").alias("_no_active_path")).distinct())
    j = master.join(lacking, master["source_file"] == lacking["_no_active_path"], "left")
    return j.withColumn("active_flag", parse_active(F.col("active"), F.col("_no_active_path").isNull())) \
            .drop("_no_active_path")


def master_versions(master: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per device id and delivery date, with the interval it was current.

    Within a delivery date the last line (by source_file, then line_no) wins.
    Columns: device_id, device_type, location, owner_id, active, delivered_on,
    source_file, line_no, valid_to (NULL while still current).
    """
    m = with_active_flag(master, objects)
    w_day = Window.partitionBy("device_id", "delivered_on").orderBy(
        F.col("source_file").desc(), F.col("line_no").desc())
    last = (m.withColumn("_rn", F.row_number().over(w_day)).where(F.col("_rn") == 1)
             .select("device_id", *ATTRIBUTES, F.col("active_flag").alias("active"),
                     "delivered_on", "source_file", "line_no"))
    w_dev = Window.partitionBy("device_id").orderBy("delivered_on")
    return last.withColumn("valid_to", F.lead("delivered_on").over(w_dev))


def current_on(versions: DataFrame, date_col: Column) -> Column:
    """Condition selecting the version current on ``date_col``."""
    return (F.col("delivered_on") <= date_col) & (F.col("valid_to").isNull() | (F.col("valid_to") > date_col))


def master_as_of(versions: DataFrame, date) -> DataFrame:
    """The current device table after upserting every extract delivered up to ``date``."""
    d = F.lit(date).cast("date")
    return versions.where(current_on(versions, d))


def join_master_as_of(df: DataFrame, versions: DataFrame, date_col: str,
                      id_col: str = "device_id", columns=("device_type", "location")) -> DataFrame:
    """Left-join each row to the master version current on its date, by exact id."""
    v = versions.select(F.col("device_id").alias("_mid"), F.col("delivered_on").alias("_from"),
                        F.col("valid_to").alias("_to"), *columns)
    cond = ((df[id_col] == v["_mid"]) & (v["_from"] <= df[date_col])
            & (v["_to"].isNull() | (v["_to"] > df[date_col])))
    return df.join(v, cond, "left").drop("_mid", "_from", "_to")


def load_device_master(master: DataFrame, objects: DataFrame, date) -> DataFrame:
    """Current device table as of ``date``: one row per device id as written."""
    return master_as_of(master_versions(master, objects), date).select(
        "device_id", *ATTRIBUTES, "active", "delivered_on")


def extract_rows(master: DataFrame, objects: DataFrame) -> DataFrame:
    """Each extract's row per device id: its last line for that id."""
    m = with_active_flag(master, objects)
    w = Window.partitionBy("source_file", "device_id").orderBy(F.col("line_no").desc())
    return m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def master_attribute_changes(master: DataFrame, objects: DataFrame) -> DataFrame:
    """Each attribute change of a device between successive extracts listing it."""
    rows = extract_rows(master, objects).select(
        "device_id", "delivered_on", "source_file", *ATTRIBUTES,
        F.when(F.col("active_flag"), "true").otherwise("false").alias("active"))
    fields = [*ATTRIBUTES, "active"]
    w = Window.partitionBy("device_id").orderBy("delivered_on", "source_file")
    prev = rows.select("device_id", "delivered_on",
                       F.lag(F.lit(1)).over(w).alias("_has_prev"),
                       *[F.struct(F.lag(f).over(w).alias("old"), F.col(f).alias("new")).alias(f) for f in fields])
    changes = prev.where(F.col("_has_prev").isNotNull()).select(
        "device_id", "delivered_on",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}.old").alias("old_value"),
                                     F.col(f"{f}.new").alias("new_value")) for f in fields])).alias("c"))
    return (changes.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
                   .select("device_id", "delivered_on", "c.field", "c.old_value", "c.new_value"))


def master_extract_conflicts(master: DataFrame) -> DataFrame:
    """Devices listed more than once in one extract, and the line last-line-wins keeps."""
    attrs = F.struct(*[F.col(a) for a in (*ATTRIBUTES, "active")])
    g = master.groupBy("source_file", "device_id").agg(
        F.min("delivered_on").alias("delivered_on"),
        F.count("*").alias("lines"),
        F.count_distinct(F.to_json(F.array(attrs))).alias("_variants"),
        F.max("line_no").alias("kept_line"))
    return g.where(F.col("lines") >= 2).select(
        "source_file", "device_id", "delivered_on", "lines",
        (F.col("_variants") > 1).alias("differing"), "kept_line")


def devices_dropped_from_extract(master: DataFrame, objects: DataFrame, date) -> DataFrame:
    """Current devices that the latest extract of their folder no longer lists."""
    d = F.lit(date).cast("date")
    current = master_as_of(master_versions(master, objects), date).withColumn(
        "folder", F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1))
    files = (master.where(F.col("delivered_on") <= d)
             .select("source_file", "delivered_on").distinct()
             .withColumn("folder", F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)))
    w = Window.partitionBy("folder")
    latest = (files.withColumn("_max", F.max("delivered_on").over(w))
                   .where(F.col("delivered_on") == F.col("_max"))
                   .select("folder", F.col("source_file").alias("latest_file")))
    listed = master.select(F.col("source_file").alias("latest_file"), F.col("device_id").alias("_listed")).distinct()
    cur = current.join(latest, "folder", "left")
    cond = (cur["latest_file"] == listed["latest_file"]) & cur["device_id"].eqNullSafe(listed["_listed"])
    dropped = cur.join(listed, cond, "left_anti")
    return dropped.select("device_id", F.col("delivered_on").alias("last_delivered"), "active")
