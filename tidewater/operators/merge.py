"""Merging valid readings into silver.

Silver holds one row per (device_id, event_timestamp, metric_name), the id
and metric exactly as read. A day's valid lines are deduplicated (the last
line in arrival order wins), then merged: new keys are inserted, an existing
key takes the new value (even NULL), logical date, batch id and processing
time, and no row is ever deleted. Across several days the latest day wins, so
a reading re-sent on a later date moves to that date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.decimals import compactly
from tidewater.operators.dedup import ARRIVAL_ORDER, keep_last
from tidewater.operators.quality import first_delivery, known_devices, orphan_flag
from tidewater.schemas import SILVER, SILVER_KEY

TYPED_KEY = ("device_id", "event_ts", "metric_name")
#: Lines that one task deduplicates; they fit into its memory.
ROWS_PER_PART = 250_000


def orphan_pairs(typed: DataFrame, master: DataFrame) -> DataFrame:
    """(landing_date, stripped_id) pairs of non-critical typed lines that are orphans."""
    g = typed.where(~F.col("critical_null")).select("landing_date", "stripped_id").distinct()
    known = known_devices(master).withColumnRenamed("device_id", "_known_id")
    j = g.join(known, g["stripped_id"] == known["_known_id"], "left")
    orphan = orphan_flag(F.col("landing_date"), F.col("known_since"), first_delivery(master))
    return j.where(orphan).select("landing_date", "stripped_id")


def classify_typed(typed: DataFrame, master: DataFrame) -> DataFrame:
    """Typed lines with ``status`` and ``reason`` (critical_null, orphan or NULL)."""
    pairs = orphan_pairs(typed, master).withColumn("_orphan", F.lit(True))
    j = typed.join(pairs, ["landing_date", "stripped_id"], "left")
    reason = F.when(F.col("critical_null"), "critical_null").when(F.col("_orphan"), "orphan")
    return (j.withColumn("reason", reason)
             .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("rejected"))
             .drop("_orphan"))


def unknown_devices(typed: DataFrame, master: DataFrame) -> DataFrame:
    """Devices that sent lines before the master knew them: few rows, whatever the number of lines."""
    sent = typed.where(~F.col("critical_null")).groupBy("stripped_id").agg(F.min("landing_date").alias("_sent"))
    known = known_devices(master).withColumnRenamed("device_id", "_known_id")
    j = sent.join(known, sent["stripped_id"] == known["_known_id"], "left")
    return j.where(F.col("known_since").isNull() | (F.col("known_since") > F.col("_sent"))).select(
        F.col("stripped_id").alias("_unknown_id"), "known_since", first_delivery(master).alias("_master_start"))


def _orphaned(typed: DataFrame, unknown: DataFrame) -> Column:
    return (typed["stripped_id"] == unknown["_unknown_id"]) & orphan_flag(
        typed["landing_date"], unknown["known_since"], unknown["_master_start"])


def known_lines(typed: DataFrame, unknown: DataFrame) -> DataFrame:
    """Typed lines that are neither critical-null nor orphan, given the :func:`unknown_devices` among them."""
    return typed.where(~F.col("critical_null")).join(unknown, _orphaned(typed, unknown), "left_anti")


def orphan_lines(typed: DataFrame, unknown: DataFrame) -> DataFrame:
    """Typed lines rejected only because their device was one of the ``unknown`` on their date."""
    return typed.where(~F.col("critical_null")).join(unknown, _orphaned(typed, unknown), "left_semi")


def valid_typed(typed: DataFrame, master: DataFrame) -> DataFrame:
    """Typed lines that are neither critical-null nor orphan."""
    ok = typed.where(~F.col("critical_null"))
    return ok.join(orphan_pairs(typed, master), ["landing_date", "stripped_id"], "left_anti")


def day_winners(valid: DataFrame) -> DataFrame:
    """Per landing date and key, the last valid line in arrival order."""
    return keep_last(valid, ["landing_date", *TYPED_KEY], ARRIVAL_ORDER)


def to_silver(winners: DataFrame, processed_at: Column, batch_id: Column | None = None, stored: bool = False) -> DataFrame:
    """Silver rows from deduplicated typed lines; the landing date becomes the logical date.

    With ``stored`` some winners are silver rows already and keep their batch and time.
    """
    if stored:
        batch_id = F.when(F.col("stored"), F.col("batch_id")).otherwise(batch_id)
        processed_at = F.when(F.col("stored"), F.col("processed_at")).otherwise(processed_at.cast("timestamp_ntz"))
    return winners.select(
        "device_id", F.col("event_ts").alias("event_timestamp"), "metric_name",
        F.col("value").alias("metric_value"),
        F.col("landing_date").alias("logical_date"),
        (batch_id if batch_id is not None else F.col("batch_id")).alias("batch_id"),
        processed_at.cast("timestamp_ntz").alias("processed_at"),
        F.to_date("event_ts").alias("event_date"))


def upsert(existing: DataFrame, incoming: DataFrame, key=SILVER_KEY) -> DataFrame:
    """Rows of ``existing`` whose key is not in ``incoming``, plus every incoming row; null equals null in a key."""
    keys = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    same = F.lit(True)
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_new_{k}"))
    kept = existing.join(keys, same, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def touched_event_dates(incoming: DataFrame) -> list:
    """Event dates a batch writes (one value per day, so a short list)."""
    return sorted(r[0] for r in incoming.select("event_date").distinct().collect())


def merge_silver(existing: DataFrame, incoming: DataFrame, dates: list | None = None) -> DataFrame:
    """The rewritten silver partitions: every event date the incoming rows touch.

    Only those partitions are read (a literal partition filter, so the scan
    lists and opens nothing else) and rewritten; other dates stay as stored.
    """
    dates = touched_event_dates(incoming) if dates is None else dates
    affected = existing.where(F.col("event_date").isin(dates)) if dates else existing.limit(0)
    return upsert(affected, incoming.select(*SILVER.fieldNames()))


def final_winners(winners: DataFrame) -> DataFrame:
    """Across days: per key the winner of the latest date (the state after merging in order)."""
    return keep_last(winners, list(TYPED_KEY), ("landing_date", *ARRIVAL_ORDER))


def _by_day(rows: DataFrame, time: str, key: Sequence[str], n: int, days: int) -> DataFrame:
    """``n`` rows of ``days`` dates brought together by event date and, within large dates, by a slice of the keys."""
    slices = F.lit(max(1, -(-n // (ROWS_PER_PART * max(1, days)))))
    place = {"event_date": F.to_date(time), "_slice": F.pmod(F.hash(*key), slices)}
    # Worked out again after the shuffle, the place of a row is not shuffled with it.
    return rows.repartition(-(-n // ROWS_PER_PART) or 1, *place.values()).withColumns(place)


def latest_by_day(rows: DataFrame, time: str, key: Sequence[str], order: Sequence[str], n: int, days: int) -> DataFrame:
    """One row per key, the last one in ``order``, with its ``event_date`` and beside the other rows of that date."""
    return keep_last(_by_day(rows, time, key, n, days), ["event_date", "_slice", *key], order).drop("_slice")


def range_winners(valid: DataFrame, lines: int, days: int, stored: DataFrame | None = None, dates: Sequence = ()) -> DataFrame:
    """The winners of every day (:func:`day_winners`), those that are also :func:`final_winners` marked ``current``.

    One shuffle serves both and brings the rows of an event date together, as
    silver stores them; ``lines`` and ``days`` tell into how many parts.

    ``stored`` silver rows join that shuffle. One is ``current`` if no line
    brings its key. It is ``counted`` if it belongs to one of the ``dates`` and
    no line brought its key up to then, so that it is still part of that date;
    winners always are. Stored rows that are neither are left out.
    """
    rows = valid.select("landing_date", *TYPED_KEY, "value", *ARRIVAL_ORDER, F.lit(False).alias("stored"))
    kept = []
    if stored is not None:
        kept = ["batch_id", "processed_at"]
        rows = rows.unionByName(stored.select(
            F.col("logical_date").alias("landing_date"), "device_id", F.col("event_timestamp").alias("event_ts"), "metric_name",
            F.col("metric_value").alias("value"), F.lit(True).alias("stored"), *kept), allowMissingColumns=True)
    spread = compactly(rows, "value", lambda sent: _by_day(sent, "event_ts", TYPED_KEY, lines, days))
    # Lines come before the stored row of their key, the latest first: the row before a stored one is the key's first line.
    w = Window.partitionBy("event_date", "_slice", *TYPED_KEY).orderBy("stored", *[F.col(c).desc() for c in ("landing_date", *ARRIVAL_ORDER)])
    ranked = spread.withColumns({"_later": F.lag("landing_date").over(w), "current": F.row_number().over(w) == 1})
    own = F.col("landing_date").isin(list(dates)) if dates else F.lit(False)
    counted = F.col("current") | F.when(F.col("stored"), F.col("_later") > F.col("landing_date")).otherwise(F.col("_later") != F.col("landing_date"))
    counted = counted & (~F.col("stored") | own)
    return ranked.withColumn("counted", counted).where(F.col("current") | F.col("counted")).select(
        "landing_date", *TYPED_KEY, "value", "event_date", "current", "counted", "stored", *kept)


def moved_keys(winners: DataFrame) -> DataFrame:
    """Each time a day's winner replaces a key held by an earlier date."""
    w = Window.partitionBy(*TYPED_KEY).orderBy("landing_date")
    prev = winners.select(*TYPED_KEY, "landing_date", "value",
                          F.lag("landing_date").over(w).alias("old_date"),
                          F.lag("value").over(w).alias("old_value"))
    return prev.where(F.col("old_date").isNotNull()).select(
        "device_id", F.col("event_ts").alias("event_timestamp"), "metric_name", "old_date",
        F.col("landing_date").alias("new_date"), "old_value", F.col("value").alias("new_value"))


def positive_source(bronze_day: DataFrame) -> DataFrame:
    """Bronze rows of one date eligible for promotion: value > 0, key complete, last per key."""
    ok = bronze_day.where((F.col("metric_value") > 0) & F.col("device_id").isNotNull()
                          & F.col("event_timestamp").isNotNull() & F.col("metric_name").isNotNull())
    return keep_last(ok, list(SILVER_KEY), ARRIVAL_ORDER)


def promote_positive(bronze_day: DataFrame, silver: DataFrame, date) -> DataFrame:
    """Promotion of positive readings: a new key takes the date, a known key keeps its date.

    Returns one row per source key with ``was_new``; only the value changes
    for keys already in silver.
    """
    src = positive_source(bronze_day).select(*SILVER_KEY, "metric_value")
    dates = sorted(r[0] for r in src.select(F.to_date("event_timestamp")).distinct().collect())
    prior = (silver.where(F.col("event_date").isin(dates)) if dates else silver.limit(0)) \
        .select(*SILVER_KEY, F.col("logical_date").alias("_prior_date"))
    j = src.join(prior, list(SILVER_KEY), "left")
    return j.select(*SILVER_KEY, "metric_value",
                    F.coalesce("_prior_date", F.lit(date).cast("date")).alias("logical_date"),
                    F.col("_prior_date").isNull().alias("was_new"))


def apply_promotion(silver: DataFrame, promoted: DataFrame, batch_id: Column, processed_at: Column) -> DataFrame:
    """Silver partitions rewritten by a promotion: matches change only their value."""
    p = promoted.select(*SILVER_KEY, F.col("metric_value").alias("_new_value"), "was_new",
                        F.col("logical_date").alias("_new_date"))
    dates = sorted(r[0] for r in p.select(F.to_date("event_timestamp")).distinct().collect())
    affected = silver.where(F.col("event_date").isin(dates)) if dates else silver.limit(0)
    updated = affected.join(p.where(~F.col("was_new")), list(SILVER_KEY), "left").select(
        *SILVER_KEY, F.coalesce(F.when(F.col("_new_date").isNotNull(), F.col("_new_value")),
                                F.col("metric_value")).alias("metric_value"),
        "logical_date", "batch_id", "processed_at", "event_date")
    inserted = p.where(F.col("was_new")).select(
        *SILVER_KEY, F.col("_new_value").alias("metric_value"), F.col("_new_date").alias("logical_date"),
        batch_id.alias("batch_id"), processed_at.cast("timestamp_ntz").alias("processed_at"),
        F.to_date("event_timestamp").alias("event_date"))
    return updated.unionByName(inserted)
