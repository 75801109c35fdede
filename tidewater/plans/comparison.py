"""Compare two warehouses partition by partition.

A digest of each partition adds up hashes of its rows, so it needs no order and
no shuffle of rows, and equal partitions are left alone. Only the rows of the
others are counted against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.plans.warehouse import Warehouse, literal_in

#: Columns that differ between any two runs.
AUDIT = ("batch_id", "ingested_at", "processed_at", "refreshed_at")
LAYERS = ("bronze", "silver", "gold")


def _row_hash(columns: list[str], salt: int) -> Column:
    """A hash of all columns in which it matters where a null stands."""
    return F.xxhash64(F.lit(salt), *[part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])


def partition_digests(rows: DataFrame, partition: str, columns: list[str]) -> DataFrame:
    """Per partition its number of rows and two order-free digests."""
    return rows.groupBy(partition).agg(
        F.count("*").alias("n"), F.sum(_row_hash(columns, 1).cast("decimal(38,0)")).alias("added"), F.bit_xor(_row_hash(columns, 2)).alias("mixed"))


def differing_partitions(before: DataFrame, after: DataFrame, partition: str) -> list:
    """Values of the partition column whose rows are not the same on both sides."""
    digests = [partition_digests(df, partition, df.columns) for df in (before, after)]
    same = digests[0].intersect(digests[1]).select(partition)
    return [r[0] for r in digests[0].union(digests[1]).select(partition).distinct().exceptAll(same).collect()]


def compare_tables(before: DataFrame, after: DataFrame, partition: str) -> DataFrame:
    """Rows of both sides and rows without an equal partner, for every partition that differs.

    Columns match by name and one that a side lacks is null there. A row held
    three times before and once after counts as two only before.
    """
    names = sorted(({*before.columns} | {*after.columns}) - {*AUDIT})
    kinds = {f.name: f.dataType for df in (before, after) for f in df.schema}
    before, after = (df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast(kinds[c]).alias(c) for c in names]) for df in (before, after))
    days = differing_partitions(before, after, partition)
    sides = [df.where(literal_in(partition, days)).withColumn("_side", F.lit(side)) for side, df in ((1, before), (-1, after))]
    counted = sides[0].union(sides[1]).groupBy(*[f"`{c}`" for c in names]).agg(
        F.count_if(F.col("_side") == 1).alias("_before"), F.count_if(F.col("_side") == -1).alias("_after"))
    only = F.col("_before") - F.col("_after")
    return counted.groupBy(F.col(partition).alias("partition_date")).agg(
        F.sum("_before").alias("before_rows"), F.sum("_after").alias("after_rows"),
        F.sum(F.greatest(only, F.lit(0))).alias("only_before"), F.sum(F.greatest(-only, F.lit(0))).alias("only_after"))


def compare_warehouses(before: Warehouse, after: Warehouse) -> DataFrame:
    """One row per layer and partition that differs between two warehouses, audit columns aside."""
    found = None
    for layer in LAYERS:
        rows = compare_tables(before.read(layer), after.read(layer), before.partition_column(layer)).select(F.lit(layer).alias("layer"), "*")
        found = rows if found is None else found.union(rows)
    return found
