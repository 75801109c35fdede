"""Reading from and writing to SQL databases with Spark's JDBC source.

The quality check only needs the set of known device ids, so the read
projects that one column in the database (a subquery as ``dbtable``) and, for
large tables, splits the read on a numeric column. Writes are batched inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH = 1000


def read_master_keys(spark: SparkSession, url: str, table: str = "silver.master_devices",
                     properties: dict | None = None, partitions: int | None = None,
                     partition_column: str | None = None, lower: int | None = None,
                     upper: int | None = None) -> DataFrame:
    """Known device ids from the current device table of a SQL database."""
    reader = spark.read.format("jdbc").option("url", url) \
        .option("dbtable", f"(SELECT device_id FROM {table}) AS master_keys")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partitions and partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("numPartitions", partitions)
                  .option("lowerBound", lower).option("upperBound", upper))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = INSERT_BATCH, mode: str = "append") -> None:
    """Insert rows into a SQL table in batches of ``batch_size`` rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_gold(gold: DataFrame, url: str, table: str = "gold.daily_device_metrics",
               properties: dict | None = None) -> None:
    """Gold rows into an external SQL table in batched inserts of 1,000 rows."""
    write_table(gold, url, table, properties, INSERT_BATCH)
