"""The warehouse's tables in Spark's catalog, for queries by name.

``publish`` creates what is missing and points the names at a warehouse. The
tables are external: their rows stay in the warehouse's own folders, so it can
be repeated after every run, and brings in the partitions and the bronze
columns that the run has added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.plans.warehouse import Warehouse

#: Names that analysts use, and the warehouse's own.
NAMES = {
    "bronze.device_telemetry": "bronze",
    "bronze.master_devices": "master_lines",
    "silver.device_telemetry": "silver",
    "silver.master_devices": "master",
    "gold.daily_device_metrics": "gold",
    "observability.pipeline_runs": "runs",
}

#: Table property that holds the folder of a published table.
FOLDER = "warehouse.folder"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema: StructType, known: set[str] = frozenset()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name not in known)


def _published_from(warehouse: Warehouse, name: str) -> str | None:
    """The folder that a published name points to; a table that was not published here is left alone."""
    if not warehouse.spark.catalog.tableExists(name):
        return None
    found = {r["key"]: r["value"] for r in warehouse.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if FOLDER not in found:
        raise ValueError(f"{name} exists and is no table of a warehouse")
    return found[FOLDER]


def publish(warehouse: Warehouse) -> None:
    """Make the tables of ``warehouse`` known to the session's catalog; safe to repeat."""
    spark = warehouse.spark
    warehouse.init()
    warehouse.finish_silver()
    for name, table in NAMES.items():
        namespace, path = name.split(".")[0], warehouse.path(table)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quoted(f'{warehouse.root}/{namespace}')}")
        partition = warehouse.partition_column(table)
        schema = warehouse.bronze_schema() if table == "bronze" else warehouse.schema(table)
        before = _published_from(warehouse, name)
        if before not in (None, path):
            spark.sql(f"DROP TABLE {name}")  # forgets the name only: the rows of an external table stay
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_columns(schema)}) USING parquet "
                  + (f"PARTITIONED BY ({partition}) " if partition else "")
                  + f"LOCATION {_quoted(path)} TBLPROPERTIES ({_quoted(FOLDER)} = {_quoted(path)})")
        if new := _columns(schema, set(spark.table(name).columns)):
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new})")
        if partition:
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Rows and first and last date of every named table; device tables have no dates."""
    spark, found = warehouse.spark, None
    for name, table in NAMES.items():
        date = {"gold": "report_date", "bronze": "logical_date", "silver": "logical_date", "runs": "logical_date"}.get(table)
        day = F.col(date) if date else F.lit(None).cast("date")
        row = spark.table(name).agg(F.count("*").alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date")) \
            .select(F.lit(name).alias("table_name"), "row_count", "first_date", "last_date")
        found = row if found is None else found.union(row)
    return found
