"""Path-based Parquet tables of the warehouse.

Every table lives under one root (any Hadoop file-system URI). Partition
replacement uses Spark's dynamic partition overwrite, so a write touches only
the partitions present in its rows. A merge that reads the table it rewrites
first stages its result under ``_staging/`` (ignored by readers) and then
overwrites from the staged copy, which also cuts the lineage and lets a lost
executor recompute from stored files rather than from the whole plan.

Small notes under ``_notes/`` spare whole-table reads and guard silver: the
columns that bronze has gained, the event dates that hold each logical date's
readings, and the staged copy of a silver overwrite that is still under way.
The first two are completed once from the table itself, which may hold rows
older than its notes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.schemas import SILVER, SILVER_SORT, TABLES
from tidewater.sources.tables import LandingData, is_absent


#: Notes beside the tables and their columns.
BRONZE_COLUMNS = ("bronze_columns", "name string")
SILVER_DAYS = ("silver_days", "event_date date, logical_date date")
SILVER_PENDING = ("silver_pending", "path string")
#: Columns with Parquet Bloom filters: a search for an absent value skips the row groups without reading them.
LOOKUPS = {"silver": ("device_id",)}
#: Most stored bytes that one task reads where it sorts what it reads: the rows then fit into memory.
SORTED_READ = "16m"
#: Tables and staged rows are stored and read back in full: this codec makes them a third smaller than Spark's default.
PACKED = {"compression": "zstd"}
#: Names of the notes that cover their whole table.
COMPLETE = ("complete", "name string")


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Read tables in small parts, so that tasks which sort what they read spill nothing to disk."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, SORTED_READ)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Warehouse:
    """The bronze, silver, gold, run-log and quarantine tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._completed: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{TABLES[table][0]}"

    def schema(self, table: str):
        return TABLES[table][1]

    def partition_column(self, table: str) -> str | None:
        return TABLES[table][2]

    def read(self, table: str) -> DataFrame:
        """The table's rows; an absent table reads as empty with its schema.

        Bronze gains columns over time: rows written before a column arrived
        read NULL there.
        """
        schema = self.bronze_schema() if table == "bronze" else self.schema(table)
        return self._read_or_empty(self.path(table), schema)

    def _read_or_empty(self, path: str, schema: StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if not is_absent(error):
                raise
            return self.spark.createDataFrame([], schema)

    def _notes(self, note: tuple[str, str]) -> DataFrame:
        return self._read_or_empty(f"{self.root}/_notes/{note[0]}", note[1])

    def _note(self, note: tuple[str, str], rows: list[tuple], mode: str) -> None:
        self.spark.createDataFrame(rows, note[1]).coalesce(1).write.mode(mode).parquet(f"{self.root}/_notes/{note[0]}")

    def _complete(self, note: tuple[str, str], table: str, fill: Callable[[], None], writing: bool) -> None:
        """Call ``fill`` once per warehouse, to note what ``table`` held before its notes were kept.

        A table that is absent and not about to be written gets no notes.
        """
        if note[0] in self._completed:
            return
        if note[0] not in {r["name"] for r in self._notes(COMPLETE).collect()}:
            if self.exists(table):
                fill()
            elif not writing:
                return
            self._note(COMPLETE, [(note[0],)], "append")
        self._completed.add(note[0])

    def _note_stored_columns(self) -> None:
        stored = self.spark.read.option("mergeSchema", "true").parquet(self.path("bronze")).columns
        if gained := [(c,) for c in stored if c not in self.schema("bronze").fieldNames()]:
            self._note(BRONZE_COLUMNS, gained, "append")

    def _note_days(self, readings: DataFrame) -> None:
        (readings.select("event_date", "logical_date").distinct().coalesce(1).write.mode("append")
         .partitionBy("logical_date").parquet(f"{self.root}/_notes/{SILVER_DAYS[0]}"))

    def _complete_days(self, writing: bool) -> None:
        self._complete(SILVER_DAYS, "silver", lambda: self._note_days(self.read("silver")), writing)

    def bronze_schema(self, writing: bool = False) -> StructType:
        """Bronze's base columns, then the text columns it has gained, then its partition column."""
        self._complete(BRONZE_COLUMNS, "bronze", self._note_stored_columns, writing)
        *base, date = self.schema("bronze").fields
        gained = sorted({r["name"] for r in self._notes(BRONZE_COLUMNS).collect()})
        return StructType([*base, *[StructField(n, StringType()) for n in gained], date])

    def init(self) -> None:
        """Create every table that does not exist yet, empty with its schema; safe to repeat."""
        for table in TABLES:
            if not self.exists(table):
                col = self.partition_column(table)
                empty = self.spark.createDataFrame([], self.schema(table))
                if col:
                    empty = empty.drop(col)
                empty.coalesce(1).write.mode("errorifexists").parquet(self.path(table))

    def read_partition(self, table: str, value, columns: list[str] | None = None) -> DataFrame:
        """Named columns of one partition (a logical, event or report date)."""
        df = self.read(table).where(F.col(self.partition_column(table)) == F.lit(value))
        return df.select(*columns) if columns else df

    def exists(self, table: str) -> bool:
        """Whether the table has been written (a folder with data files or partitions)."""
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException as error:
            if not is_absent(error):
                raise
            return False

    def replace_partitions(self, df: DataFrame, table: str, cluster: bool = True,
                           sort_by: tuple = ()) -> None:
        """Overwrite exactly the partitions that ``df`` has rows for.

        With ``cluster`` a rebalance hint groups rows by partition value before
        the write: small partitions become one file, and adaptive execution
        splits a large one into files of the advisory size. Rows that arrive
        already grouped by partition (landing lines read by date folder) skip
        that shuffle. ``sort_by`` orders rows inside each file, so Parquet
        row-group statistics can skip data when later reads filter on those
        columns (silver is read by logical date, not by its partition column).
        """
        if table == "bronze":
            known = self.bronze_schema(writing=True).fieldNames()
            if new := [(c,) for c in df.columns if c not in known]:
                self._note(BRONZE_COLUMNS, new, "append")
        col = self.partition_column(table)
        src = df.hint("rebalance", col) if cluster else df
        if sort_by:
            src = src.sortWithinPartitions(col, *sort_by)
        filters = {f"parquet.bloom.filter.enabled#{name}": "true" for name in LOOKUPS.get(table, ())}
        (src.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .options(**PACKED, **filters, **{"parquet.bloom.filter.adaptive.enabled": "true"})
            .partitionBy(col).parquet(self.path(table)))

    def replace_silver(self, merged: DataFrame, readings: DataFrame, cluster: bool = True) -> None:
        """Overwrite the silver partitions in ``merged`` so that a stopped write can be finished.

        ``readings`` holds at least the ``logical_date`` and ``event_date`` of
        every row that is new in ``merged``. Where silver already holds rows,
        the new partitions are staged and noted first: :meth:`finish_silver`
        repeats the overwrite from there, without another shuffle. ``cluster``
        is that of :meth:`replace_partitions`.
        """
        self._complete_days(writing=True)
        self._note_days(readings)
        if not self.exists("silver"):
            self.replace_partitions(merged, "silver", cluster, SILVER_SORT)
            return
        path = self._staging_path("silver")
        (merged.hint("rebalance", "event_date") if cluster else merged).write.options(**PACKED).parquet(path)
        self._note(SILVER_PENDING, [(path,)], "overwrite")
        self.finish_silver()

    def finish_silver(self) -> None:
        """Complete the silver overwrite that is under way, if any; jobs that write silver start with this."""
        pending = self._notes(SILVER_PENDING).first()
        if pending:
            staged = self.spark.read.schema(SILVER).parquet(pending["path"])
            with small_reads(self.spark):
                self.replace_partitions(staged, "silver", cluster=False, sort_by=SILVER_SORT)
            self._note(SILVER_PENDING, [], "overwrite")

    def silver_on(self, event_dates: list, logical_dates: list) -> DataFrame:
        """Whole event dates of silver: those named and all that can hold rows of the ``logical_dates``."""
        self._complete_days(writing=False)
        noted = self._notes(SILVER_DAYS).where(literal_in("logical_date", logical_dates)).select("event_date").distinct().collect()
        days = {*event_dates, *[r[0] for r in noted]} - {None}
        return self.read("silver").where(F.col("event_date").isNull() | literal_in("event_date", days))

    def silver_of(self, dates: list) -> DataFrame:
        """Silver rows of the logical ``dates``, read only from the event dates that can hold them."""
        return self.silver_on([], dates).where(literal_in("logical_date", dates))

    def merge_source(self, df: DataFrame, table: str, tag: str) -> DataFrame:
        """``df`` ready to overwrite ``table``: staged when it may read the table itself."""
        return self.stage(df, tag) if self.exists(table) else df

    def clear_partitions(self, table: str, values) -> None:
        """Empty the named partitions (a replacement by no rows)."""
        col = self.partition_column(table)
        fields = [f for f in self.schema(table).fields if f.name != col]
        empty = self.spark.createDataFrame([], self.schema(table)).select(*[f.name for f in fields])
        for v in values:
            empty.coalesce(1).write.mode("overwrite").parquet(f"{self.path(table)}/{col}={v}")

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def append(self, df: DataFrame, table: str, small: bool = False) -> None:
        """Append rows; ``small`` batches (a few run-log rows) are written by one task."""
        col = self.partition_column(table)
        src = df.coalesce(1) if small else (df.hint("rebalance", col) if col else df)
        w = src.write.mode("append")
        if col:
            w = w.partitionBy(col)
        w.parquet(self.path(table))

    def _staging_path(self, tag: str) -> str:
        return f"{self.root}/_staging/{tag}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, tag: str) -> DataFrame:
        """Write ``df`` to a new staging folder and read it back."""
        path = self._staging_path(tag)
        df.write.mode("errorifexists").options(**PACKED).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_landing(self, landing: LandingData) -> LandingData:
        """Landing inputs parsed once and stored, for jobs that read them several times."""
        return LandingData(self.stage(landing.lines, "lines"), self.stage(landing.objects, "objects"),
                           self.stage(landing.master, "master-lines"))

    def snapshot(self, table: str, tag: str) -> DataFrame:
        """A stored copy of a table as it is now."""
        return self.stage(self.read(table), f"{tag}-{table}")


def literal_in(col: str, values) -> F.Column:
    return F.col(col).isin(list(values)) if values else F.lit(False)
