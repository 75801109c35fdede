"""Column expressions and staging that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

#: ASCII white space; everything else belongs to a word.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE_SPACE}]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order, split at ASCII white space only."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later steps restart from these files when an executor is lost, and Spark
    knows the table's true size when it plans a join.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
