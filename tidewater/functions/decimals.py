"""Decimals on their way between tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Holds readings of up to four decimal places in eight bytes.
SHORT = "decimal(18,4)"


def compactly(rows: DataFrame, column: str, shuffle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``shuffle(rows)``, where a decimal ``column`` takes half the room whenever its value fits a shorter type exactly."""
    kind = rows.schema[column].dataType
    short = F.col(column).try_cast(SHORT)
    sent = rows.withColumn("_short", F.when(short == F.col(column), short)) \
        .withColumn(column, F.when(F.col("_short").isNull(), F.col(column)))
    return shuffle(sent).withColumn(column, F.coalesce(F.col("_short").cast(kind), F.col(column))).drop("_short")
