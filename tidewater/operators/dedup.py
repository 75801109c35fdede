"""Last-row-wins deduplication.

Upserts apply lines in arrival order, so among lines sharing a key the last
one survives. Arrival order is explicit (``source_file`` in binary string
order, then ``line_no``; across days the landing date comes first), because
``dropDuplicates`` would keep an arbitrary row.

``row_number() ... = 1`` is planned as a partial ``WindowGroupLimit`` before
the shuffle, so even a key repeated in a third of all lines reaches the
exchange as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("source_file", "line_no")
SILVER_KEY = ("device_id", "event_ts", "metric_name")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the row that comes last in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
