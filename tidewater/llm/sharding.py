"""Cut a corpus into contiguous shards of equal byte size.

Rows are put into one global order: by a hash of the text, so that equal texts
lie side by side, then by a hash of the row's id. A prefix sum over that order
gives every row its byte position, and equal steps of that position are the
shards. The sum is taken in three levels (4,096 text ranges, 256 parts of each,
rows of a part), so no task sees more than one part and a text that fills a
third of the corpus is spread over 256 tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import whole_text

RANGE_BITS = 12
PARTS = 256
#: A text range smaller than this share of a shard is never cut, which keeps its equal texts together.
WHOLE_RANGE_SHARE = 0.01


def assign_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id") -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` to every row.

    ``size`` is the text's UTF-8 length plus one (the separator a shard file
    puts after each text); a null text counts as empty. ``slot`` numbers the
    rows of a shard from 0 without gaps. Columns of these names are replaced.
    Repeated rows and null ids are kept as rows of their own; no rows give no
    shards.
    """
    text_hash = F.xxhash64(whole_text())
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c.lower() not in ("size", "shard", "slot")]).alias("doc"),
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        text_hash.alias("text_hash"),
        F.shiftrightunsigned(text_hash, 64 - RANGE_BITS).cast("int").alias("text_range"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(PARTS)).cast("int").alias("part"),
        F.xxhash64(F.col(id_column)).alias("id_hash"),
    )
    totals = rows.groupBy("text_range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    by_range = totals.groupBy("text_range").agg(F.sum("bytes").alias("range_bytes"), F.sum("n").alias("range_n"))
    before = Window.orderBy("text_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    by_range = by_range.select(
        "text_range", "range_bytes",
        F.coalesce(F.sum("range_bytes").over(before), F.lit(0)).alias("range_start"),
        F.coalesce(F.sum("range_n").over(before), F.lit(0)).alias("range_first"),
        F.sum("range_bytes").over(everything).alias("total"),
    )
    in_range = Window.partitionBy("text_range").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "text_range", "part",
        F.coalesce(F.sum("bytes").over(in_range), F.lit(0)).alias("part_start"),
        F.coalesce(F.sum("n").over(in_range), F.lit(0)).alias("part_first"),
    ).join(F.broadcast(by_range), "text_range")  # at most 2 ** RANGE_BITS rows

    in_part = Window.partitionBy("text_range", "part").orderBy("text_hash", "id_hash", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns({
        "upto": F.sum("size").over(in_part),
        "nth": F.row_number().over(in_part),
    }).join(starts, ["text_range", "part"])
    small_range = F.col("range_bytes") * shards <= F.col("total") * WHOLE_RANGE_SHARE
    middle = F.when(small_range, F.col("range_start") + F.col("range_bytes") / 2).otherwise(
        F.col("range_start") + F.col("part_start") + F.col("upto") - F.col("size") / 2)
    placed = placed.select(
        "doc", "size",
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("range_first") + F.col("part_first") + F.col("nth") - 1).alias("position"),
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first_position"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc.*", "size", "shard", (F.col("position") - F.col("first_position")).alias("slot"))
