"""Mix the sources of a corpus to target weights.

Every source gets a word target. Its documents, in shuffled order, form one
long stream that is cut into blocks of equal word count. A low-discrepancy
schedule decides the order in which the mix draws from the sources: the k-th
van der Corput point falls into one source's share of the unit interval, and
the source's n-th point takes its n-th block, starting over when the stream is
used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, free_name, staged, whole_text

#: The stream of a source is put together from this many hash ranges, each ordered by itself.
STREAM_PARTS = 4096
#: Cells or slots that are joined and ranked together.
STRETCH = 1024


def spread_point(slot: Column, bits: int) -> Column:
    """The slot's van der Corput point: its lowest ``bits`` bits in reverse order, as a binary fraction.

    The first ``2 ** bits`` points lie at equal distances, and up to 53 bits each is exact.
    """
    reverse = F.reverse(F.lpad(F.bin(slot), bits, "0"))
    return F.conv(reverse, 2, 10).cast("double") / F.lit(float(2 ** bits))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word targets per source: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order
    (null last) take the weights in turn. No target exceeds ``most`` times its
    source; what is left over goes to the others by weight. With sources in the
    order of ``size / weight``, those that reach their limit come first, so one
    running sum finds the common level. One row per source passes through a
    single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("source_rank", F.row_number().over(by_name)).withColumn("weight", weight)
    limit = F.col("source_size") * most
    filled = Window.orderBy(limit / F.col("weight"), "source_rank")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share
             - F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
             ) / F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # A source is at its limit while the level found from it onwards would lift it above that limit.
    levels = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_rank", "source_size",
        F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target"))


def mix_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Order the blocks that the mix draws: ``slot, source_rank, block, words``.

    The last block of a source is cut so that its words add up to the target.
    """
    counted = targets.select("source_rank", F.round("target").cast("long").alias("wanted")).where("wanted > 0")
    counted = counted.withColumn("blocks", F.ceil(F.col("wanted") / block_words))
    running = Window.orderBy("source_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = counted.withColumn("upto", F.sum("blocks").over(running))
    total = shares.agg(F.max("upto")).first()[0] or 0

    # The unit interval has one cell per scheduled block. Points meet their source by
    # stretch of cells, so a large source's points spread over many join keys.
    shares = shares.withColumn("cells", F.explode(F.sequence(
        F.floor((F.col("upto") - F.col("blocks")) / STRETCH), F.floor((F.col("upto") - 1) / STRETCH))))
    # At least two evenly spaced points for each cell reach even the smallest share.
    bits = int(2 * total).bit_length()
    cell = F.floor(spread_point(F.col("id"), bits) * total)
    points = targets.sparkSession.range(2 ** bits if total else 0).select(F.col("id").alias("slot"), cell.alias("cell"))
    dealt = points.withColumn("cells", F.floor(F.col("cell") / STRETCH)).join(shares, "cells").where(
        "cell >= upto - blocks and cell < upto").withColumn("stretch", F.floor(F.col("slot") / STRETCH))

    # Rank a source's points in two levels: points per stretch of slots, then within the stretch.
    stretches = dealt.groupBy("source_rank", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_rank").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("source_rank", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("seen"))
    within = Window.partitionBy("source_rank", "stretch").orderBy("slot")
    ranked = dealt.withColumn("nth", F.row_number().over(within)).join(stretches, ["source_rank", "stretch"])
    block = F.col("seen") + F.col("nth") - 1
    return ranked.where(block < F.col("blocks")).select(
        "slot", "source_rank", block.alias("block"),
        F.least(F.lit(block_words), F.col("wanted") - block * block_words).alias("words"))


def with_mix(docs: DataFrame, mix: str, weights: Sequence[float], share: float, most: int, block_words: int) -> DataFrame:
    """Add the column ``mix``, a struct of ``size, source_size, target, taken``; see ``mix_documents``."""
    text_hash = F.xxhash64("text")
    sized = staged(docs.select("doc_id", "source", text_hash.alias("text_hash"), word_count(whole_text()).alias("size"))
                   .groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("copies"))
                   .withColumn("row_id", F.monotonically_increasing_id()), "mix-sizes")
    targets = staged(source_targets(sized.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")), weights, share, most), "mix-targets")
    schedule = mix_schedule(targets, block_words)

    # The shuffled stream: where each document's words start within its source.
    order = F.xxhash64("doc_id", "text_hash", F.lit("mix order"))
    stream = sized.join(targets.withColumnRenamed("source", "target_source"),
                        F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source").withColumns({
        "length": F.col("size") * F.col("copies"), "order": order, "part": F.pmod(order, F.lit(STREAM_PARTS))})
    parts = stream.groupBy("source_rank", "part").agg(F.sum("length").alias("part_length"))
    earlier = Window.partitionBy("source_rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_rank", "part", F.coalesce(F.sum("part_length").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("source_rank", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    stream = stream.withColumn("before", F.coalesce(F.sum("length").over(within), F.lit(0))).join(
        parts, ["source_rank", "part"]).withColumn("start", F.col("part_start") + F.col("before"))

    # A document lies in the blocks it touches, once per pass through the stream.
    first = F.col("start") + F.col("pass") * F.col("source_size")
    laid = stream.where("length > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).select(
        "row_id", "source_rank", first.alias("first"), (first + F.col("length")).alias("end"))
    pieces = laid.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("first") / block_words), F.floor((F.col("end") - 1) / block_words))))
    block_start = F.col("block") * block_words
    overlap = F.least(F.col("end"), block_start + F.col("words")) - F.greatest(F.col("first"), block_start)
    taken = pieces.join(schedule, ["source_rank", "block"]).groupBy("row_id").agg(
        F.sum(F.greatest(overlap, F.lit(0))).alias("drawn"))
    drawn = stream.join(taken, "row_id", "left").select(
        *[F.col(c).alias(f"mix_{c}") for c in ("doc_id", "source", "text_hash", "size", "source_size", "target")],
        F.floor(F.coalesce("drawn", F.lit(0)) / F.col("copies")).alias("mix_taken"))
    drawn = staged(drawn, "mix-drawn")
    parts = F.struct(*[drawn[f"mix_{c}"].alias(c) for c in ("size", "source_size", "target", "taken")])
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["mix_doc_id"]) & docs["source"].eqNullSafe(drawn["mix_source"])
                     & (F.xxhash64(docs["text"]) == drawn["mix_text_hash"])).select(
        *[docs[c] for c in docs.columns], parts.alias(mix))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                  block_words: int = 2000) -> DataFrame:
    """Say for each document how many of its words the mix takes.

    Adds ``size`` (words; null text: 0), ``source_size``, ``target`` (words the
    mix wants from the document's source) and ``taken`` (words it takes from
    the document, repeats counted, at most ``most`` times ``size``). Columns of
    these names are replaced. Needs ``doc_id``, ``text`` and ``source``; a null
    source is a source of its own. Rows that are equal in all three share their
    words evenly, rounded down. No rows give no rows.
    """
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    mix = free_name(docs, "mix")
    return with_mix(docs, mix, weights, share, most, block_words).select(*kept, f"{mix}.*")


def draw_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
             block_words: int = 2000) -> DataFrame:
    """Carry out a mix: each document whole, as often as the mix takes it, all columns unchanged.

    The mix may end inside a document. That one counts as taken if at least
    half of its words are, so a source misses its target by at most half a
    document; rows that are equal in id, source and text are rounded alike.
    Documents without words are left out.
    """
    mix = free_name(docs, "mix")
    times = F.round(F.col(f"{mix}.taken") / F.col(f"{mix}.size")).cast("int")
    return with_mix(docs, mix, weights, share, most, block_words).where(F.col(f"{mix}.taken") > 0).withColumn(
        mix, F.explode(F.array_repeat(F.lit(1), times))).drop(mix)
