"""Find training documents that contain benchmark passages, small changes included.

Every run of nine words is hashed three times, each time under a mask that
ignores some of its positions. A passage with a replaced word therefore still
shares hashes with its original. Shared hashes only propose an alignment of
document and benchmark item; the words on both sides of it decide. An item of
fewer than nine words is hashed whole and has to occur word for word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import staged, whole_text

#: Word positions that count (1) in each mask.
MASKS = ("110110101", "101011011", "111000111")
SPAN = 9
#: Score of the best aligned stretch that counts as an overlap: matching words less PENALTY per replaced one.
MIN_SCORE = 10
PENALTY = 3
#: Items under nine words need this many letters and digits; shorter phrases occur anywhere by chance.
MIN_LETTERS = 20


def plain_words(text: Column) -> Column:
    """Lower-case letter and digit runs, so that case and punctuation don't matter."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def seeds(rows: DataFrame, keys: list[str], masks: Sequence[str] = MASKS) -> DataFrame:
    """One row per mask and run of words as long as it: ``keys``, ``at``, ``mask`` (its number) and ``seed``.

    Needs a column ``words``.
    """
    shortest = min(map(len, masks))

    def masked(at: Column) -> Column:
        hashes = [F.xxhash64(F.lit(n), *[F.get("words", at + i) for i, counts in enumerate(mask) if counts == "1"])
                  for n, mask in enumerate(masks)]
        return F.array(*[h if len(mask) == shortest else F.when(at + len(mask) <= F.size("words"), h)
                         for h, mask in zip(hashes, masks)])

    runs = F.when(F.size("words") >= shortest, F.transform(F.sequence(F.lit(0), F.size("words") - shortest), masked))
    return rows.select(*keys, F.posexplode(runs).alias("at", "masked")).select(
        *keys, "at", F.posexplode("masked").alias("mask", "seed")).where("seed is not null")


def needed_score(n_words: Column) -> Column:
    """Score that an item of ``n_words`` words must reach: all of a short one, else one word may be replaced."""
    return F.when(n_words < SPAN, n_words).otherwise(F.least(F.lit(MIN_SCORE), n_words - 1 - PENALTY))


def aligned_score(document: Column, item: Column, shift: Column) -> Column:
    """Best score of any stretch when item word ``i`` is laid on document word ``i + shift``."""
    steps = F.transform(item, lambda w, i: F.when((i + shift >= 0) & F.coalesce(
        F.get(document, F.greatest(i + shift, F.lit(0))) == w, F.lit(False)), F.lit(1)).otherwise(F.lit(-PENALTY)))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(state: Column, gain: Column) -> Column:
        now = F.greatest(state["now"] + gain, F.lit(0))
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"))

    return F.aggregate(steps, start, step, lambda state: state["best"])


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a stretch of a benchmark item: ``doc_id, text_hash, item_id, score``.

    ``score`` is the best aligned stretch: its matching words less three for
    each replaced one. Items under nine words must occur whole and have
    ``MIN_LETTERS`` letters and digits. Null texts count as empty and match
    nothing. Rows equal in id and text give one result row per item. Other
    columns of the documents are not looked at.
    """
    docs = docs.select("doc_id", "text")
    items = staged(benchmark.select("item_id", plain_words(whole_text()).alias("words")).withColumn("n_words", F.size("words")).where(
        (F.col("n_words") >= SPAN) | (F.length(F.array_join("words", "")) >= MIN_LETTERS)), "benchmark-words")
    short = [r[0] for r in items.where(F.col("n_words") < SPAN).select("n_words").distinct().collect()]  # at most eight lengths
    masks = [*MASKS, *["1" * n for n in sorted(short)]]
    whole = F.get(F.array(*[F.lit(len(mask)) for mask in masks]), F.col("mask")) == F.col("n_words")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(whole_text()).alias("words"))
    item_seeds = staged(seeds(items, ["item_id", "n_words"], masks).where((F.col("mask") < len(MASKS)) | whole).select(
        "item_id", F.col("at").alias("item_at"), "seed").distinct(), "benchmark-seeds")
    hits = staged(seeds(keyed, ["doc_id", "text_hash"], masks).join(item_seeds, "seed").select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.col("item_id").alias("hit_item"),
        (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "benchmark-hits")

    aligned = docs.withColumn("text_hash", F.xxhash64("text")).join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))).select(
        "doc_id", "text_hash", "hit_item", "shift", plain_words(whole_text()).alias("words"))
    item_words = items.select("item_id", F.col("words").alias("item_words"), needed_score(F.col("n_words")).alias("needed"))
    scored = aligned.join(item_words, F.col("hit_item").eqNullSafe(F.col("item_id"))).select(
        "doc_id", "text_hash", "item_id", "needed", aligned_score(F.col("words"), F.col("item_words"), F.col("shift")).alias("score"))
    return scored.where(F.col("score") >= F.col("needed")).groupBy("doc_id", "text_hash", "item_id").agg(F.max("score").alias("score"))


def remove_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark stretch, unchanged."""
    found = staged(find_overlaps(docs, benchmark).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct(), "benchmark-overlaps")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["hit_hash"]), "left_anti")
