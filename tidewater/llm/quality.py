"""Quality rules whose limits adapt to each language and source.

Two fixed rules drop documents that hold next to nothing or mostly repeat
themselves. All other limits are learnt: for each measure, a quantile sketch
per language and source describes what is usual there, and a document is
dropped when it lies far above that range. The range is taken from the half of
the documents below the median, which bad ones with their high values do not
reach until they are the majority. Sketches merge, so every language and source
borrows from the merged sketch of the whole corpus, the more the fewer
documents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, let, staged, whole_text, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Measures with an adaptive upper limit, and the least spread that counts as usual for each.
MEASURES = {"word_length": 3.0, "symbol_share": 0.05, "dup_line_share": 0.4, "repeat_share": 0.15}
#: A document may lie this many spreads (median less 10th percentile) above the median.
SPREADS = 4.0
#: In the limits of a language and source, the whole corpus counts as much as this many documents.
CORPUS_WEIGHT = 50


def repeated_words(found: Column) -> Column:
    """Words that lie in a window of five words occurring twice or more in the text.

    Windows are compared by 64-bit hash. Sorting brings equal ones together,
    so a text of n words takes n log n steps however often it repeats itself.
    """
    def repeats(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(keyed, lambda k: let(F.sort_array(F.transform(
            F.filter(k, lambda x, i: ((i > 0) & (k[F.greatest(i - 1, F.lit(0))]["h"] == x["h"]))
                     | F.coalesce(F.get(k, i + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["at"])), covered))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    windows = F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(found, i, F.lit(WINDOW))))
    return F.when(F.size(found) <= WINDOW, F.lit(0)).otherwise(let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(repeats(h)))).cast("long")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts to each document; a null text counts as empty.

    Columns of the same names are replaced.
    """
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.withColumns({"measured_words": words(text), "measured_lines": lines})
    return counted.withColumns({
        "n_words": F.size("measured_words").cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_lines": F.size("measured_lines").cast("long"),
        "n_dup_lines": (F.size("measured_lines") - F.size(F.array_distinct("measured_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("measured_words")),
    }).drop("measured_words", "measured_lines").withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    })


def quality_limits(measured: DataFrame) -> DataFrame:
    """One row per language and source with the upper limit of each measure."""
    usable = measured.where(~F.col("base_failed"))
    groups = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    corpus = groups.agg(*[F.kll_merge_agg_double(m).alias(f"{m}_corpus") for m in MEASURES])

    def limit(measure: str) -> Column:
        (own, own_low), (common, common_low) = (
            [F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.5, 0.1)] for sketch in (measure, f"{measure}_corpus"))

        def blended(of_group: Column, of_corpus: Column) -> Column:
            return (F.col("n") * of_group + CORPUS_WEIGHT * of_corpus) / (F.col("n") + CORPUS_WEIGHT)

        spread = blended(own - own_low, common - common_low)
        return (blended(own, common) + SPREADS * F.greatest(spread, F.lit(MEASURES[measure] / SPREADS))).alias(f"{measure}_limit")

    return groups.join(F.broadcast(corpus)).select(  # one row of four sketches
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *[limit(m) for m in MEASURES])


def judge_documents(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: false where a fixed rule or a limit of the document's language and source is broken."""
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                           & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.coalesce(F.col(m) <= F.col(f"{m}_limit"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & within).drop(*limits.columns)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, unchanged.

    Documents equal in id and text share one verdict if they also share
    language and source. No documents give no documents.
    """
    keys = ("doc_id", "lang", "source", "text_hash")
    measured = staged(measure_documents(docs.select("doc_id", "lang", "source", "text")).withColumn(
        "text_hash", F.xxhash64("text")).select(*keys, "base_failed", *MEASURES), "quality-measures")
    dropped = staged(judge_documents(measured, quality_limits(measured)).where("not kept").select(
        *[F.col(k).alias(f"dropped_{k}") for k in keys]).distinct(), "quality-dropped")
    same = F.xxhash64(docs["text"]) == F.col("dropped_text_hash")
    for k in keys[:3]:
        same = same & docs[k].eqNullSafe(F.col(f"dropped_{k}"))
    return docs.join(dropped, same, "left_anti")
