"""The corpus operators with production parameters, as functions of ``(spark, folder)``.

Each reads its whole table from ``folder`` and returns one row per document,
page or conversation, with digests that make two runs easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.chat import canonical_turns, train_role_model, write_transcripts
from tidewater.llm.common import read_table, staged, whole_text
from tidewater.llm.decontamination import find_overlaps
from tidewater.llm.mixing import mix_documents
from tidewater.llm.pages import main_text
from tidewater.llm.personal_data import KINDS, find_personal_data, span_list, train_span_model
from tidewater.llm.quality import MEASURES, judge_documents, measure_documents, quality_limits
from tidewater.llm.repeats import remove_repeats
from tidewater.llm.ranking import rank_documents
from tidewater.llm.sharding import assign_shards
from tidewater.llm.shingle_join import group_similar
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.spelling import group_variants
from tidewater.llm.tokens import token_count


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs.withColumn("text_crc32", F.crc32(whole_text())), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    measured = staged(measure_documents(docs).drop("text"), "quality-measures")
    return judge_documents(measured, quality_limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES)


def count_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                          token_count(docs, file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")


def find_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items found in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, folder, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("score").alias("score"))


def list_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_span_model(spark))
    counts = [F.size(F.filter("strict_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("strict_spans")), 256).alias("base_sha256"),
                        span_list(F.col("all_spans")).alias("spans"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without its repeated 400-byte strings."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as canonical turns, with roles recovered where a turn has none."""
    turns = read_table(spark, folder, "conversations")
    parsed = write_transcripts(turns).withColumn("parsed", canonical_turns(
        F.col("transcript"), train_role_model(turns), F.col("context")))
    return parsed.select("conv_id", "part", F.size("parsed.roles").alias("n_turns"), "parsed.roles", "parsed.rendered")


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with its frequency, near words and usual form."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_variants(docs).select("word", "form", "root", "n", "n_near", "form_n")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group under links of 0.8 similarity between sets of five-word shingles."""
    return group_similar(read_table(spark, folder, "documents").select("doc_id", "text"))


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, folder, "benchmark"), k=10)
