"""Clean a raw text corpus and cut it into training shards.

Each stage takes the session, the documents that are left and the folder of
the other input tables, and returns the documents it keeps. ``run`` writes
every stage's result to the cluster's shared folder, so a restart or a lost
executor goes back to the last stage and not to the raw corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.common import read_table, staged
from tidewater.llm.decontamination import remove_overlaps
from tidewater.llm.mixing import draw_mix
from tidewater.llm.quality import keep_good_documents
from tidewater.llm.sharding import assign_shards
from tidewater.llm.simhash import keep_one_of_each


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a fixed rule or an adaptive limit of their language and source."""
    return keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return remove_overlaps(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources reach their target weights."""
    return draw_mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into eight shards of equal bytes."""
    return assign_shards(docs, shards=8)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
