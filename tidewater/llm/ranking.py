"""Rank all documents of a corpus for each of a set of query texts, by BM25 in whole numbers.

The query texts come in blocks, whatever their number, and a block's terms are
the only ones that count: one pass turns every document into its counts of
them. A second pass lays tiles of documents out as dense matrices of term
impacts and multiplies them with the block's term weights, so that BLAS scores
thousands of pairs at a time. Impacts and weights are whole numbers and every
partial sum stays below 2^53, where doubles are exact. Each task keeps the best
documents it has seen for every query text and returns only those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import staged, whole_text

#: ASCII letters and digits and all other characters make terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A block of query texts ends at either limit; one longer text is a block by itself.
BLOCK_ITEMS = 1024
BLOCK_CHARS = 4_000_000
#: Documents and terms of one dense tile.
TILE_DOCS = 1024
TILE_TERMS = 2048
#: Impacts stay below this.
IMPACT = 1_000_000
NO_ID = np.iinfo("int64").max


def text_terms(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The distinct ``(item_id, text)`` rows in blocks that the driver can hold."""
    block, chars = [], 0
    for item, text in items.select("item_id", whole_text()).distinct().toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or chars + len(text) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append((item, text))
        chars += len(text)
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which terms of ``vocabulary`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = vocabulary.get
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                found = text_terms(text)
                lengths.append(len(found))
                held = Counter(place(t, -1) for t in found)
                held.pop(-1, None)
                terms.extend(held)
                counts.extend(held.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(values, "int32")) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, "int64"), *lists],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


class BestDocuments:
    """The ``k`` best documents of every query text so far; of equal scores the smaller id wins."""

    def __init__(self, k: int, items: int):
        self.k = k
        self.scores = np.zeros((k, items), dtype=np.int64)
        self.ids = np.full((k, items), NO_ID)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = ((scores >= self.scores[-1]) & (scores > 0)).any(axis=1)
        scores = np.vstack([self.scores, scores[rows]])
        ids = np.vstack([self.ids, np.broadcast_to(ids[rows, None], (rows.sum(), scores.shape[1]))])
        order = np.lexsort((ids, -scores), axis=0)[:self.k]
        self.scores, self.ids = np.take_along_axis(scores, order, 0), np.take_along_axis(ids, order, 0)

    def rows(self) -> pd.DataFrame:
        place, item = np.nonzero(self.scores)
        return pd.DataFrame({"item": item, "doc_id": self.ids[place, item], "score": self.scores[place, item]})


def item_weights(block: list[tuple], vocabulary: dict[bytes, int], weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Term, item and weight times occurrences of every term of every item, by term."""
    cells = sorted((vocabulary[term], item, n) for item, (_, text) in enumerate(block)
                   for term, n in Counter(text_terms(text)).items())
    terms, items, counts = np.array(cells, dtype=np.int64).reshape(-1, 3).T
    return terms, items, counts * weights[terms]


def best_of_block(postings: DataFrame, cells: tuple[np.ndarray, ...], n_items: int, n_docs: int, total: int, k: int) -> DataFrame:
    """Every task's ``k`` best documents for each item: ``item, doc_id, score``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(k, n_items)
        terms, items, weights = cells
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(start, TILE_DOCS)
                size = 100 - 75 + 75 * tile.column("n").to_numpy() * n_docs // total
                held = tile.column("terms")
                row = np.repeat(np.arange(tile.num_rows), held.value_lengths().to_numpy())
                term = held.flatten().to_numpy()
                tf = tile.column("counts").flatten().to_numpy().astype(np.int64)
                impact = 1000 * IMPACT * tf // (1000 * tf + 8 * size[row])
                scores = np.zeros((tile.num_rows, n_items), dtype=np.int64)
                for first in range(0, terms[-1] + 1, TILE_TERMS):
                    a, b = np.searchsorted(terms, (first, first + TILE_TERMS))
                    heaviest = np.bincount(items[a:b], weights[a:b]).max(initial=0)
                    exact = np.float64 if heaviest * IMPACT < 2 ** 53 else np.int64
                    right = np.zeros((TILE_TERMS, n_items), dtype=exact)
                    right[terms[a:b] - first, items[a:b]] = weights[a:b]
                    left = np.zeros((tile.num_rows, TILE_TERMS), dtype=exact)
                    here = (term >= first) & (term < first + TILE_TERMS)
                    left[row[here], term[here] - first] = impact[here]
                    scores += (left @ right).astype(np.int64)
                best.add(tile.column("doc_id").fill_null(NO_ID).to_numpy(), scores)
        yield pa.RecordBatch.from_pandas(best.rows(), preserve_index=False)

    return postings.where("size(terms) > 0").mapInArrow(score, "item long, doc_id long, score long")


def rank_block(docs: DataFrame, block: list[tuple], k: int) -> DataFrame | None:
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, text in block for t in text_terms(text)}))}
    if not vocabulary:
        return None
    postings = staged(count_terms(docs, vocabulary), "term-counts")
    n_docs, total = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()])
    found = best_of_block(postings, item_weights(block, vocabulary, weights), len(block), n_docs, total, k)
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, *row[:1]) for i, row in enumerate(block)], "item long, item_id long")
    return staged(ranked.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"), "ranked")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``, with whole numbers as ids; other columns are ignored. Scores are
    above 0 and equal ones go by ascending ``doc_id``, null last. A null or
    empty text has no terms: it is no document and an item without results.
    Repeated documents each take a rank, repeated items count once, and items
    that share an id but not the text are ranked by themselves.

    The documents are read once for every ``BLOCK_ITEMS`` items.
    """
    ranked = [r for block in item_blocks(items) if (r := rank_block(docs, block, k)) is not None]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, ranked) if ranked else empty
