"""Group the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced character turns one
into the other. That character lies in one half of the word, so the other half
is the same in both. The vocabulary, each word between delimiters, is indexed
by the order of its suffixes, once as written and once backwards. A search
matches the end of a word exactly, which gives an interval of suffix ranks, and
extends it leftwards over the rest with at most one difference; in the
backwards index the same search starts from the word's first half.

Near words thus share their first or last two characters, so the vocabulary is
split by these, and large parts are split further into tiles. A task indexes one
tile and searches the words of another in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import staged, whole_text

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"([A-Za-zÀ-ÿ]+)"
#: Words of a tile.
TILE = 20_000
DELIMITER = 1


def count_words(docs: DataFrame, every: int, shortest: int, rarest: int) -> DataFrame:
    """``word`` and its occurrences ``n``; one occurrence in ``every`` loses a character first.

    A hash of document and word chooses the occurrences and the character.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
                       F.explode(F.regexp_extract_all(whole_text(), F.lit(LETTERS), F.lit(1))).alias("run"))
    words = runs.where(F.length("run") >= shortest).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))
    marked = words.select("word", F.crc32(F.concat("doc_id", F.lit(":"), "word")).alias("mark"))
    cut = (F.col("mark") % F.length("word")).cast("int")
    thinned = F.when(F.col("mark") % every == 0, F.concat(F.left("word", cut), F.substr("word", cut + 2))).otherwise(F.col("word"))
    counts = marked.select(thinned.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.length("word") >= shortest) & (F.col("n") >= rarest))


def shared_end(length: int) -> int:
    """Characters that a word of this length surely shares with every near word at its start or at its end."""
    return (length - 1) // 2


class SuffixRanks:
    """An index of distinct words that finds the interval of suffixes starting with a given string.

    ``step`` extends the string by one symbol to the left. An interval is a
    pair of ranks, the end exclusive.
    """

    def __init__(self, words: list[np.ndarray]):
        bounded = [np.concatenate(([DELIMITER], w)) for w in words]
        text = np.concatenate([*bounded, [DELIMITER, 0]])
        self.word_starts = np.cumsum([0, *map(len, bounded)])[:-1]
        self.suffixes = self.sorted_suffixes(text)
        self.size = len(text) + 1
        before = text[self.suffixes - 1]
        self.places = np.sort(before * self.size + np.arange(len(text)))

    @staticmethod
    def sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Starts of all suffixes in order, by ranks of their first 1, 2, 4, ... symbols."""
        rank, width = np.unique(text, return_inverse=True)[1], 1
        while True:
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            both = rank * (len(text) + 1) + after
            order = np.argsort(both, kind="stable")
            rank[order] = np.cumsum(np.concatenate(([0], np.diff(both[order]) != 0)))
            if rank[order[-1]] == len(text) - 1 or width > len(text):
                return order
            width *= 2

    def step(self, symbol: np.ndarray | int, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, symbol * self.size + ranks)

    def words_at(self, ranks: np.ndarray) -> np.ndarray:
        """Numbers of the words whose opening delimiter starts these suffixes."""
        return np.searchsorted(self.word_starts, self.suffixes[ranks])


def search_near(index: SuffixRanks, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, indexed word) that differ by one symbol outside the row's shared end.

    ``words`` has one word a row, all of one length, backwards.
    """
    length = words.shape[1]
    shared = shared_end(length)
    exact = np.tile(index.step(DELIMITER, np.array([0, index.size - 1])), (len(words), 1))
    query = np.arange(len(words))
    for at in range(shared):
        exact = index.step(words[query, at, None], exact)
        query, exact = query[exact[:, 0] < exact[:, 1]], exact[exact[:, 0] < exact[:, 1]]

    changed_query, changed = query[:0], exact[:0]  # one difference so far
    for at in range(shared, length + 1):
        other = index.step(symbols[None, :, None], exact[:, None, :])  # every symbol that can come next
        row, symbol = np.nonzero(other[..., 0] < other[..., 1])
        other = other[row, symbol]
        changed_query, changed = np.concatenate([changed_query, query[row]]), np.vstack([changed, other])  # inserted
        wanted = words[:, at] if at < length else np.full(len(words), DELIMITER)
        changed = index.step(wanted[changed_query, None], changed)
        if at < length:
            replaced = symbols[symbol] != wanted[query[row]]
            changed_query = np.concatenate([changed_query, query[row][replaced], query])
            changed = np.vstack([changed, other[replaced], exact])  # replaced, deleted
            exact = index.step(wanted[query, None], exact)
        found = changed[:, 0] < changed[:, 1]
        changed_query, changed = changed_query[found], changed[found]
        query, exact = query[exact[:, 0] < exact[:, 1]], exact[exact[:, 0] < exact[:, 1]]
    return changed_query, index.words_at(changed[:, 0])


def near_pairs(indexed: list[str], searched: list[str], backwards: bool) -> pd.DataFrame:
    """Near words of two lists that share their last half, or their first with ``backwards``."""
    turn = slice(None, None, -1 if backwards else 1)
    code = lambda word: np.frombuffer(word[turn].encode("utf-32-le"), dtype="<u4").astype(np.int64) + DELIMITER + 1
    coded = [code(w) for w in indexed]
    index, symbols = SuffixRanks(coded), np.unique(np.concatenate(coded))
    lengths = np.array([len(w) for w in searched])
    pairs = []
    for length in np.unique(lengths):
        rows = np.nonzero(lengths == length)[0]
        for part in np.array_split(rows, len(rows) // 4096 + 1):
            words = np.stack([code(searched[r])[::-1] for r in part])
            pairs += [(searched[part[q]], indexed[f]) for q, f in zip(*search_near(index, symbols, words))]
    return pd.DataFrame(pairs, columns=["word", "near"]).drop_duplicates()


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """Every pair of near words, in both directions, once: ``word, near``."""
    affix = F.lit(min(2, shared_end(shortest)))
    ends = F.explode(F.array(F.struct(F.lit(True).alias("backwards"), F.left("word", affix).alias("affix")),
                             F.struct(F.lit(False).alias("backwards"), F.right("word", affix).alias("affix"))))
    parts = words.select("word", ends.alias("end")).select("word", "end.*")
    sizes = parts.groupBy("backwards", "affix").agg(F.ceil(F.count("*") / TILE).alias("n_tiles"))
    tiles = staged(parts.join(sizes, ["backwards", "affix"]).groupBy(
        "backwards", "affix", F.pmod(F.xxhash64("word"), F.col("n_tiles")).alias("tile")).agg(
        F.collect_list("word").alias("words")), "word-tiles")
    others = tiles.select("backwards", "affix", F.col("tile").alias("other_tile"), F.col("words").alias("other_words"))
    meets = tiles.join(others, ["backwards", "affix"]).where("tile <= other_tile")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for backwards, indexed, searched in zip(batch["backwards"], batch["words"], batch["other_words"]):
                yield near_pairs(list(indexed), list(searched), backwards)

    found = meets.select("backwards", "words", "other_words").repartition(F.rand(1)).mapInPandas(search, "word string, near string")
    return found.union(found.select("near", "word")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a form has none itself: ``word, root``. Each round doubles the steps taken."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(roots.join(onward, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return roots


def group_variants(docs: DataFrame, every: int = 97, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """The words of ``docs`` with their usual forms: ``word, n, n_near, form, form_n, root``.

    A word's ``form`` is its most frequent near word (the first in code-point
    order among equals), if that occurs at least twice as often as the word.
    ``root`` is the last word that forms lead to, or the word itself. Words are
    runs of Latin letters of at least ``shortest`` characters that occur at
    least ``rarest`` times; A-Z count as a-z. One in ``every`` occurrences loses
    a character first, which tells how well the groups repair known slips.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no words, and a null id counts as an empty one. Repeated
    rows count again.
    """
    words = staged(count_words(docs, every, shortest, rarest), "words")
    near = staged(near_words(words, shortest), "near-words").join(
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    nearest = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first"))
    usual = -F.col("first.less") >= 2 * F.col("n")
    formed = staged(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("first.near")).alias("form"), F.when(usual, -F.col("first.less")).alias("form_n")), "word-forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
