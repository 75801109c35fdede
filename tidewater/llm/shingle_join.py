"""Link documents whose sets of word shingles overlap, by the Jaccard similarity of the sets.

Shingles are put in one order for the whole corpus, rare ones first. Two sets
that are similar enough then share a shingle among the first few of each, their
prefixes, and with every shingle that both prefixes are longer they share one
more. Each document therefore picks its own prefix length: a longer one brings
more matches to count, but a pair has to match more often before its sets are
compared. The counts of the prefix's shingles tell what each length would cost.

Only half of all shingles, chosen by a bit of their hash, lead the order, so only
those are counted and shuffled. Documents too short for that offer all of theirs.

Shingles in few prefixes give pairs of documents. One in very many, as in a large
group of near copies, gives none: its documents are compared in tiles, and only
the links that connect them leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import staged, whole_text
from tidewater.llm.simhash import connected

#: Odd numbers that spread bits when multiplied modulo 2^64.
FOLD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Bits of a shingle's hash that place it in the order, below those that say how many documents hold it.
KEY_BITS = 48
#: The longest prefix extension, and the cost of comparing two sets in matches counted.
EXTENSIONS = 6
COMPARISON = 30
#: A shingle in more prefixes than this gives no pairs.
LONG_LIST = 100
#: Shingles of all documents in a tile.
TILE = 250_000
#: Word hashes a worker remembers before it starts afresh.
CACHE_SIZE = 500_000


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, width: int):
        self.width = width
        self.hashes: dict[bytes, int] = {}

    def hashed(self, words: list[bytes]) -> np.ndarray:
        if len(self.hashes) > CACHE_SIZE:
            self.hashes = {}
        known = self.hashes
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))

    def __call__(self, text: str) -> np.ndarray:
        words = self.hashed(text.encode("utf-8").lower().split())  # bytes: ASCII rules for both
        if not len(words):
            return words.view(np.int64)
        width = min(self.width, len(words))
        sums = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for i in range(width):
            sums = sums * FOLD + words[i:i + len(sums)]
        return np.unique(((sums ^ (sums >> np.uint64(31))) * MIX).view(np.int64))


def set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set; sets with the same one count as equal."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def for_each_set(docs: DataFrame, width: int, rows: Callable[[list[np.ndarray]], dict], schema: str) -> DataFrame:
    """Rows made from the shingle sets of a batch of documents, where a batch's copies count once."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sets = map(shingler, set(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_pydict(rows([s for s in sets if len(s)]))

    return docs.select(whole_text().alias("text")).mapInArrow(make, schema)


def needed(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with every set similar enough."""
    return -(-size * percent // 100)


def leading(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of the shingles that can be in the prefix, and how many lead the order; -1 if all shingles are the prefix."""
    keys = (shingles >> (64 - KEY_BITS)) & ((1 << KEY_BITS) - 1)
    lead = keys[keys & 1 == 0]
    return (lead, len(lead)) if len(lead) >= len(keys) - needed(len(keys), percent) + EXTENSIONS else (keys, -1)


def count_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """How many documents offer each shingle for their prefix: ``shingle, held``, for those with two or more."""
    def rows(sets: list[np.ndarray]) -> dict:
        shingles, held = np.unique(np.concatenate([leading(s, percent)[0] for s in sets] or [np.zeros(0, np.int64)]), return_counts=True)
        return {"shingle": shingles, "held": held}

    counts = for_each_set(docs, width, rows, "shingle long, held long")
    return counts.repartition("shingle").groupBy("shingle").agg(F.sum("held").alias("held")).where("held > 1")


def offered_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row for every shingle that a set offers for its prefix."""
    def rows(sets: list[np.ndarray]) -> dict:
        offers = [leading(s, percent) for s in sets]
        repeats = [len(offer) for offer, _ in offers]
        return {"shingle": np.concatenate([offer for offer, _ in offers] or [np.zeros(0, np.int64)]),
                "set_id": np.repeat(np.array([set_id(s) for s in sets], np.int64), repeats),
                "size": np.repeat(np.array([len(s) for s in sets], np.int32), repeats),
                "lead": np.repeat(np.array([lead for _, lead in offers], np.int32), repeats)}

    return for_each_set(docs, width, rows, "shingle long, set_id long, size int, lead int")


def prefix_choice(size: int, lead: int, places: np.ndarray, percent: int) -> tuple[int, int]:
    """How many of a set's repeated shingles form its prefix, and how many of them a similar set shares.

    ``places`` are their places in the order, rare ones first. The set's other
    leading shingles are its own and come before them.
    """
    if lead < 0:
        return len(places), 1
    held = 2.0 ** (places >> KEY_BITS)
    costs = {}
    for shared in range(1, EXTENSIONS + 1):
        length = min(len(held), size - needed(size, percent) + shared - (lead - len(held)))
        if length < shared:
            return 0, shared  # nothing similar can exist
        matches = held[:length].sum()
        costs[matches + COMPARISON * matches / shared, length] = shared
    (_, length), shared = min(costs.items())
    return length, shared


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id, size, shared, shingle`` for every prefix shingle that other documents hold too."""
    repeated = offered_shingles(docs, width, percent).join(count_sets(docs, width, percent), "shingle")
    place = F.shiftleft(F.floor(F.log2("held")), KEY_BITS) + F.col("shingle")
    sets = repeated.groupBy("set_id", "size", "lead").agg(F.sort_array(F.collect_set(place)).alias("places"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = [prefix_choice(*row, percent) for row in zip(batch["size"], batch["lead"], batch["places"])]
            yield batch[["set_id", "size"]].assign(
                shared=[shared for _, shared in chosen],
                prefix=[places[:length] & ((1 << KEY_BITS) - 1) for (length, _), places in zip(chosen, batch["places"])])

    chosen = sets.mapInPandas(choose, "set_id long, size int, shared int, prefix array<long>")
    return chosen.select("set_id", "size", "shared", F.explode("prefix").alias("shingle"))


def candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of fitting sizes whose prefixes share as many shingles as the shorter extension asks."""
    other = entries.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "size", "shared")])
    fits = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
    pairs = entries.join(other, "shingle").where((F.col("set_id") < F.col("other_set_id")) & fits)
    counted = pairs.groupBy("set_id", "other_set_id").agg(
        F.count("*").alias("matches"), F.first(F.least("shared", "other_shared")).alias("shared"))
    return counted.where("matches >= shared").select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))


def whole_sets(docs: DataFrame, marks: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """All shingles of the sets in ``members``, taken from one document each."""
    first = marks.join(members, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    chosen = staged(first.select("first_id"), "compared-documents")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            sets = [found for found in map(shingler, batch["text"]) if len(found)]
            yield pd.DataFrame({"set_id": np.array([set_id(found) for found in sets], dtype=np.int64), "shingles": sets})

    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select(whole_text().alias("text"))
    return texts.mapInPandas(shingles, "set_id long, shingles array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    shingles, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    repeated = held > 1
    place, row = np.cumsum(repeated)[place[repeated[place]]] - 1, row[repeated[place]]
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    common = np.diag([len(s) for s in sets]).astype(np.int64)
    np.fill_diagonal(common, 0)
    for first in range(0, int(repeated.sum()), 4096):
        a, b = np.searchsorted(place, (first, first + 4096))
        held_by = np.zeros((len(sets), 4096), dtype=np.float32)
        held_by[row[a:b], place[a:b] - first] = 1
        common += (held_by @ held_by.T).astype(np.int64)
    return common


def tile_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets among those that share a prefix shingle, without a row for every pair."""
    sizes = entries.groupBy("shingle").agg(F.ceil(F.sum("size") / TILE).cast("int").alias("n_tiles"))
    tiled = entries.join(sizes, "shingle").withColumn("tile", F.pmod(F.xxhash64("set_id"), F.col("n_tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    meets = tiled.withColumn("other", other).select(
        "shingle", "set_id", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"))

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_numpy()
        sets = [np.asarray(s) for s in group.column("shingles").to_numpy()]
        size = np.array([len(s) for s in sets])
        common = overlaps(sets)
        near = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        np.fill_diagonal(near, True)
        label = np.arange(len(ids))
        while not np.array_equal(label, lower := np.where(near, label[None, :], len(ids)).min(axis=1)):
            label = lower[lower]
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[label[linked]], "b": ids[linked]})

    return meets.join(sets, "set_id").groupBy("shingle", "left", "right").applyInArrow(compare, "a long, b long")


def similar_links(docs: DataFrame, marks: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all sets of the given similarity."""
    entries = staged(prefixes(docs, width, percent), "prefixes")
    lists = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    entries = staged(entries.join(lists, "shingle"), "shared-prefixes")
    pairs = staged(candidate_pairs(entries.where(F.col("n") <= LONG_LIST).drop("n"), percent), "candidate-pairs")
    crowded = entries.where(F.col("n") > LONG_LIST).select("shingle", "set_id", "size")
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(crowded.select("set_id"))
    sets = staged(whole_sets(docs, marks, members, width), "shingle-sets")

    left, right = (sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), F.size("a_set").alias("m"), F.size("b_set").alias("n"))
    links = compared.where(F.col("common") * 100 >= (F.col("m") + F.col("n") - F.col("common")) * percent)
    return links.select("a", "b").union(tile_links(crowded, sets, percent))


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document under links of at least ``percent`` Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id``: the size of the document's set
    of distinct ``width``-word shingles, and the smallest ``doc_id`` that links
    reach, its own included. Words end at ASCII white space and A-Z count as a-z.
    A text with fewer words than ``width`` is one shingle. Texts without words,
    null ones too, have no set and no links. Repeated rows are linked copies. A
    null ``doc_id`` stays null and its row's text links other rows all the same.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            sets = batch["text"].map(shingler)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sets.map(len),
                                "set_id": pd.array([set_id(s) if len(s) else None for s in sets], dtype="Int64")})

    marks = staged(docs.select("doc_id", whole_text().alias("text")).mapInPandas(
        mark, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long"), "set-marks")
    filled = marks.where("set_id is not null")
    roots = connected(similar_links(docs, filled, width, percent))
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rooted = classes.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = staged(rooted.join(smallest, "root").select("set_id", "component_id"), "similar-sets")
    return marks.join(components, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
