"""Find near-duplicate documents by SimHash fingerprint.

A fingerprint has a bit for each of 64 positions, set when more than half of
the document's shingle hashes set it. Documents whose fingerprints differ in
at most ``radius`` bits are linked, and links join into groups.

Equal fingerprints collapse to one before anything is compared. The distinct
ones are packed into tiles, each holding fingerprints with the same number of
set bits in each of four 16-bit quarters. Two fingerprints within the radius
have quarter counts that differ by no more than the radius in total, so only
tiles with such counts meet; within a pair of tiles numpy compares all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import staged

QUARTERS = 4
#: A tile's key has its four counts as digits to this base, so near counts are a fixed difference apart.
PLACE = 64
#: Fingerprints per tile; a tile pair compares at most the square of this.
TILE = 2048
SEED = 42


def fingerprint_text(text: str, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A-Z count as a-z and words end at ASCII white space. A text with fewer
    words than ``shingle`` is one shingle; a text without words has
    fingerprint zero.
    """
    found = text.encode("utf-8").lower().split()  # bytes: ASCII rules for both
    if not found:
        return 0
    grams = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) > shingle else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = counts * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def tile_steps(radius: int) -> list[int]:
    """Differences between the keys of tiles that have to meet, each unordered pair of tiles once."""
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    return [key for s in steps if (key := sum(n * PLACE ** i for i, n in enumerate(s))) >= 0]


def spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between fingerprints within ``radius`` bits, fewest that keep all of them connected."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for start in range(0, len(a), 256):
        rows, columns = np.nonzero(np.bitwise_count(a[start:start + 256, None] ^ b[None, :]) <= radius)
        for x, y in zip(a[start + rows].tolist(), b[columns].tolist()):
            if x != y and (p := root(x)) != (q := root(y)):
                parent[p] = q
                links.append((x, y))
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits of each other."""
    quarter = 64 // QUARTERS
    key = sum((F.bit_count(F.shiftrightunsigned("print", quarter * i).bitwiseAND(F.lit((1 << quarter) - 1))) * F.lit(PLACE ** i)
               for i in range(QUARTERS)), F.lit(0)).cast("long")
    cells = prints.select("print", key.alias("key"))
    # A cell with many fingerprints is split into as many tiles as it needs.
    sizes = cells.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("n_tiles"))
    cells = cells.join(sizes, "key").withColumn("tile", F.pmod(F.xxhash64("print"), F.col("n_tiles")))
    tiles = staged(cells.groupBy("key", "tile").agg(F.collect_list("print").alias("prints")), "simhash-tiles")

    meets = tiles.withColumn("step", F.explode(F.array(*[F.lit(s).cast("long") for s in tile_steps(radius)]))).select(
        (F.col("key") + F.col("step")).alias("key"), (F.col("step") == 0).alias("same_cell"),
        F.col("tile").alias("left_tile"), F.col("prints").alias("left_prints"))
    pairs = meets.join(tiles, "key").where(~F.col("same_cell") | (F.col("left_tile") <= F.col("tile")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["left_prints"], batch["prints"]):
                links = spanning_links(np.asarray(a, "int64"), np.asarray(b, "int64"), radius)
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"])

    return pairs.select("left_prints", "prints").mapInPandas(compare, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node, root``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then its smaller neighbours too. The
    links shrink to stars in a number of rounds that grows with the logarithm
    of the longest chain. Each round is written out, which ends its lineage.
    """
    links = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()):
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link"))
        links = staged(small.select("link.*").where("node <> root").distinct(), "links")
    return links


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (16 hex digits),
    ``component_id`` and ``root``. ``component_id`` is the smallest ``doc_id``
    reachable through fingerprints at most ``radius`` bits apart, the row's own
    included; it is null only when no row of the group has an id. ``root``
    names the group even then. A null text counts as empty, and all texts
    without words form one group. Repeated rows are rows of one group.
    """
    marks = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               fingerprint(F.col("text"), shingle).alias("print")), "simhash-prints")
    classes = staged(marks.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = connected(near_links(classes.select("print"), radius))
    grouped = classes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = staged(grouped.join(smallest, "root").select("print", "root", "component_id"), "simhash-components")
    return marks.join(components, "print").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "root")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest ``doc_id``, unchanged.

    Among rows with the same id (or none) the smallest text hash decides, and
    of rows equal in both, any one stays.
    """
    groups = near_duplicates(docs, shingle, radius)
    copies = groups.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    chosen = staged(copies.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies")).alias("first")).select(
        F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash"),
        F.col("first.copies").alias("chosen_copies")), "simhash-chosen")
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(F.col("chosen_id")) & (F.xxhash64(docs["text"]) == F.col("chosen_hash")))
    single = kept.where("chosen_copies = 1")
    repeated = kept.where("chosen_copies > 1").dropDuplicates(["chosen_id", "chosen_hash"])
    return single.union(repeated).select(*docs.columns)
