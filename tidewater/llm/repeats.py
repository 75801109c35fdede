"""Remove text passages that occur more than once anywhere in a corpus.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also
starts somewhere else. The search refines buckets of string positions, as
bucket-pointer refinement does for suffix arrays: positions whose strings
begin alike share a bucket, and the bucket of a longer string follows from the
buckets at its start and at a later offset. Here a bucket's pointer is a
64-bit hash of its common prefix, so tasks agree on it without a global sort,
and a bucket is left alone once its members are known to be equal or alone.

To keep the shuffled data small, neighbouring positions travel as one run: all
strings whose smallest q-gram pointer is the same. Equal strings have the same
smallest pointer, so they are only ever found in runs of the same bucket.
Runs with equal content, summed up over all their strings, are repeats as a
whole. Where a bucket holds different contents, one run of each is split again
with longer q-grams, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, staged, whole_text

LENGTH = 400
#: Bytes of the q-grams that bucket the runs, from the first round to the last.
GRAMS = (128, 328, LENGTH)
#: Positions handled at once, which bounds the memory a very long text takes.
CHUNK = 1 << 20
_ODD1, _ODD2, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(32)
RUN = "doc_id long, text_hash long, start long, length long, anchor long, content long, known boolean"


def mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD1
    return x ^ (x >> _HALF)


def longer(pointers: np.ndarray, offset: int) -> np.ndarray:
    """Pointers of longer strings from the buckets at their start and at a later offset."""
    return mixed(pointers[:-offset] * _ODD2 + pointers[offset:]) if offset else pointers


def bucket_pointers(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the bucket pointer of the string of that length at every position."""
    found, pointers, size = {}, mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while True:
        for n in lengths:
            if size <= n < 2 * size:
                found[n] = longer(pointers, n - size)
        if len(found) == len(set(lengths)):
            return [found[n] for n in lengths]
        pointers, size = longer(pointers, size), 2 * size


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def runs_of(text: bytes, start: int, count: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs among the ``count`` strings from ``start``, and the positions that repeat within this stretch."""
    data = np.frombuffer(text, np.uint8, count + LENGTH - 1, start)
    grams, strings = bucket_pointers(data, (gram, LENGTH))
    anchors = smallest_within(grams, LENGTH - gram + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.concatenate([first[1:], [count]]) - 1
    # Every string counts: in text that repeats itself a run is far longer than its two end strings.
    content = (np.add.reduceat(mixed(strings), first) + (last - first).astype(np.uint64)
               if gram < LENGTH else np.zeros(len(first), np.uint64))
    ordered = np.sort(strings)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = np.flatnonzero(np.isin(strings, twice)) if len(twice) else np.empty(0, np.int64)
    return first + start, last - first + 1, anchors[first], content, repeated + start


def find_runs(gram: int):
    """Runs of the given stretches of positions; ``known`` ones are already seen to repeat."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, (text, stretches) in enumerate(zip(batch["text"], batch["stretches"])):
                data = text.encode("utf-8")
                for stretch in stretches:
                    end = stretch["start"] + stretch["length"]
                    for start in range(stretch["start"], end, CHUNK):
                        first, length, anchor, content, repeated = runs_of(data, start, min(CHUNK, end - start), gram)
                        parts.append((np.full(len(first), row), first, length, anchor, content, np.zeros(len(first), bool)))
                        if len(repeated):
                            heads = np.flatnonzero(np.diff(repeated, prepend=-9) != 1)
                            none = np.zeros(len(heads), np.uint64)
                            parts.append((np.full(len(heads), row), repeated[heads], np.diff(np.append(heads, len(repeated))),
                                          none, none, np.ones(len(heads), bool)))
            if parts:
                row, first, length, anchor, content, known = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].take(row).array, "text_hash": batch["text_hash"].take(row).array,
                    "start": first, "length": length, "anchor": anchor.view("int64"), "content": content.view("int64"), "known": known})
    return find


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Start positions of all repeated strings: ``doc_id, text_hash, start, length``, as stretches of positions."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.octet_length("text") >= LENGTH)
    open_texts = texts.withColumn("stretches", F.array(F.struct(
        F.lit(0).cast("long").alias("start"), (F.octet_length("text") - LENGTH + 1).cast("long").alias("length"))))
    known = None
    for gram in GRAMS:
        runs = staged(open_texts.select("doc_id", "text_hash", "text", "stretches").mapInPandas(find_runs(gram), RUN)
                      .withColumn("run", F.monotonically_increasing_id()), "repeat-runs")
        found = runs.where("known").select("doc_id", "text_hash", "start", "length")
        # In the last round a run's bucket is the string itself, so its content needs no look.
        keys = ["anchor", "content"] if gram < LENGTH else ["anchor"]
        contents = runs.where("not known").groupBy(*keys).agg(
            F.count("*").alias("copies"), *[F.min("run").alias("run")] * (gram < LENGTH))
        if gram < LENGTH:
            contents = staged(contents, "repeat-contents")
        equal = staged(contents.where("copies > 1").select(*keys), "repeat-equal")
        found = found.union(runs.where("not known").join(equal, keys).select("doc_id", "text_hash", "start", "length"))
        known = found if known is None else known.union(found)
        if gram < LENGTH:
            mixed_buckets = contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
            split = staged(contents.join(mixed_buckets, "anchor").select("run"), "repeat-split")
            stretches = staged(runs.join(split, "run").groupBy("doc_id", "text_hash").agg(
                F.collect_list(F.struct("start", "length")).alias("stretches")).select(
                F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash"), "stretches"), "repeat-stretches")
            open_texts = texts.join(stretches, F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_hash") == F.col("run_hash")))
    return known


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (removed runs of bytes).

    Strings are judged on the input, overlaps and repeats within one document
    included; no string spans two documents. ``kept`` is binary, since a cut
    may fall inside a character. A null text counts as empty. Rows equal in id
    and text repeat each other like any others. Columns of these names are
    replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("kept", "n_removed", "n_spans")]
    removed = staged(repeated_stretches(docs).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length") - 1 + LENGTH).alias("end")))).alias("cuts")).select(
        F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "cuts"), "repeat-cuts")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, cuts):
            data, at, kept, n_removed, n_spans, open_end = text.encode("utf-8"), 0, [], 0, 0, -1
            for span in spans if spans is not None else ():
                start, end = max(span["start"], at), span["end"]
                if span["start"] > open_end:
                    n_spans += 1
                if end > at:
                    kept.append(data[at:start])
                    n_removed += end - start
                    at = end
                open_end = max(open_end, end)
            rows.append((b"".join([*kept, data[at:]]), n_removed, n_spans))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    joined = docs.join(removed, docs["doc_id"].eqNullSafe(removed["cut_id"]) & (F.xxhash64(docs["text"]) == removed["cut_hash"]), "left")
    name = free_name(docs, "cut")
    return joined.select(*[docs[c] for c in columns], cut(F.coalesce(docs["text"], F.lit("")), removed["cuts"]).alias(name)).select(
        *columns, f"{name}.*")
