"""Ranked search, similar documents and spelling variants against plain versions, on small rows made up for the test."""

from __future__ import annotations

import collections
import math
import random
import re
import zlib

import pytest

from tidewater.llm import ranking, shingle_join, spelling

SCHEMA = "doc_id long, text string, n long, item string, size string, word string, tile string, set_id string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def with_clashing_columns(spark, rows):
    """Documents whose other columns bear names that the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "a", "b", "c", "d", None) for r in rows], SCHEMA).repartition(3)


def odd_rows():
    return [(900, None), (901, ""), (902, " \n\t "), (903, "Été ÉTÉ 日本 x"), (904, "alpha " * 30_000), (905, "one"), (906, "one"), (907, "ONE")]


# -- Ranked search --------------------------------------------------------------------

def plain_ranking(docs, items, k):
    counted = [(i, collections.Counter(TERM.findall(ascii_lower(t)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    held = collections.Counter(t for _, c in counted for t in c)
    ranked = set()
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 100 - 75 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in TERM.findall(ascii_lower(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        ranked |= {(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k])}
    return ranked


def test_ranking_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(3)
    names = [f"w{i}" for i in range(60)] + ["Émile", "x9"]
    docs = [(i, " ".join(rng.choices(names, k=rng.randint(1, 40)))) for i in range(150)]
    docs += [(i + 500, text) for i, text in docs[:40]] + odd_rows()  # ties between copies
    items = [(i, " ".join(rng.choices(names, k=12))) for i in range(7)] + [(7, "one! one? ALPHA"), (7, "one! one? ALPHA"), (8, ""), (9, None), (10, "unseen")]
    query = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, rank string")
    want = plain_ranking(docs, items, 10)
    assert {tuple(r) for r in ranking.rank_documents(with_clashing_columns(spark, docs), query).collect()} == want
    for name, small in (("BLOCK_ITEMS", 3), ("TILE_DOCS", 16), ("TILE_TERMS", 8)):
        monkeypatch.setattr(ranking, name, small)
    assert {tuple(r) for r in ranking.rank_documents(with_clashing_columns(spark, docs), query).collect()} == want


def test_ranking_without_documents_or_items(spark):
    some, none = with_clashing_columns(spark, [(1, "one two")]), with_clashing_columns(spark, [(1, None)])
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranking.rank_documents(some.limit(0), items).count() == 0
    assert ranking.rank_documents(none, items).count() == 0
    assert ranking.rank_documents(some, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


# -- Similar documents ------------------------------------------------------------------

def plain_groups(docs, width=5, percent=80):
    sets = []
    for i, text in docs:
        words = (text or "").encode().lower().split()
        grams = zip(*(words[k:] for k in range(width))) if len(words) >= width else [tuple(words)] if words else []
        sets.append((i, frozenset(grams)))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(sets[j][0] for j in range(len(sets)) if group[j] == g) for g in set(group)}
    return collections.Counter((i, len(s), first[group[j]]) for j, (i, s) in enumerate(sets))


def near_copies(rng, count, length, changes):
    words = [f"v{rng.randrange(5000)}" for _ in range(length)]
    for _ in range(count):
        copy = list(words)
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(length)] = f"v{rng.randrange(5000)}"
        yield " ".join(copy)


@pytest.mark.parametrize("long_list, tile", [(100, 250_000), (3, 600)])
def test_similar_documents_equal_a_plain_comparison(spark, monkeypatch, long_list, tile):
    rng = random.Random(11)
    passage = " ".join(f"p{i}" for i in range(30))  # shared by documents that are not similar
    texts = [t for length in (6, 12, 40, 150) for t in near_copies(rng, 25, length, max(2, length // 25))]
    texts += [f"{' '.join(f'u{i}x{k}' for k in range(rng.randint(3, 40)))} {passage}" for i in range(40)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(i + 1000, texts[i].upper()) for i in range(20)] + odd_rows()
    monkeypatch.setattr(shingle_join, "LONG_LIST", long_list)
    monkeypatch.setattr(shingle_join, "TILE", tile)
    found = shingle_join.group_similar(with_clashing_columns(spark, docs)).collect()
    assert collections.Counter(map(tuple, found)) == plain_groups(docs)


def test_similar_documents_of_an_empty_table(spark):
    assert shingle_join.group_similar(with_clashing_columns(spark, [(1, "a")]).limit(0)).count() == 0
    assert [tuple(r) for r in shingle_join.group_similar(with_clashing_columns(spark, [(4, None), (None, "a b"), (5, "a b")])).orderBy("doc_id").collect()] \
        == [(None, 1, 5), (4, 0, 4), (5, 1, 5)]


# -- Spelling variants ---------------------------------------------------------------------

def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(docs, every, shortest, rarest):
    counts = collections.Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = ascii_lower(run)
            mark = zlib.crc32(f"{i}:{word}".encode())
            cut = mark % len(word)
            counts[word[:cut] + word[cut + 1:] if mark % every == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= rarest}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        first = min(others, key=lambda v: (-counts[v], v), default=None)
        if first and counts[first] >= 2 * counts[word]:
            form[word] = first
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return rows


@pytest.mark.parametrize("tile", [20_000, 7])
def test_spelling_variants_equal_a_plain_search(spark, monkeypatch, tile):
    rng = random.Random(8)
    letters = "abcdeé÷ÿ"
    words = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(30)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababababab", "z" * 300]

    def slip(word):
        at = rng.randrange(len(word) + 1)
        return word[:at] + rng.choice(["", rng.choice(letters)]) + word[at + rng.choice([0, 1]):]

    docs = [(i, "; ".join(slip(w) if rng.random() < 0.3 else w for w in rng.choices(words, weights=range(1, 36), k=120))) for i in range(60)]
    docs += odd_rows() + [docs[0]]
    monkeypatch.setattr(spelling, "TILE", tile)
    found = spelling.group_variants(with_clashing_columns(spark, docs), every=7).select("word", "n", "n_near", "form", "form_n", "root")
    want = plain_variants(docs, 7, 5, 3)
    assert {tuple(r) for r in found.collect()} == want and sum(r[3] is not None for r in want) > 20


def test_spelling_variants_of_an_empty_table(spark):
    assert spelling.group_variants(with_clashing_columns(spark, [(1, None)])).count() == 0
