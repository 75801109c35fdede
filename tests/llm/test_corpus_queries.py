"""The corpus queries as a whole: what their columns say about a table made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest

from tidewater.llm import queries

#: Made-up personal data in made-up text.
TEXTS = [
    "mail ann@example.org or bob@mail.example.net, host 10.0.0.7, not 300.1.1.1",
    "card 4539 1488 0343 6467, phone +44 20 7946 0958 and 4539 1488 0343 6468",
    None, "", "é 日本 x@y.zz 1.2.3.4 5.6.7.8", "nothing here",
]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, text, "en", "s", None) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def luhn(number):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(number)))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, valid in rules for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_personal_data_counts_and_digest(spark, folder):
    found = {r["doc_id"]: r for r in queries.list_personal_data(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        want = plain_spans(text)
        for kind in ("email", "ip", "card", "phone"):
            assert found[i][f"n_{kind}"] == sum(k == kind for k, _, _ in want)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in want]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[i]["spans"].split(","))
