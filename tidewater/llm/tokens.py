"""Count the subword tokens of every text without moving any text between machines.

A byte-level BPE tokenizer first splits a text into pre-tokens (words,
numbers, punctuation, white space) and encodes each by itself, so a text's
length is the sum over its pre-tokens. Two tables give those lengths. The
first holds the tokenizer's own vocabulary, which is the list of the most
frequent pieces of text, is bounded by the vocabulary's size and is broadcast
once. The second is a cache in each worker that learns the other pre-tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE tokenizers.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Blocks whose characters have kept their class in every Unicode version since 6.0. Texts with others go to the library whole.
STABLE = (r"\u0000-ͷ΄-ԧḀ-ỿ -⁤₠-₵℀-↉←-⏳①-⛿"
          r"ぁ-ゖ゙-ヿ一-龥가-힣！-～\U0001F300-\U0001F64F")
#: Pre-tokens a worker remembers before it starts afresh; longer ones are not kept.
CACHE_SIZE = 500_000
CACHE_LENGTH = 64


class TokenCounter:
    """Counts tokens of single texts exactly as the tokenizer's ``encode`` does."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(PRE_TOKEN).findall
        self.odd = regex.compile(f"[^{STABLE}]").search
        self.frequent = frequent
        self.lengths = dict(frequent)

    def encoded(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if self.odd(text):
            return self.encoded([text])[0]
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self.count_plain, parts))

    def count_plain(self, text: str) -> int:
        pieces = self.split(text)
        try:
            return sum(map(self.lengths.__getitem__, pieces))
        except KeyError:
            if len(self.lengths) > CACHE_SIZE:
                self.lengths = dict(self.frequent)
            missing = [p for p in set(pieces) if p not in self.lengths]
            found = dict(zip(missing, self.encoded(missing)))
            total = sum(found[p] if p in found else self.lengths[p] for p in pieces)
            self.lengths.update((p, n) for p, n in found.items() if len(p) <= CACHE_LENGTH)
            return total


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are pre-tokens by themselves."""
    tokenizer = Tokenizer.from_str(definition)
    entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    whole = regex.compile(PRE_TOKEN)
    entries = [e for e in entries if e and "\ufffd" not in e and whole.fullmatch(e)]
    return {e: len(c.ids) for e, c in zip(entries, tokenizer.encode_batch(entries, add_special_tokens=False))}


def token_count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """A column with each text's number of tokens; null and empty texts have none.

    ``tokenizer_file`` is a ``tokenizers`` JSON file with byte-level
    pre-tokens. It is read once here and travels with the job, so executors
    need no copy. Strings of special tokens inside a text count as one token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = json.loads(definition)
    if kind.get("normalizer") or (kind.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or kind["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError(f"{tokenizer_file}: only plain byte-level tokenizers are supported")
    tables = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*tables.value)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return count(F.coalesce(F.col(text), F.lit("")))
