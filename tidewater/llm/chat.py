"""Turn chat transcripts into canonical turns.

A transcript is plain text in which speakers are marked in many ways or not at
all. Its lines are read as the visible signs of a hidden Markov model whose
states are the roles: a line's sign combines its speaker marker, its length
and whether an empty line comes before it. Viterbi's algorithm finds the most
likely roles, and each speaker's lines become one turn.

Stored turns are written so that nothing in their text is taken for a speaker:
each starts with its role, or an empty one, as ``<|role|>``, and its further
lines start with ``LITERAL``. Such roles are certain.

The model's probabilities are counted on turns whose role is known.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Speaker names in transcripts and the role each stands for.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "me": "user", "customer": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant", "agent": "assistant",
}
#: A marker at the start of a line; "a) yes" and "(a) yes" are items of a list.
MARKER = re.compile(r"\s*(?!\(?[aq]\)(?!\s*:))(?:[#*\[<|(]+\s*)?(" + "|".join(sorted(SPEAKERS, key=len, reverse=True)) + r")(?:\s*[*\]>|)]+\s*:?|\s*:)[*\s]*", re.I)
#: Start of a stored turn, and of each further line of its text.
STORED, LITERAL = re.compile(r"<\|(" + "|".join(ROLES) + r"|)\|>"), "\x1f"
LONG_LINE = 200
#: Turns of a conversation that are read together; a longer one is parsed in parts of this many.
PART_TURNS = 512
#: Turns of the part before that are read again as context.
CONTEXT_TURNS = 128


class Sign(NamedTuple):
    """What a line shows of its speaker."""

    role: str  # named by a marker, or empty
    certain: bool  # whether the role is a stored one
    same: bool  # whether the line can only belong to the speaker before
    long: bool
    gap: bool  # whether an empty line comes before


def read_line(line: str, gap: bool) -> tuple[Sign, str]:
    """A line's sign and its text without markers."""
    if line.startswith(LITERAL):
        return Sign("", False, True, False, False), line[len(LITERAL):]
    stored = STORED.match(line)
    text = line[stored.end():] if stored else line
    if stored and stored[1]:
        return Sign(stored[1], True, False, len(text) > LONG_LINE, gap), text
    found = MARKER.match(text)
    return (Sign(SPEAKERS[found[1].lower()] if found else "", False, not line.strip(), len(text) > LONG_LINE, gap),
            text[found.end():] if found else text)


def read_lines(lines: list[str]) -> list[tuple[Sign, str]]:
    read, gap = [], True
    for line in lines:
        read.append(read_line(line, gap))
        gap = not line.startswith(LITERAL) and not line.strip()
    return read


class RoleModel:
    """Start, transition and emission log probabilities over ``ROLES``."""

    def __init__(self, starts: dict[str, int], follows: dict[tuple[str, str], int], long_turns: dict[tuple[str, bool], int]):
        share = lambda n, total, kinds: math.log((n + 0.5) / (total + 0.5 * kinds))
        self.start = np.array([share(starts.get(r, 0), sum(starts.values()), 3) for r in ROLES])
        out = {r: sum(n for (a, _), n in follows.items() if a == r) for r in ROLES}
        turn = np.array([[share(follows.get((a, b), 0), out[a], 3) for b in ROLES] for a in ROLES])
        # Without a gap or marker the speaker goes on; with a gap the next turn may begin.
        stay = np.log(np.where(np.eye(3, dtype=bool), 0.98, 0.01))
        self.move = {True: turn, False: stay}
        self.only = np.where(np.eye(3, dtype=bool), 0.0, -np.inf)
        size = {r: sum(long_turns.get((r, x), 0) for x in (False, True)) for r in ROLES}
        self.long = {x: np.array([share(long_turns.get((r, x), 0), size[r], 2) for r in ROLES]) for x in (False, True)}
        self.marker = {m: np.log([0.94 if m == r else 0.02 for r in ROLES]) for m in ROLES} | {"": np.zeros(3)}

    def roles(self, signs: list[Sign], begins: bool = True) -> list[str]:
        """The most likely role of every line, by Viterbi's algorithm; ``begins``: the conversation starts here."""
        back, score = [], self.start if begins else np.zeros(3)
        for i, sign in enumerate(signs):
            if i:
                paths = score[:, None] + (self.only if sign.same else self.move[sign.gap or bool(sign.role)])
                back.append(paths.argmax(axis=0))
                score = paths.max(axis=0)
            score = score + (self.only[ROLES.index(sign.role)] if sign.certain else self.marker[sign.role])
            if sign.gap and not sign.same:
                score = score + self.long[sign.long]
        state = int(score.argmax()) if signs else 0
        path = [state]
        for step in reversed(back):
            state = int(step[state])
            path.append(state)
        return [ROLES[s] for s in reversed(path)][:len(signs)]


def parse_transcript(text: str, model: RoleModel, context: str | None = None) -> list[tuple[str, str]]:
    """The turns of a transcript as ``(role, text)``; markers are taken off, neighbouring turns of a role joined.

    ``context`` is what was said just before; it helps to find the roles and is not returned.
    """
    before = [] if context is None else [*context.split("\n"), ""]
    read = read_lines(before + text.split("\n"))
    roles = model.roles([sign for sign, _ in read], begins=context is None)
    turns: list[tuple[str, list[str]]] = []
    for (_, line), role in list(zip(read, roles))[len(before):]:
        if not turns or turns[-1][0] != role:
            turns.append((role, []))
        turns[-1][1].append(line)
    joined = [(role, "\n".join(body).strip()) for role, body in turns]
    return [turn for turn in joined if turn[1]]


def train_role_model(turns: DataFrame) -> RoleModel:
    """Count starts, successions and lengths over all turns whose role is known.

    A turn's successor is the next number of its conversation. At most a few
    rows per pair of roles reach the driver.
    """
    known = turns.select("conv_id", "turn", F.lower("role").alias("role"), (F.length("text") > LONG_LINE).alias("long")).where(
        F.col("role").isin(*ROLES) & F.col("turn").isNotNull())
    starts = known.where("turn = 0").groupBy("role").count().collect()
    after = known.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next_role"))
    follows = known.select("conv_id", "turn", "role").distinct().join(after.distinct(), ["conv_id", "turn"]).groupBy("role", "next_role").count().collect()
    sizes = known.where("long is not null").groupBy("role", "long").count().collect()
    return RoleModel({r[0]: r[1] for r in starts}, {(r[0], r[1]): r[2] for r in follows}, {(r[0], r[1]): r[2] for r in sizes})


def write_transcripts(turns: DataFrame) -> DataFrame:
    """Transcripts of stored turns: ``conv_id, part, transcript, context``.

    Turns stand in order with an empty line between them. Rows that are equal
    in all columns count once; turns without a number come first. A
    conversation has a part for every ``PART_TURNS`` turn numbers; ``context``
    holds the last turns of the part before, null if there are none.
    """
    stored = F.try_element_at(F.create_map(*[F.lit(x) for pair in SPEAKERS.items() for x in pair]), F.lower("role"))
    other = F.when(stored.isNull(), F.concat(F.initcap("role"), F.lit(": ")))
    marked = F.concat(F.lit("<|"), F.coalesce(stored, F.lit("")), F.lit("|>"), F.coalesce(other, F.lit("")),
                      F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit("\n" + LITERAL)))
    number = F.coalesce("turn", F.lit(0))
    own = F.floor(number / PART_TURNS)
    parts = F.when(F.pmod(number, F.lit(PART_TURNS)) >= PART_TURNS - CONTEXT_TURNS, F.array(own, own + 1)).otherwise(F.array(own))
    rows = turns.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", "turn", marked.alias("marked"), own.alias("own"), F.explode(parts).alias("part"))

    def written(which: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.when(which, F.struct("turn", "marked")))), lambda t: t["marked"]), "\n\n")

    here = F.col("own") == F.col("part")
    return rows.groupBy("conv_id", "part").agg(
        written(here).alias("transcript"), F.when(F.count_if(~here) > 0, written(~here)).alias("context"),
        F.count_if(here).alias("n_own")).where("n_own > 0").drop("n_own")


def canonical_turns(transcript: Column, model: RoleModel, context: Column | None = None) -> Column:
    """Parsed turns of a transcript: ``roles``, and ``rendered`` with every turn as ``<|role|>`` and its text.

    A null or empty transcript has no turns and renders as empty text.
    """
    @F.pandas_udf("roles array<string>, rendered string")
    def parse(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            parsed = [parse_transcript(t, model, c if isinstance(c, str) else None) for t, c in zip(texts, before)]
            yield pd.DataFrame({"roles": [[r for r, _ in turns] for turns in parsed],
                                "rendered": ["\n".join(f"<|{r}|>\n{t}" for r, t in turns) for turns in parsed]})

    return parse(F.coalesce(transcript, F.lit("")), F.lit(None).cast("string") if context is None else context)
