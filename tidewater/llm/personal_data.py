"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks (address parts, Luhn, digit counts) find the data
in its usual form; those spans always stay. Loose patterns then propose
further, overlapping spans: card numbers standing side by side, any other run
of 7 to 12 digits with separators, addresses written out with "at" and "dot",
IPv6 in full or shortened. Boosted trees score each proposal by its format and
by the words before it, and a threshold per kind, calibrated on held-out
examples, selects the ones to redact. A plain number is only taken for a phone
number where the words before it say so.

All steps are expressions over one row, so no text leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import let, whole_text

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"A-Za-z0-9._%+-"
#: Possessive repeats and the look-behind only spare the search vain attempts; they match what plain repeats would.
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text that a kind can't do without, as a cheap first test.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VALID_IP = rf"^{_PART}(?:\.{_PART}){{3}}$"
_HEX = "[0-9A-Fa-f]{1,4}"
_HEX_RUN = rf"(?:{_HEX}(?::{_HEX})*+)?"
LOOSE = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[(\[] ?at ?[)\]] ?[\w-]{1,63}(?: ?(?:[(\[] ?dot ?[)\]]|\.) ?[\w-]{1,63}){1,8}"
             r"| at [\w-]{1,63}(?:(?: dot |\.)[\w-]{1,63}){1,8})",
    "ip": rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=:*[0-9A-Fa-f])(?!(?:[0-9A-Fa-f]*:){{8}}){_HEX_RUN}::{_HEX_RUN})(?![\w:])",
    "card": r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w-])",
    "phone": r"(?<![\w+.:/-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,11}(?![\w:/-]|[ .]?[0-9])",
}
CONTEXT = 32
CUES = (r"(?i)\b(?:e-?mail|contact|write|phone|telephone|tel|call|fax|mobile|cell|card|visa|credit|pay|ip|host|server|address|client)s?\b"
        r"\W*(?:\w+\W+){0,2}$")
OTHER_CUES = (r"(?i)\b(?:order|version|isbn|invoice|part|item|ref|sku|serial|build|ticket|hash|id|no|nr|look|meet)s?\b"
              r"\W*(?:\w+\W+){0,2}$")
FEATURES = ("kind", "digits", "letters", "marks", "groups", "spelled", "luhn", "cue", "other_cue", "figures_near")
#: Share of selected spans that have to be right among the held-out examples of their kind.
PRECISION = 0.98


def running_sum(values: Column) -> Column:
    """Inclusive running sums of an array, by doubling: log n passes of n steps."""
    for k in range(31):
        reach = 1 << k
        values = let(values, lambda a: F.when(F.size(a) > reach, F.transform(
            a, lambda x, i: x + F.when(i >= reach, F.get(a, F.greatest(i - reach, F.lit(0)))).otherwise(F.lit(0)))).otherwise(a))
    return values


def spans(text: Column, pattern: str) -> Column:
    """Matches from left to right as ``start, end, value, before, after``; offsets in code points, end exclusive."""
    def placed(values: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: let(
            running_sum(F.transform(values, lambda v, i: F.length(F.get(gaps, i)) + F.when(
                i > 0, F.length(F.get(values, F.greatest(i - 1, F.lit(0))))).otherwise(F.lit(0)))),
            lambda starts: F.transform(values, lambda v, i: F.struct(
                F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(v)).alias("end"), v.alias("value"),
                F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after")))))

    nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return let(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)),
               lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(nothing))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substring(number, -i, 1)) - 48
        return total + F.when(i % 2 == 1, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

    return (F.length(number) > 0) & (F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1))), F.lit(0), add) % 10 == 0)


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(VALID_IP)
    if kind == "card":
        return let(digits(value), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    found = F.filter(spans(text, STRICT[kind]), lambda s: is_valid(kind, s["value"]))
    if NEEDS[kind]:
        found = F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(F.slice(found, 1, 0))
    return found


def proposals(text: Column) -> Column:
    """Loose matches of all kinds as ``kind, start, end`` and the trees' features."""
    def described(kind: str) -> Column:
        return F.transform(spans(text, LOOSE[kind]), lambda s: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.length(digits(s["value"])).alias("digits"),
            F.regexp_count(s["value"], F.lit(r"\p{L}")).alias("letters"),
            F.regexp_count(s["value"], F.lit(r"[^\p{L}0-9]")).alias("marks"),
            F.regexp_count(s["value"], F.lit("[0-9]+")).alias("groups"),
            F.regexp_count(s["value"], F.lit(r"[(\[] ?at| dot ")).alias("spelled"),
            passes_luhn(digits(s["value"])).cast("int").alias("luhn"),
            s["before"].rlike(CUES).cast("int").alias("cue"),
            s["before"].rlike(OTHER_CUES).cast("int").alias("other_cue"),
            (F.length(digits(s["before"])) + F.length(digits(s["after"]))).alias("figures_near")))

    return F.concat(*[described(k) for k in KINDS])


def example_texts(spark: SparkSession, rows: int) -> DataFrame:
    """Made-up sentences with one proposal each and its ``label``: 1 for personal data, 0 for a look-alike.

    Digits come from a hash of the row's number, so every run makes the same examples.
    """
    def figures(n: int, salt: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10 ** n)).cast("string"), n, "0")

    def one_of(salt: int, *options: Column) -> Column:
        return F.element_at(F.array(*options), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))

    def pick(salt: int, *options: str) -> Column:
        return one_of(salt, *map(F.lit, options))

    def check_digit(number: Column) -> Column:
        return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.when(
            passes_luhn(F.concat(number, d.cast("string"))), d))).cast("string")

    def grouped(number: Column) -> Column:
        return F.when(F.xxhash64("id", F.lit(90)) % 2 == 0, number).otherwise(
            F.regexp_replace(number, "([0-9]{4})(?=[0-9])", "$1 "))

    person = F.col("label") == 1
    body = F.concat(F.lit("4"), figures(14, 1))
    card = grouped(F.when(person, F.concat(body, check_digit(body))).otherwise(
        F.concat(body, F.pmod(check_digit(body).cast("int") + 1 + F.pmod(F.xxhash64("id", F.lit(2)), F.lit(9)), F.lit(10)).cast("string"))))
    # Numbers that only the words before them tell apart are examples of both labels.
    plain = (F.concat(F.lit("0"), figures(2, 3), F.lit(" "), figures(4, 4), F.lit(" "), figures(4, 5)),
             F.concat(F.lit("00"), figures(2, 3), F.lit(" "), figures(2, 4), F.lit(" "), figures(6, 5)),
             F.concat(F.lit("0"), figures(4, 3), F.lit(" "), figures(6, 4)), figures(8, 5))
    phone = one_of(12, F.concat(F.lit("("), figures(3, 3), F.lit(") "), figures(3, 4), F.lit("-"), figures(4, 5)), *plain)
    code = one_of(12, F.concat_ws("-", figures(3, 3), figures(3, 4), figures(4, 5)), F.concat(F.lit("2025-03-1"), figures(1, 3)), *plain)
    part = lambda i: F.lower(F.substring(F.hex(F.xxhash64("id", i)), 1, 4))
    address = one_of(13, F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8)), part), ":"),
                     F.concat(F.lit("2001:db8::"), part(F.lit(1))), F.concat(F.lit("fe80::"), part(F.lit(1)), F.lit(":"), part(F.lit(2))))
    counter = one_of(13, F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.lpad(F.pmod(F.xxhash64("id", i), F.lit(60)).cast("string"), 2, "0")), ":"),
                     F.concat(pick(6, "a", "abc", "fed"), F.lit("::"), pick(8, "b", "add", "face")))
    person_name, domain, ending = F.concat(pick(6, "ann", "li.wei", "jo_k"), figures(2, 7)), pick(8, "mail", "post", "web"), pick(9, "org", "net")
    mail = one_of(14, F.concat(person_name, F.lit(" (at) "), domain, F.lit(" (dot) "), ending), F.concat(person_name, F.lit(" at "), domain, F.lit(" dot "), ending))
    place = one_of(14, F.concat(pick(6, "us", "look", "meet"), F.lit(" (at) "), pick(8, "noon", "home", "ten"), F.lit(". "), pick(9, "Then", "We")),
                   F.concat(pick(6, "us", "look", "shop"), F.lit(" at "), domain, F.lit("."), ending))
    value = F.element_at(F.array(F.when(person, mail).otherwise(place), F.when(person, address).otherwise(counter), card,
                                 F.when(person, phone).otherwise(code)), (F.col("id") % 4 + 1).cast("int"))
    before = F.when(person, pick(10, "call me on ", "my card is ", "contact ", "from host ", "and then the ", "it was by the ")).otherwise(
        pick(11, "order ", "serial no ", "invoice ", "see item ", "and then the ", "it was by the "))
    return spark.range(rows).withColumn("label", F.floor(F.col("id") / 4) % 2).select(
        "id", "label", F.concat(F.lit("word and more words, "), before, value, F.lit(" with the rest of it")).alias("text"))


def tree_column(lines: Iterator[str], feature: dict[int, Column]) -> Column:
    """One tree of a model's printed form as an expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split()[-1]))
    _, _, index, _, limit = line.rstrip(")").replace("(", "").split()
    low = tree_column(lines, feature)
    next(lines)
    return F.when(feature[int(index)] <= float(limit), low).otherwise(tree_column(lines, feature))


class SpanModel:
    """Boosted trees over proposals, with a score threshold per kind."""

    def __init__(self, trees: str, thresholds: dict[int, float]):
        self.trees = trees
        self.thresholds = thresholds

    def score(self, proposal: Column) -> Column:
        feature = {i: proposal[name] for i, name in enumerate(FEATURES)}
        total = F.lit(0.0)
        for part in self.trees.split("  Tree ")[1:]:
            head, *lines = part.strip().split("\n")
            total = total + float(head.split("weight ")[1].rstrip("):")) * tree_column(iter(lines), feature)
        return total

    def selects(self, proposal: Column) -> Column:
        limit = F.lit(float("inf"))
        for kind, threshold in self.thresholds.items():
            limit = F.when(proposal["kind"] == kind, F.lit(threshold)).otherwise(limit)
        return self.score(proposal) >= limit


def train_span_model(spark: SparkSession, rows: int = 4000) -> SpanModel:
    """Fit the trees on ``rows`` made-up examples and calibrate on every fifth of them, which the trees never see."""
    examples = example_texts(spark, rows).select("id", "label", F.explode(proposals(F.col("text"))).alias("p")).select(
        (F.floor(F.col("id") / 8) % 5 == 0).alias("held_out"), F.col("label").cast("double").alias("label"), "p")
    flat = examples.select("held_out", "label", *[F.col("p")[f].cast("double").alias(f) for f in FEATURES])
    fitted = GBTClassifier(maxIter=10, maxDepth=4, seed=7, featuresCol="all").fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="all").transform(flat.where(~F.col("held_out"))))
    model = SpanModel(fitted.toDebugString, {})
    # The lowest score from which on enough of the held-out proposals are right; at most rows / 5 of them.
    thresholds = {}
    held = examples.where("held_out").select(F.col("p")["kind"].alias("kind"), "label", model.score(F.col("p")).alias("score"))
    by_score: dict[int, list[tuple[float, float, int]]] = {}
    for row in held.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect():
        by_score.setdefault(row["kind"], []).append((row["score"], row["right"], row["n"]))
    for kind, steps in by_score.items():
        right = n = 0
        for score, r, m in sorted(steps, reverse=True):
            right, n = right + r, n + m
            if right >= PRECISION * n:
                thresholds[kind] = score
    return SpanModel(fitted.toDebugString, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``strict_spans`` and ``all_spans``, both arrays of ``kind, start, end``, to every document.

    Both are ordered by kind (as in ``KINDS``) and start. A selected proposal
    joins ``all_spans`` unless it overlaps a strict span or an earlier
    selected one of its kind. A null text counts as empty and has none.
    """
    text = whole_text()
    brief = lambda kind: lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    strict = docs.withColumn("strict_spans", F.concat(*[F.transform(strict_spans(text, k), brief(k)) for k in KINDS]))
    apart = lambda p, taken: ~F.exists(taken, lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))
    chosen = F.transform(F.filter(proposals(text), model.selects), lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return strict.withColumn("all_spans", let(chosen, lambda new: F.when(F.size(new) == 0, F.col("strict_spans")).otherwise(
        F.sort_array(F.concat("strict_spans", F.filter(new, lambda p: apart(p, F.col("strict_spans"))))))))


def span_list(found: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans inside others go with them."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(ordered, start, lambda state, s: F.when(s["start"] >= state["at"], F.struct(
        F.concat(state["out"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.get(names, s["kind"]), F.lit("]")).alias("out"),
        s["end"].alias("at"))).otherwise(state), lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
