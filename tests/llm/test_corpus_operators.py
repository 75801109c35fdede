"""Corpus operators against plain versions of themselves, on small rows made up for the test."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import chat, decontamination, mixing, pages, personal_data, quality, repeats, sharding, simhash, tokens

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample_rows():
    """Made-up documents: nulls in any column, empty and long texts, repeated rows, ties, odd characters."""
    rng = random.Random(5)
    vocabulary = ["alpha", "beta", "gamma", "délta", "x", "ÉTÉ", "日本", "one", "two", "three", "four"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = sentence(120)
    rows = [(i, sentence(rng.randint(1, 90)), "en", f"s{i % 4}", "x", "y") for i in range(60)]
    rows += [(100 + i, f"{sentence(8)} {passage} {sentence(8)}", "en", "s1", None, None) for i in range(6)]
    rows += [(200, None, None, None, None, None), (201, "", "en", "s0", None, None), (202, " \n\t ", "en", None, None, None),
             (None, passage, "fr", "s2", None, None), (203, "ab" * 900, "en", "s1", None, None),
             (204, "line one\nline one\n\nline two # *\r\n" * 3, "en", "s1", None, None),
             (205, sentence(9000), "en", "s0", None, None)]
    return rows + [rows[3], rows[3], rows[-1]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_balanced_and_numbered_without_gaps(docs, nothing):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == len(sample_rows())
    assert all(r["size"] == len((r["text"] or "").encode()) + 1 for r in rows)
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r)
    for shard in by_shard.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
    largest, total = max(r["size"] for r in rows), sum(r["size"] for r in rows)
    assert all(abs(sum(r["size"] for r in s) - total / 4) <= largest for s in by_shard.values())
    assert sharding.assign_shards(nothing).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    rows = mixing.mix_documents(docs, block_words=50).collect()
    assert len(rows) == len(sample_rows())
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    total = sum(r["size"] for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)  # equal rows share their words rounded down
    assert mixing.mix_documents(nothing).count() == 0


def test_drawn_documents_are_whole_and_near_the_target(docs):
    some = docs.where("doc_id < 100").dropDuplicates(["doc_id"]).withColumns({"copy": F.lit("c"), "taken": F.lit("t"), "mix": F.lit("m")})
    mixed = mixing.mix_documents(some, block_words=50).collect()
    text, drawn = {r["doc_id"]: r["text"] for r in mixed}, mixing.draw_mix(some, block_words=50)
    assert drawn.columns == some.columns
    got = collections.Counter()
    for r in drawn.collect():
        assert (r["text"], r["size"], r["copy"], r["taken"], r["mix"]) == (text[r["doc_id"]], "y", "c", "t", "m")
        got[r["doc_id"]] += 1
    cut = collections.Counter()
    for r in mixed:
        assert abs(got[r["doc_id"]] * r["size"] - r["taken"]) <= r["size"] / 2
        cut[r["source"]] += r["taken"] % r["size"] > 0
    assert max(cut.values()) <= 1
    assert mixing.draw_mix(some.limit(0)).count() == 0


def test_schedule_points_are_exact_far_out(spark):
    """Points of slots beyond ten billion still lie exactly one step apart, so a small source is not missed."""
    bits, start = 36, 40_000_000_000
    points = [r[0] for r in spark.range(start, start + 64).select(mixing.spread_point(F.col("id"), bits)).collect()]
    assert points == [int(format(k, f"0{bits}b")[::-1], 2) / 2 ** bits for k in range(start, start + 64)]


def test_small_sources_get_all_their_blocks(spark):
    targets = spark.createDataFrame([(1, 3.0), (2, 99_990.0), (3, 7.0), (4, 0.0)], "source_rank long, target double")
    words = {r[0]: r[1] for r in mixing.mix_schedule(targets, 10).groupBy("source_rank").sum("words").collect()}
    assert words == {1: 3, 2: 99_990, 3: 7}


def plain_counts(text):
    found = WORD.findall(text or "")
    windows = collections.Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_fixed_rules(docs, nothing):
    measured = quality.measure_documents(docs).cache()
    judged = quality.judge_documents(measured, quality.quality_limits(measured)).collect()
    assert len(judged) == len(sample_rows())
    for r in judged:
        n_words, *_, repeated = want = plain_counts(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (r["kept"] and r["base_failed"])
    assert quality.keep_good_documents(nothing).count() == 0


def test_adaptive_limits_follow_the_source(spark):
    """Made-up sources: symbols are usual in one and an outlier in the other."""
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    rows = [(i, prose(i) + (" <a> <b> <c> <d>" if i % 2 else ""), "en", f"s{i % 2}") for i in range(200)]
    rows.append((999, prose(999) + " <<<<>>>>" * 8, "en", "s0"))
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == set(range(200))


def test_many_bad_documents_do_not_lift_their_limit(spark):
    """Made-up sources in which a tenth to almost half of the documents are full of symbols."""
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    share = {"s0": 0.12, "s1": 0.3, "s2": 0.45}
    rows = [(1000 * n + i, prose(i) + " <<<<>>>>" * 8 * (i < 60 * bad), "en", s) for n, (s, bad) in enumerate(share.items()) for i in range(60)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows if "<" not in r[1]}


def test_limits_move_smoothly_with_the_size_of_a_source(spark):
    """Made-up sources of 49 to 51 documents beside a large one: no jump between their limits."""
    sizes = {"a": 49, "b": 50, "c": 51, "large": 900}
    rows = [("en", s, False, 5.0 if s == "large" else 9.0, 0.0, 0.0, 0.0) for s, n in sizes.items() for _ in range(n)]
    limits = quality.quality_limits(spark.createDataFrame(rows, ["lang", "source", "base_failed", *quality.MEASURES]))
    of = {r["limit_source"]: r["word_length_limit"] for r in limits.collect()}
    assert of["a"] < of["b"] < of["c"] < of["a"] + 0.1


def assert_repeats_are_cut(rows, texts):
    seen = collections.Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    for r in rows:
        data = (r["text"] or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - 399):
            if seen[data[i:i + 400]] > 1:
                cut[i:i + 400] = b"\1" * 400
        assert bytes(r["kept"]) == bytes(b for b, c in zip(data, cut) if not c)
        assert r["n_removed"] == sum(cut) and r["n_spans"] == len(re.findall(b"\1+", bytes(cut)))


def test_repeated_strings_are_cut(docs, nothing):
    rows = repeats.remove_repeats(docs).collect()
    assert len(rows) == len(sample_rows())
    assert_repeats_are_cut(rows, [(r[1] or "").encode() for r in sample_rows()])
    assert repeats.remove_repeats(nothing).count() == 0


def test_a_word_unique_to_a_repetitive_text_stays(spark):
    """Made-up texts that say one sentence 30 times, and copies in which one word is replaced."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    texts = []
    for _ in range(20):
        said = [" ".join(word() for _ in range(12)) + ". "] * 30
        changed = [*said[:15], word() + said[15][7:], *said[16:]]
        texts += ["".join(said), "".join(changed)]
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    assert_repeats_are_cut(rows, [t.encode() for t in texts])


def test_near_duplicate_groups(spark, docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(sample_rows())
    prints = {r["fingerprint"] for r in rows}
    near = {a: [b for b in prints if (int(a, 16) ^ int(b, 16)).bit_count() <= 2] for a in prints}
    ids = collections.defaultdict(set)
    for r in rows:
        ids[r["fingerprint"]].add(r["doc_id"])
    for r in rows:
        reached, queue = set(), [r["fingerprint"]]
        while queue:
            if (p := queue.pop()) not in reached:
                reached.add(p)
                queue += near[p]
        assert r["component_id"] == min((i for p in reached for i in ids[p] if i is not None), default=None)
    one_each = simhash.keep_one_of_each(docs)
    assert one_each.columns == docs.columns and one_each.count() == len({r["root"] for r in rows})
    assert simhash.near_duplicates(nothing).count() == 0


def test_connected_follows_long_chains(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in simhash.connected(links).collect()} == {(i, 0) for i in range(1, 60)}


def test_benchmark_passages_survive_replaced_words(spark, docs, nothing):
    item = " ".join(f"term{i}" for i in range(30))
    changed = item.replace("term7", "other").replace("term19", "word").upper()
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    planted = docs.union(spark.createDataFrame([(900, f"Before it. {changed} After it.", "en", "s0", None, None),
                                                (901, " ".join(reversed(item.split())), "en", "s0", None, None)], SCHEMA))
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_overlaps(planted, benchmark).collect()] == [(900, 1)]
    assert decontamination.remove_overlaps(planted, benchmark).count() == planted.count() - 1
    assert decontamination.find_overlaps(nothing, benchmark).count() == 0


def test_short_benchmark_items(spark):
    """Made-up items of four to ten words: found word for word, from nine words on also with one word replaced."""
    names = [f"expression{i}" for i in range(10)]
    items = {n: " ".join(names[:n]) for n in (4, 8, 9, 10)} | {2: "of the"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {1: "So: " + items[4] + " it is", 2: "x " + items[8], 3: items[9] + ".", 4: items[10].replace("expression3", "word"),
             5: " ".join(names[4:9]), 6: "of the many", 7: items[8].replace("expression3", "word"), 8: None}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, shift long, hit_id long")
    found = collections.defaultdict(set)
    for r in decontamination.find_overlaps(docs, benchmark).collect():
        found[r["doc_id"]].add(r["item_id"])
    assert found == {1: {4}, 2: {4, 8}, 3: {4, 8, 9, 10}, 4: {9, 10}}
    assert sorted(r["doc_id"] for r in decontamination.remove_overlaps(docs, benchmark).collect()) == [5, 6, 7, 8]


def test_extra_columns_survive(spark):
    """Columns named like the ones that operators work with come out unchanged."""
    extra = ("shift", "cuts", "cut", "copy", "words", "score", "n")
    docs = spark.createDataFrame([(i, f"text {i} " + "some words and more " * i, "en", "s", *extra) for i in range(8)],
                                 ["doc_id", "text", "lang", "source", *extra])
    benchmark = spark.createDataFrame([(1, "not in there at all, a sentence of ten words")], "item_id long, text string")
    for result in (quality.keep_good_documents(docs), simhash.keep_one_of_each(docs), decontamination.remove_overlaps(docs, benchmark),
                   mixing.draw_mix(docs), sharding.assign_shards(docs), repeats.remove_repeats(docs)):
        rows = result.select(*extra).distinct().collect()
        assert [tuple(r) for r in rows] in ([extra], [])


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [r[1] or "" for r in sample_rows()] + ["a<|endoftext|>b  c \n\n", "don't 12,5 ՘ 😀 　x", "  lead", "é" * 3000]
    frame = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    got = {r["text"]: r["n"] for r in frame.select("text", tokens.token_count(frame, file).alias("n")).collect()}
    tokenizer = Tokenizer.from_file(file)
    assert got == {t: len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts} | {None: 0}


def test_stable_characters_split_as_the_tokenizer_does():
    import regex
    from tokenizers import Tokenizer

    split = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).pre_tokenizer.pre_tokenize_str
    stable, own = regex.compile(f"[{tokens.STABLE}]"), regex.compile(tokens.PRE_TOKEN)
    for c in filter(stable.match, map(chr, (*range(0x4E80), *range(0x9F00, 0xAC80), *range(0xD700, 0xD800), *range(0xE000, 0x10000), *range(0x1F000, 0x20000)))):
        text = f"a{c}1{c}!{c}"
        assert len(split(text)) == len(own.findall(text)), hex(ord(c))


@pytest.fixture(scope="module")
def span_model(spark):
    return personal_data.train_span_model(spark, rows=2000)


def test_personal_data(spark, span_model):
    """Made-up personal data; no address, card or number belongs to anyone."""
    text = ("Éric: a.b+c@mail.example.org, 10.0.0.256 10.0.0.25 v1.2.3.4.5 +1 (555) 010-0199; 4111 1111 1111 1111, "
            "4111111111111112. x@y a@b.c@d.e ann07 (at) mail (dot) org 5500000000000004 5500000000000004 end")
    frame = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id long, text string")
    rows = personal_data.find_personal_data(frame, span_model).collect()
    cut = lambda r, spans: [(personal_data.KINDS[s["kind"]], r["text"][s["start"]:s["end"]]) for s in r[spans]]
    first = next(r for r in rows if r["text"])
    assert cut(first, "strict_spans") == [
        ("email", "a.b+c@mail.example.org"), ("email", "a@b.c"), ("ip", "10.0.0.25"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    added = set(cut(first, "all_spans")) - set(cut(first, "strict_spans"))
    assert ("card", "5500000000000004") in added and ("card", "4111111111111112") not in added
    assert all(not r["all_spans"] for r in rows if not r["text"]) and len(rows) == 4
    shown = frame.where("doc_id = 1").limit(1).transform(lambda d: personal_data.find_personal_data(d, span_model)).select(
        personal_data.redact(F.col("text"), F.col("all_spans"))).first()[0]
    assert "4111 1111" not in shown and "[phone]" in shown and shown.endswith("end")


def test_personal_data_in_other_forms(spark, span_model):
    """Made-up data without its usual marks is found where the words around it tell, and look-alikes are left alone."""
    wanted = [("call me on ", "020 7946 0958"), ("my phone is ", "0049 30 123456"), ("write to ", "ann07 at mail dot org"),
              ("from host ", "2001:db8::1f"), ("fax: ", "01632 960123")]
    others = ["order 020 7946 0958", "on 2025-03-12 08:15", "it took 12345678 steps", "std::vector and a::b", "look at example.com now",
              "we met at noon. Then we left", "the hotel 12345678", "version 10.12.3456.7", ":: 12:30:45 ::"]
    texts = [f"Some words, {before}{value} and the rest" for before, value in wanted] + others
    found = {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["all_spans"]] for r in personal_data.find_personal_data(
        spark.createDataFrame([(t,) for t in texts], "text string"), span_model).collect()}
    assert [found[t] for t in texts] == [[value] for _, value in wanted] + [[] for _ in others]


def test_span_model_on_fresh_examples(spark, span_model):
    """Held-out accuracy: examples with numbers the training never used."""
    fresh = personal_data.example_texts(spark, 4000).where("id >= 2000").select(
        "label", F.explode(personal_data.proposals(F.col("text"))).alias("p"))
    right, chosen = fresh.where(span_model.selects(F.col("p"))).agg(F.sum("label"), F.count("*")).first()
    assert right / chosen >= 0.95 and right >= 0.6 * fresh.where("label = 1").count()


def test_main_text_of_pages(spark):
    """Made-up pages: broken markup, other layouts than the labelled ones, pages that stop early."""
    prose = "A sentence of the article &amp; more text in it. " * 4
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>"
            f"<div class='cookie-consent'><p>We use cookies.</p></div><main><h1>Title  here</h1><p>{prose}<p><b>Short.\n<br></main>"
            "<section id=comments><p>First!</p></section><footer>&copy; us</footer></body></html>")
    want = "Title here\n\n" + " ".join(prose.replace("&amp;", "&").split()) + "\n\nShort."
    frame = spark.createDataFrame([(page,), (None,), ("",), (page[:page.index("<section") + 5],), ("<" * 50,)], "html string")
    got = [r[0] for r in frame.select(pages.main_text(F.col("html"))).collect()]
    assert got[:4] == [want, "", "", want]


@pytest.mark.parametrize("extra", [
    "<div class=ad>Buy this. {}</div>", "<aside><p>By the way. {}</p></aside>", "<aside>Aside.</aside>",
    "<section class=comments><p>First!</p><p>{}</p></section>", "<div id=comments><div><p>{}</p></div></div>"])
def test_parts_beside_the_text_stay_out_of_an_article(extra):
    """Made-up pages with adverts, asides and comments inside the article."""
    prose = "A sentence of the article tells more about its subject. " * 3
    page = f"<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{prose}</p>{extra.format(prose)}<p>End.</p></article></body>"
    assert pages.main_text_of(page, pages.ContentModel()) == f"Title\n\n{prose.strip()}\n\nEnd."


@pytest.mark.parametrize("page", ["{}", "<body>{}</body>", "<body><nav><a href=x>Home</a></nav>{}<footer>us</footer></body>",
                                  "<body><div><div>{}</div></div></body>"])
def test_text_without_blocks_is_kept(page):
    prose = "A page may hold its text without any paragraph. " * 3
    assert pages.main_text_of(page.format(prose), pages.ContentModel()) == prose.strip()


def test_chat_roles_are_recovered(spark):
    """Made-up chat turns; some have lost their role."""
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"text {c} {t}") for c in range(30) for t in range(4)]
    turns = [(c, t, None if c == 7 and t in (1, 2) else r, x) for c, t, r, x in turns] + [(7, 3, "assistant", "text 7 3"), (50, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    model = chat.train_role_model(frame)
    parsed = {r["conv_id"]: r["p"] for r in chat.write_transcripts(frame).select(
        "conv_id", chat.canonical_turns(F.col("transcript"), model).alias("p")).collect()}
    assert parsed[7]["roles"] == ["user", "assistant"] * 2 and parsed[50]["roles"] == []
    assert parsed[7]["rendered"] == "\n".join(f"<|{r}|>\ntext 7 {t}" for t, r in enumerate(["user", "assistant"] * 2))
    assert chat.parse_transcript("Human: hi\nthere\n\n### Assistant: yes", model) == [("user", "hi\nthere"), ("assistant", "yes")]
    assert chat.write_transcripts(frame.limit(0)).count() == 0


def test_stored_turns_keep_their_text_and_role(spark):
    """Made-up chat turns with lines that look like speakers, and a long conversation that the assistant opens."""
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"text {c} {t}") for c in range(30) for t in range(4)]
    said = [("user", "Which?\na) yes\n\nQ: or no"), ("assistant", "**Answer**: 5\n\nme: too\n<|user|> x"), ("assistant", "Answer: 6"), ("user", "ok")]
    turns += [(40, t, *turn) for t, turn in enumerate(said)]
    turns += [(41, t, None if t in (512, 513) else "assistant" if t % 2 == 0 else "user", f"line {t}") for t in range(516)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    parsed = {(r["conv_id"], r["part"]): r["p"] for r in chat.write_transcripts(frame).select(
        "conv_id", "part", chat.canonical_turns(F.col("transcript"), chat.train_role_model(frame), F.col("context")).alias("p")).collect()}
    assert len(parsed) == 33
    assert parsed[40, 0]["rendered"] == "\n".join([
        f"<|user|>\n{said[0][1]}", f"<|assistant|>\n{said[1][1]}\n\n{said[2][1]}", "<|user|>\nok"])
    assert parsed[41, 1]["roles"] == ["assistant", "user"] * 2


def test_digest_of_kept_bytes_is_plain_sha256(docs):
    row = repeats.remove_repeats(docs.where("doc_id = 1")).select("text", F.sha2("kept", 256).alias("d")).first()
    assert row["d"] == hashlib.sha256(row["text"].encode()).hexdigest()
