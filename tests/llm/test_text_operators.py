"""Text operators against plain versions of the same work, on small rows with
NULLs, empty texts, ties, repeated rows and columns whose names clash. All
texts, credentials and conversations here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlytics.llm import similarity_join
from adlytics.llm.credential_grammar import find_secrets, learn_automaton, learn_formats
from adlytics.llm.decontamination import benchmark_passages, drop_contaminated
from adlytics.llm.language_model import train_bigram_model
from adlytics.llm.ordinal_quality import grade_texts, train_quality_model
from adlytics.llm.packing import cost, pack, pack_texts
from adlytics.llm.perspectives import rotate_perspectives
from adlytics.llm.repeated_lines import drop_repeated_lines
from adlytics.llm.rule_cascade import RULES, apply_rules
from adlytics.llm.seen_twice import keys_seen_twice
from adlytics.llm.similarity_join import similar_groups
from adlytics.llm.url_templates import HostRule, judge_urls
from adlytics.llm.words import mix

DOCS = "doc_id long, text string, n_lines string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def frame(spark, texts, first=0):
    return spark.createDataFrame([(i + first, text, "x") for i, text in enumerate(texts)], DOCS)


def edited(words, seed, edits):
    draw, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("boundary", [None, 0, 60])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(similarity_join, "_cheapest_boundary", lambda *_: boundary)
    long, short = prose(1, 150), prose(2, 14)
    texts = [" ".join(edited(long, i, i % 9)) for i in range(40)] + [" ".join(edited(short, i, i % 2)) for i in range(12)]
    texts += [" ".join(short + ["more"]), " ".join(short).upper(), "one two", "One  two\n", "", None, " \t", *texts[:3]]
    group = list(range(len(texts)))
    sets = [shingles(text) for text in texts]
    for _ in texts:
        for i, own in enumerate(sets):
            for j, other in enumerate(sets):
                if own and other and 100 * len(own & other) >= 75 * len(own | other):
                    group[i] = group[j] = min(group[i], group[j])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_groups(frame(spark, texts), filter_bits=1 << 16).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_sets_on_both_sides_of_the_boundary_meet_at_any_percent(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "_cheapest_boundary", lambda *_: 60)
    words = prose(1, 74)
    groups = similar_groups(frame(spark, [" ".join(words), " ".join(words[:44])]), percent=50, filter_bits=1 << 16)
    assert [row.component_id for row in groups.collect()] == [0, 0]


def test_one_document_of_each_group_is_kept_whatever_the_ids(spark):
    one, two, three = (" ".join(prose(i, 30)) for i in range(3))
    rows = [(None, one), (None, one), (None, two), (7, two), (7, two), (5, two), (None, three), (7, ""), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (5, two), (None, three), (7, ""), (7, None)])


def test_stages_keep_columns_named_like_their_own(spark):
    line = "This line stands in many documents"
    texts = [f"{line}\n{' '.join(prose(i // 2, 30))}" for i in range(6)]
    own = "_id string, _lines string, _row string, row string, doc string, id string, lines string"
    docs = spark.createDataFrame([(i, text, *"abcdefg") for i, text in enumerate([*texts, None])], f"doc_id long, text string, {own}")
    shortened = corpus_pipeline.drop_line_repeats(spark, docs, "")
    kept = corpus_pipeline.keep_one_of_each_group(spark, shortened, "")
    assert kept.columns == docs.columns
    assert {tuple(row) for row in kept.collect()} == {
        (i, text, *"abcdefg") for i, text in [(0, " ".join(prose(0, 30))), (2, " ".join(prose(1, 30))), (4, " ".join(prose(2, 30))), (6, None)]}


def test_filters_tell_single_keys_apart_in_a_large_corpus(spark):
    single, double = mix(np.arange(100_000)), mix(np.arange(100_000, 130_000))
    rows = spark.range(0, 130_000, numPartitions=5).union(spark.range(100_000, 130_000, numPartitions=2))
    twice = keys_seen_twice(rows, lambda batch: iter([mix(batch.column(0).to_numpy())]), 8 * 160_000)
    assert twice.seen_twice(double).all()
    assert twice.seen_twice(single).mean() < 0.15


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "This line stands in many documents"
    texts = [f"{line}\nkept one\r", f"  {line.upper()}\t\n{line}", f"a\n{line}", None, "", "short\nshort", "short", "short"]
    rows = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in drop_repeated_lines(frame(spark, texts), filter_bits=1 << 16).collect()}
    assert rows == {0: ("kept one\r", 2, 1), 1: ("", 2, 2), 2: (f"a\n{line}", 2, 0), 3: (None, 1, 0), 4: ("", 1, 0),
                    5: ("short\nshort", 2, 0), 6: ("short", 1, 0), 7: ("short", 1, 0)}


def test_language_model_prefers_what_it_has_read(spark):
    grammar = ["the cat sat on the mat", "the dog sat on the rug", "a cat ran to the dog"] * 5
    model = train_bigram_model(frame(spark, [*grammar, None]))
    assert model.n_tokens == sum(len(text.split()) + 1 for text in grammar) + 1
    scores = {row.doc_id: row for row in model.score(frame(spark, ["the cat sat on the rug", "rug the on sat cat the", None, "zzz"])).collect()}
    assert scores[0].log10_prob > scores[1].log10_prob
    assert scores[0].log10_prob > scores[0].log10_prob_add_one
    assert (scores[2].n_tokens, scores[3].n_known) == (1, 1)
    assert all(np.isfinite(row.log10_prob) and row.log10_prob <= 0 for row in scores.values())


def test_learned_formats_find_credentials_without_a_keyword(spark):
    draw = random.Random(3)
    secret = lambda: "zk_" + "".join(draw.choices("ABCDEFGHJK23456789", k=24))
    texts = [f"Some words, then token = {secret()} and more." for _ in range(300)]
    assert learn_automaton([secret() for _ in range(300)]).log_likelihood("plain words") == -float("inf")
    formats = learn_formats(frame(spark, texts))
    bare = f"é {secret()} stands alone beside an-ordinary-hyphenated-word"
    found = [row.secrets for row in find_secrets(frame(spark, [bare, texts[0], None, ""]), formats).orderBy("doc_id").collect()]
    assert [tuple(span) for span in found[0]] == [("format", 2, 29)]
    assert [span.kind for span in found[1]] == ["assign"] and found[2] == found[3] == []


def test_learned_formats_find_short_credentials_beside_punctuation(spark):
    draw = random.Random(4)
    secret = lambda: "Q7" + "".join(draw.choices("XZ0189", k=8))
    formats = learn_formats(frame(spark, [f"{' '.join(prose(i, 100))} token: '{secret()}' and more." for i in range(300)]))
    texts = [f"It is {secret()}.", f"see/{secret()}/there", f"id={secret()}--{secret()}", "ordinary/words-only."]
    found = [[tuple(span) for span in row.secrets] for row in find_secrets(frame(spark, texts), formats).orderBy("doc_id").collect()]
    assert found == [[("format", 6, 16)], [("format", 4, 14)], [("format", 3, 13), ("format", 15, 25)], []]


def test_ordinary_characters_are_counted_in_whole_texts(spark):
    texts = ["a" * 500 + "b" * 1_500, *["a"] * 1_000, "b" * 500, None]
    ordinary = learn_formats(frame(spark, texts)).ordinary
    assert ordinary == {"a": pytest.approx(np.log(1_501 / 3_600)), "b": pytest.approx(np.log(2_001 / 3_600))}


def test_rules_keep_the_same_texts_in_any_order(spark):
    texts = [" ".join(prose(1, 80)), "few words", None, "", " ".join(["same words again"] * 40), " ".join(prose(2, 80)).upper(),
             " ".join(f"{word}%%" for word in prose(3, 80))]
    kept = [[row.kept for row in apply_rules(frame(spark, texts), rules, sample_rows=size).orderBy("doc_id").collect()]
            for rules, size in ((RULES, 7), (RULES[::-1], 7), (RULES[::-1], 0))]
    assert kept[0] == kept[1] == kept[2] == [True] + [False] * 6


def test_edited_benchmark_passages_are_found(spark):
    item = prose(5, 40)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (None, " ".join(prose(8, 20))), (3, None)], "item_id long, text string")
    around = prose(6, 100)
    texts = [" ".join(around + edited(item, 1, 4) + around), " ".join(around), " ".join(item[:30]), None, "", "too short"]
    found = {row.doc_id: row for row in benchmark_passages(frame(spark, texts), items).collect()}
    assert set(found) == {0, 2} and found[0].item_id == 1
    assert abs(found[0].first_word - 100) <= 2 and abs(found[0].last_word - 139) <= 2
    assert sorted(row.doc_id for row in drop_contaminated(frame(spark, texts), items).collect()) == [1, 3, 4, 5]


def test_short_benchmark_items_are_found_whole(spark):
    item = prose(8, 7)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "yes or no")], "item_id long, text string")
    around = " ".join(prose(9, 40))
    texts = [f"{around} {' '.join(item).upper()} {around}", f"{around} {' '.join(item[:6])} {around}", f"{around} yes or no", None]
    found = benchmark_passages(frame(spark, texts), benchmark).collect()
    assert [(row.doc_id, row.item_id, row.score, row.first_word, row.last_word) for row in found] == [(0, 1, 1.0, 40, 46)]


def test_excerpts_of_long_benchmark_items_are_found(spark):
    item, around = prose(5, 300), prose(6, 60)
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = [around + item[150:290] + around, around + item[200:230] + around[:40] + item[20:60], around + item[:12] + around]
    docs = frame(spark, [" ".join(words) for words in texts])
    found = sorted((row.doc_id, row.first_word, row.last_word) for row in benchmark_passages(docs, items).collect())
    assert found == [(0, 60, 199), (1, 60, 89), (1, 130, 169)]
    assert [row.doc_id for row in drop_contaminated(docs, items).collect()] == [2]


def test_grades_are_learned_in_order(spark):
    marks = ["awful", "dull", "splendid"]
    texts = [" ".join([*prose(i, 30), marks[i % 3]]) for i in range(240)]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(180)] + [(None, 1), (0, None), (1, 1)], "doc_id long, grade int")
    docs = frame(spark, [*texts, None]).withColumnRenamed("n_lines", "expected_grade")
    rows = grade_texts(docs, train_quality_model(docs, ratings, 3)).where("doc_id >= 180").orderBy("doc_id").collect()
    assert all(round(row.expected_grade) == i % 3 for i, row in enumerate(rows[:60], 180))
    assert 0 <= rows[60].tail_probability <= 1


def test_packing_places_every_token_once(spark):
    sizes = np.random.default_rng(0).integers(1, 4097, 3_000)
    sequence, offset, length = pack(sizes)
    filled = np.bincount(sequence, sizes)
    assert (filled <= length).all() and filled.sum() / length.sum() > 0.97
    assert sum(map(cost, length)) < cost(4096) * len(length)
    texts = [" ".join(["w"] * n) for n in (0, 5, 100, 25, 25)] + [None]
    spans, room = defaultdict(list), defaultdict(list)
    for row in pack_texts(frame(spark, texts), lengths=(8, 32), pieces_in_pack=4).collect():
        spans[row.doc_id] += range(row.first_token, row.first_token + row.n_tokens)
        room[row.pack, row.sequence, row.length] += range(row.offset, row.offset + row.n_tokens)
    assert {doc: sorted(own) for doc, own in spans.items()} == {i: list(range(len((text or "").split()) + 1)) for i, text in enumerate(texts)}
    assert all(sorted(own) == list(range(len(own))) and len(own) <= key[2] for key, own in room.items())


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, None, None, "x")]
    views = {(row.conv_id, row.speaker): row for row in rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(views) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = views[1, "ann"]
    assert [ann.text[start:end] for start, end in ann.targets] == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]
    assert "<|im_start|>user\nbob: <|im_end|>" in ann.text and ann.text.startswith("<|im_start|>system\nBe kind")
    crowd = spark.createDataFrame([(1, i % 2, "ann", str(i)) for i in range(50)], "conv_id long, turn long, role string, text string")
    parts = rotate_perspectives(crowd, turns_in_part=8).collect()
    assert len(parts) > 4 and sum(len(row.targets) for row in parts) == 50


def test_url_templates_follow_the_labels(spark):
    urls = [f"https://a.net/{kind}/{lang}/{i}" for i in range(30) for kind, lang in (("shop", "es"), ("news", "en"))]
    urls += [f"http://A.net/shop/{i}" for i in range(3)] + [None, "no host", "x://h.org?q#f"]
    rules = (HostRule("block", "net", "/shop/es/"), HostRule("allow", "a.net", "/news/"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {row.page_id: row for row in judge_urls(pages, rules).collect()}
    assert Counter(row.verdict for row in rows.values()) == {"block": 30, "allow": 36}
    assert rows[0].template == "/shop/es/*" and rows[0].rule == "net/shop/es/"
    assert [(rows[i].host, rows[i].path) for i in (60, 63, 64, 65)] == [("a.net", "/shop/0"), ("", ""), ("", ""), ("h.org", "")]


def test_blocked_sections_leave_their_siblings_allowed(spark):
    large = [f"http://a.net/s{section}/{i}" for section in range(30) for i in range(25)]
    small = [f"http://b.net/{section}/1" for section in ("es", "en", "de")]
    rare = [f"http://c.net/{section}/1" for section in ("es", *range(40))]
    listed = [f"http://d.net/{user}/1" for user in range(100, 140)]
    rules = (HostRule("block", "a.net", "/s0/"), HostRule("block", "net", "/es/"), *(HostRule("block", "d.net", f"/{user}/") for user in range(100, 110)))
    urls = large + small + rare + listed
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    blocked = {urls[row.page_id] for row in rows if row.verdict == "block"}
    assert len(rows) == len(urls) and blocked == {*large[:25], small[0], rare[0], *listed}
    assert {row.template for row in rows if row.host == "d.net"} == {"/*/1"}


def test_deep_sections_have_verdicts_of_their_own(spark):
    urls = [f"http://a.net/{user}/a/b/c/d/{section}/{i}" for user in range(40) for section in ("es", "en") for i in range(2)]
    rules = tuple(HostRule("block", "a.net", f"/{user}/a/b/c/d/es/") for user in range(30))
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {urls[row.page_id] for row in rows if row.verdict == "block"} == {url for url in urls if "/es/" in url}


@pytest.mark.parametrize("job", [similar_groups, drop_repeated_lines, apply_rules, pack_texts, lambda docs: train_bigram_model(docs).score(docs),
                                 lambda docs: find_secrets(docs, learn_formats(docs)),
                                 lambda docs: grade_texts(docs, train_quality_model(docs, docs.selectExpr("doc_id", "1 AS grade"), 3))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(frame(spark, [])).count() == 0


def test_equal_rows_spread_over_packs(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("one two three").alias("text"))
    packs = pack_texts(docs, pieces_in_pack=500).groupBy("pack").count().collect()
    assert len(packs) == 8 and max(row["count"] for row in packs) < 700
