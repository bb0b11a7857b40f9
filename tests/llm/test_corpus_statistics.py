"""Exact copies, tokenizer alignment and collocations against plain versions of
the same work. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlytics.llm import collocations, jobs
from adlytics.llm.collocations import Summary, find_collocations
from adlytics.llm.exact_index import exact_copies, split_directory
from adlytics.llm.tokenizer_alignment import align, align_tokenizers, seek_ends

ODD_DOCS = "doc_id long, text string, lang string, n string, key string, kept string"


def lowered(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def odd_texts(seed=3):
    draw = random.Random(seed)
    words = ["the", "The", "red", "fox", "É", "é", "naïve", "\t", "  ", "a.b", "x,", "end.", "\n", "猫", "don't", "1234", "😀"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(0, 60))) for _ in range(300)]
    return texts + texts[:40] + [text.upper() for text in texts[40:60]] + [None, "", None, " ", "x" * 200_000, "<s>", "<|endoftext|> a",
                                                                         "▁ odd", "  nbsp", "a\x00b", " " * 50_000]


@pytest.fixture
def docs(spark):
    langs = ["en", "de", None, "und"]
    rows = [(i * 7 % 1009, text, langs[i % 4], "x", "y", "z") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows + [(None, "the", "en", "x", "y", "z")], ODD_DOCS)


@pytest.fixture
def odd_documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/documents.parquet")


def copies_by_hand(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[lowered(row.text)].append(row.doc_id)
    found = []
    for row in rows:
        text = lowered(row.text)
        keep = max((i for i in groups[text] if i is not None), default=None)
        found.append((row.doc_id, keep, len(groups[text]), row.doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return Counter(found)


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda text: F.pmod(F.length(text), F.lit(3)).cast("long")])
def test_exact_copies_also_with_colliding_keys(docs, key_of):
    found = exact_copies(docs, capacity=1000, key_of=key_of)
    assert Counter(map(tuple, found.collect())) == copies_by_hand(docs.collect())
    assert exact_copies(docs.limit(0)).count() == 0


def test_exact_copies_of_odd_rows(spark, odd_documents):
    found = jobs.exact_copy_groups(spark, f"{os.environ['TEST_DATA_DIR']}/odd")
    assert Counter(map(tuple, found.collect())) == copies_by_hand(odd_documents.collect())


def test_directory_splits_only_overfull_buckets(spark):
    # Half of all bytes have keys that begin with the bits 00.
    keys = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.shiftrightunsigned(F.xxhash64("id"), 2))
                                    .otherwise(F.xxhash64("id")).alias("key"), F.lit(10).cast("long").alias("n_bytes"))
    directory, depth = split_directory(keys, 5000)
    slots = dict(map(tuple, directory.collect()))
    assert len(set(slots.values())) < len(slots)
    sizes, deep = Counter(), 0
    for row in keys.collect():
        sizes[slots[(row.key % 2**64) >> (64 - depth)]] += 10
    for bucket, size in sizes.items():
        assert size <= 5000 or bucket.bit_length() - 1 == depth
        deep = max(deep, bucket.bit_length() - 1)
    for bucket, size in sizes.items():
        # The bucket a split came from was overfull.
        assert bucket == 1 or sum(n for other, n in sizes.items() if bin(other).startswith(bin(bucket)[:-1])) > 5000
    assert deep > min(bucket.bit_length() - 1 for bucket in sizes)


def test_galloping_finds_what_a_plain_search_finds():
    draw = np.random.default_rng(5)
    for size, other in ((1, 1), (3, 500), (700, 900), (5000, 5001)):
        ends = [np.unique(np.r_[draw.integers(1, 20_000, n), 20_000]) for n in (size, other)]
        shorter, longer = sorted(ends, key=len)
        assert (seek_ends(shorter, longer) == np.searchsorted(longer, shorter)).all()
        common, links = align(*ends)
        assert (ends[0][common[0]] == np.intersect1d(*ends)).all() and (ends[1][common[1]] == np.intersect1d(*ends)).all()
        starts = [np.r_[0, own[:-1]] for own in ends]
        if size < 1000:
            plain = [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1]))
                     if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
            assert list(zip(*links)) == plain


def alignment_by_hand(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    spans = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        both = []
        for tokens in a, b:
            at, cut = 0, []
            for i, piece in tokens:
                cut.append((i, at, at + len(piece)))
                at += len(piece)
            both.append(cut)
        spans.append(both)
    linked, counts = [], Counter()
    for a, b in spans:
        links, j = [], 0
        for i, start, end in a:
            while b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        linked.append(links)
        counts.update(set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    found = []
    for (a, b), links in zip(spans, linked):
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [";".join(",".join(str(i) for i, _, e in part if low < e <= high) for part in (a, b))
                  for low, high in zip([0, *ends], ends)] if len(a) < 3000 else None
        found.append((len(a), len(b), len(ends), len(links), sum(counts[x] == best[x[0]] for x in links),
                      sum(counts[x] for x in links), "|".join(x.replace(";", "|") for x in groups) if groups is not None else None))
    return found


def test_alignment_equals_plain_version(docs):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    found = align_tokenizers(docs, *files, keep=("doc_id", "n", "text"))
    rows = found.collect()
    for row, plain in zip(rows, alignment_by_hand([row.text for row in rows]), strict=True):
        assert tuple(row)[3:9] == plain[:6]
        assert plain[6] is None or row.groups.replace(";", "|") == plain[6]
    assert align_tokenizers(docs.limit(0), *files).count() == 0


def test_alignment_writes_groups_in_both_vocabularies(spark):
    folder = os.environ["TOKENIZER_DIR"]
    row = align_tokenizers(spark.createDataFrame([(1, "unbelievable tokens")], "doc_id long, text string"),
                           f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").first()
    assert row.groups.count(";") == row.groups.count(",") == 0 or "|" in row.groups
    groups = [[side.split(",") for side in group.split("|")] for group in row.groups.split(";")]
    assert len(groups) == row.n_groups and all(len(group) == 2 for group in groups)
    assert sum(len(a) for a, _ in groups) == row.n_a and sum(len(b) for _, b in groups) == row.n_b


def collocations_by_hand(rows, min_count, top, max_words=3):
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(row.text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= min_count}
        ranked = []
        for phrase, a in frequent.items():
            if any(len(other) > len(phrase) and 2 * b >= a and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                   for other, b in frequent.items()):
                continue
            score, k = min((1000000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_plain_count(docs, monkeypatch, max_words):
    monkeypatch.setattr(collocations, "WORDS_HELD", 500)
    monkeypatch.setattr(collocations, "CAPACITY", 5000)
    found = sorted(map(tuple, find_collocations(docs, min_count=4, top=50, max_words=max_words).collect()))
    assert found == collocations_by_hand(docs.collect(), 4, 50, max_words)
    assert find_collocations(docs.limit(0)).count() == 0


def test_collocations_of_odd_rows(spark, odd_documents):
    found = jobs.phrase_collocations(spark, f"{os.environ['TEST_DATA_DIR']}/odd")
    assert sorted(map(tuple, found.collect())) == collocations_by_hand(odd_documents.collect(), 10, 2000)


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(2)
    parts = [draw.zipf(1.3, 4000).astype(np.uint64) % np.uint64(20_000) for _ in range(12)]
    whole = Summary(12 * 4000 // 40 + 1, 40)
    for part in parts:
        own = Summary(12 * 4000 // 40 + 1, 40)
        own.merge(*np.unique(part, return_counts=True))
        own.settle()
        whole.merge(own.keys, own.counts, own.given_up)
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    possible = whole.possible()
    assert set(keys[counts >= 40]) <= set(possible) and whole.given_up < 40
    assert len(possible) < len(keys) / 4
