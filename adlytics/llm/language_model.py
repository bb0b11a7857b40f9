"""Perplexity scores from a bigram model with modified Kneser-Ney smoothing.

The model is counted over all training texts and stored as sorted arrays of
64-bit hashes in a shared folder, split by the leading bits of the hash.
Workers memory-map these files, so the model may be far larger than memory and
neither Spark's driver nor a broadcast ever holds it.

Counting takes two passes. The first counts bigrams. In the second, a bigram
with count c adds 1/c at each of its c occurrences, which sums to the number of
different bigrams per word without grouping bigrams by their first word; a word
that starts a third of all bigrams is therefore no heavier than any other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlytics.llm.shared import new_shared_folder
from adlytics.llm.words import Words, mix, runs_of_words, words_of

START, END = mix(np.array([2**63 + 1, 2**63 + 2], np.uint64))
TOKENS_HELD = 1 << 21
SCORES = ("n_tokens long, n_known long, log10_prob double, log10_prob_add_one double")
_codec = pa.Codec("zstd", 1)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block, the token before each, and where each text begins.

    Every text ends with one end token, so an empty text has one token.
    """
    tokens = np.insert(words.keys, words.bounds[1:], END)
    begins = words.bounds[:-1] + np.arange(len(words.bounds) - 1)
    previous = np.r_[START, tokens[:-1]]
    previous[begins] = START
    return tokens, previous, begins


def _pairs(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    both = np.empty(2 * len(tokens), np.uint64)
    both[0::2], both[1::2] = previous, tokens
    return runs_of_words(both, 2)[0::2]


def _held_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and the tokens before them, a few million at a time."""
    held, size = [], 0
    for batch in batches:
        for words in words_of(batch.column(0)):
            tokens, previous, _ = _tokens(words)
            held.append((tokens, previous))
            size += len(tokens)
            if size >= TOKENS_HELD:
                yield tuple(np.concatenate(part) for part in zip(*held))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(part) for part in zip(*held))


def _by_shard(keys: np.ndarray, columns: dict[str, np.ndarray], shard_bits: int) -> pa.RecordBatch:
    """Sorted keys and their columns as one compressed row per shard."""
    edges = np.searchsorted(keys >> np.uint64(64 - shard_bits), np.arange((1 << shard_bits) + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    rows = {"shard": pa.array(used, pa.int32()), "n": pa.array(np.diff(edges)[used], pa.int64())}
    for name, column in {"keys": keys, **columns}.items():
        rows[name] = pa.array([_codec.compress(column[edges[i]:edges[i + 1]].tobytes(), asbytes=True)
                               for i in used], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def _summed(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Iterator[tuple]:
    """Per shard: distinct sorted keys and their columns' sums."""
    shards: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            read = lambda name, kind: np.frombuffer(
                _codec.decompress(row[name], row["n"] * np.dtype(kind).itemsize, asbytes=True), kind)
            shards.setdefault(row["shard"], []).append(
                [read("keys", np.uint64), *(read(name, kind) for name, kind in types.items())])
    for shard in sorted(shards):
        keys, *columns = (np.concatenate(part) for part in zip(*shards.pop(shard)))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        yield shard, keys[heads], [np.add.reduceat(column[order], heads, dtype=np.float64) for column in columns]


def _store(folder: str, name: str, shard: int, array: np.ndarray) -> None:
    """Write a file whole or not at all, so a task may run again."""
    final = f"{folder}/{name}-{shard}"
    partial = f"{final}.{os.getpid()}.part"
    array.tofile(partial)
    os.replace(partial, final)


@lru_cache(maxsize=4096)
def _mapped(path: str, kind: str) -> np.ndarray:
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, kind)
    return np.memmap(path, kind, "r")


def _look_up(folder: str, name: str, columns: dict[str, str], keys: np.ndarray, shard_bits: int) -> list[np.ndarray]:
    """Values of sorted distinct keys; 0 where the files lack the key."""
    found = [np.zeros(len(keys), kind) for kind in columns.values()]
    edges = np.searchsorted(keys >> np.uint64(64 - shard_bits), np.arange((1 << shard_bits) + 1, dtype=np.uint64))
    for shard in np.flatnonzero(np.diff(edges)):
        own = slice(edges[shard], edges[shard + 1])
        stored = _mapped(f"{folder}/{name}-keys-{shard}", "u8")
        if len(stored):
            places = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
            known = stored[places] == keys[own]
            for values, (column, kind) in zip(found, columns.items()):
                values[own][known] = _mapped(f"{folder}/{name}-{column}-{shard}", kind)[places[known]]
    return found


def _pair_counts(folder: str, shard_bits: int, pairs: np.ndarray) -> np.ndarray:
    """Training counts of bigrams; those seen once are stored without a count."""
    distinct, back = np.unique(pairs, return_inverse=True)
    counts = _look_up(folder, "repeated", {"count": "u4"}, distinct, shard_bits)[0]
    rest = np.flatnonzero(counts == 0)
    counts[rest] = _look_up(folder, "single", {"keys": "u8"}, distinct[rest], shard_bits)[0] != 0
    return counts[back]


def _discounts(counts: list[float]) -> tuple[float, float, float]:
    """Discounts for counts 1, 2 and 3 or more from how many keys have counts 1 to 4.

    Where too few keys exist to estimate one, half the count is taken off.
    """
    one, two, three, four = counts
    if min(one, two, three) == 0:
        return 0.5, 1.0, 1.5
    share = one / (one + 2 * two)
    return (1 - 2 * share * two / one, max(0.0, 2 - 3 * share * three / two),
            max(0.0, 3 - 4 * share * four / three))


def _discount_of(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class BigramModel:
    """Where the model's files are, and its few corpus-wide numbers."""

    folder: str
    shard_bits: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    n_tokens: int
    n_distinct: int
    n_pairs: float
    spare: float

    def _scores(self, words: Words) -> list[np.ndarray]:
        tokens, previous, begins = _tokens(words)
        distinct, back = np.unique(np.concatenate([tokens, previous]), return_inverse=True)
        table = _look_up(self.folder, "word", {"count": "u4", "left": "u4", "backoff": "f4"}, distinct, self.shard_bits)
        count, left, backoff = (column[back].astype(np.float64) for column in table)
        size = len(tokens)
        known, context = count[:size], count[size:]
        one = np.maximum(left[:size] - _discount_of(left[:size], self.word_discounts), 0)
        one = (one + self.spare / (self.n_distinct + 1)) / self.n_pairs if self.n_pairs else np.ones(size)
        pairs = _pair_counts(self.folder, self.shard_bits, _pairs(previous, tokens)).astype(np.float64)
        two = np.maximum(pairs - _discount_of(pairs, self.pair_discounts), 0) / np.maximum(context, 1)
        model = np.log10(np.where(context > 0, two + backoff[size:] * one, one))
        add_one = np.log10((known + 1) / (self.n_tokens + self.n_distinct + 1))
        return [np.add.reduceat(x, begins) for x in (np.ones(size, np.int64), (known > 0).astype(np.int64), model, add_one)]

    def score(self, docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """Score whole texts; return the columns `keep` and, for each row:

        n_tokens (words and one end), n_known (tokens seen in training),
        log10_prob (the model's), log10_prob_add_one (of single words with
        add-one smoothing, as a baseline). NULL counts as the empty text.
        Perplexity is 10 ** (-log10_prob / n_tokens).
        """
        rows = docs.select(F.col(text).cast("binary").alias("text"), F.struct(*keep).alias("kept"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["n_tokens", "n_known", "log10_prob", "log10_prob_add_one"]
            for batch in batches:
                for words in words_of(batch.column(0)):
                    kept = batch.column(1).slice(words.first, len(words.bounds) - 1)
                    yield pa.RecordBatch.from_arrays([kept, *map(pa.array, self._scores(words))], ["kept", *names])

        kept = rows.schema["kept"].dataType.simpleString()
        return rows.mapInArrow(run, f"kept {kept}, {SCORES}").select("kept.*", "n_tokens", "n_known", "log10_prob", "log10_prob_add_one")


def train_bigram_model(texts: DataFrame, text: str = "text") -> BigramModel:
    """Count a model over every row of `texts`; NULL counts as the empty text.

    Without any row, all tokens are unknown and have probability 1.
    """
    spark = texts.sparkSession
    folder = new_shared_folder(spark, "bigram-model")
    rows = texts.select(F.col(text).cast("binary").alias("text"))
    shard_bits = max(3, (4 * rows.rdd.getNumPartitions() - 1).bit_length())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, previous in _held_tokens(batches):
            keys, counts = np.unique(_pairs(previous, tokens), return_counts=True)
            yield _by_shard(keys, {"count": counts.astype(np.uint32)}, shard_bits)

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, (counts,) in _summed(batches, {"count": np.uint32}):
            more = counts > 1
            _store(folder, "single-keys", shard, keys[~more])
            _store(folder, "repeated-keys", shard, keys[more])
            _store(folder, "repeated-count", shard, counts[more].astype(np.uint32))
            yield pa.RecordBatch.from_pydict({f"n{i}": [int((counts == i).sum())] for i in (1, 2, 3, 4)})

    shards = 1 << shard_bits
    of_counts = "n1 long, n2 long, n3 long, n4 long"
    found = (rows.mapInArrow(count_pairs, "shard int, n long, keys binary, count binary")
             .repartitionById(shards, F.col("shard")).mapInArrow(store_pairs, of_counts)
             .agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in (1, 2, 3, 4))).first())
    pair_discounts = _discounts(list(found))
    types = {"count": np.uint32, "left": np.float64, "one": np.uint32, "two": np.float32, "more": np.float64}

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, previous in _held_tokens(batches):
            counts = _pair_counts(folder, shard_bits, _pairs(previous, tokens))
            share = 1 / counts
            keys, back = np.unique(np.concatenate([tokens, previous]), return_inverse=True)
            as_token, as_context = back[:len(tokens)], back[len(tokens):]
            total = lambda places, weights: np.bincount(places, weights, len(keys))
            yield _by_shard(keys, {
                "count": total(as_token, None).astype(np.uint32), "left": total(as_token, share),
                "one": total(as_context, counts == 1).astype(np.uint32),
                "two": total(as_context, share * (counts == 2)).astype(np.float32),
                "more": total(as_context, share * (counts > 2))}, shard_bits)

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, (count, left, one, two, more) in _summed(batches, types):
            left = np.round(left).astype(np.uint32)
            starts = np.flatnonzero(keys == START)
            n_tokens, n_distinct = int(count.sum()), len(keys) - len(starts)
            # A word is followed by a token each time; the start of a text, once per text.
            count[starts] = n_texts
            d1, d2, d3 = pair_discounts
            _store(folder, "word-keys", shard, keys)
            _store(folder, "word-count", shard, count.astype(np.uint32))
            _store(folder, "word-left", shard, left)
            _store(folder, "word-backoff", shard, ((d1 * one + d2 * two + d3 * more) / count).astype(np.float32))
            yield pa.RecordBatch.from_pydict({
                **{f"n{i}": [int((left == i).sum())] for i in (1, 2, 3, 4)}, "n_tokens": [n_tokens],
                "n_distinct": [n_distinct], "n_pairs": [int(left.sum())], "n_more": [int((left > 2).sum())]})

    n_texts = rows.count()
    blobs = ", ".join(f"{name} binary" for name in types)
    facts = (rows.mapInArrow(count_words, f"shard int, n long, keys binary, {blobs}")
             .repartitionById(shards, F.col("shard"))
             .mapInArrow(store_words, f"{of_counts}, n_tokens long, n_distinct long, n_pairs long, n_more long"))
    facts = facts.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in facts.columns)).first()
    word_discounts = _discounts([facts[f"n{i}"] for i in (1, 2, 3, 4)])
    spare = float(np.dot(word_discounts, [facts["n1"], facts["n2"], facts["n_more"]]))
    return BigramModel(folder, shard_bits, pair_discounts, word_discounts, facts["n_tokens"],
                       facts["n_distinct"], float(facts["n_pairs"]), spare)
