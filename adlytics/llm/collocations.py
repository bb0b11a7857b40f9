"""Phrases whose words occur together more often than their parts would by chance.

Counting every run of words exactly needs memory for each run that occurs, and
most occur once or twice. So the corpus is read twice:

* First, tasks summarise runs by a 64-bit key. Keys are dealt over partitions by
  their leading bits; each partition merges its summaries into one by Misra and
  Gries' rule: when more keys are held than the capacity, all counts are lowered by
  the same amount and keys at zero go. The capacity exceeds the runs of a partition
  divided by the wanted count. As the counts given up in total stay below the wanted
  count, every phrase that reaches it survives.
* Then the survivors, written out, are counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from adlytics.llm.shared import new_shared_folder, stored
from adlytics.llm.shared_arrays import mapped, places_in, write_array
from adlytics.llm.words import mix, runs_of_words, words_of

#: Keys that a partition's summary holds; partitions are as many as the corpus needs at this size.
CAPACITY = 1 << 19
#: Words whose runs a worker gathers before it hands on their summary.
WORDS_HELD = 1 << 19
#: Phrases handed to Spark at once.
AT_ONCE = 1 << 16
BREAKS = b".,;:!?\n\v\f\r"
_plain = np.arange(256, dtype=np.uint8)
_plain[ord("A"):ord("Z") + 1] += ord("a") - ord("A")
_plain[list(BREAKS)] = ord("\n")
_codec = pa.Codec("zstd", 1)


def _packed(column: np.ndarray) -> bytes:
    return _codec.compress(column.tobytes(), asbytes=True)


def _unpacked(packed: bytes, length: int, kind: type) -> np.ndarray:
    return np.frombuffer(_codec.decompress(packed, length * np.dtype(kind).itemsize, asbytes=True), kind)


class Passage(NamedTuple):
    """Words of many texts: keys, numbers of their piece and language, and where they begin and end in `data`."""

    keys: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    names: list[str]

    def runs(self, size: int, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the runs of `size` words within a piece, and the first word of each."""
        count = max(0, len(self.keys) - size + 1)
        first = np.flatnonzero(self.pieces[:count] == self.pieces[size - 1:])
        keys = runs_of_words(self.keys, size)[first]
        keys += salts[self.langs[first]] * np.uint64(2 * size + 1)
        return mix(keys), first


def _plain_texts(texts: pa.Array) -> pa.Array:
    """Texts as bytes with A-Z lower-cased and a line feed for each mark that ends a piece."""
    texts = texts.cast(pa.large_binary())
    _, where, content = texts.buffers()
    data = _plain[np.frombuffer(content, np.uint8)] if content else np.zeros(0, np.uint8)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, where, pa.py_buffer(data)], 0, texts.offset)


def _passages(batches: Iterator[pa.RecordBatch], words_held: int) -> Iterator[tuple[Passage, np.ndarray]]:
    """Passages of some words_held words of whole texts, with a number to tell the runs of languages apart."""
    names: dict[str, int] = {}
    held, n_words, n_bytes, n_pieces = [], 0, 0, 0

    def gathered() -> tuple[Passage, np.ndarray]:
        salts = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in names]
        passage = Passage(*(np.concatenate(column) for column in zip(*held)), list(names))
        held.clear()
        return passage, np.array(salts, np.uint64)

    for batch in batches:
        langs = np.array([names.setdefault(lang, len(names)) for lang in batch.column(0).to_pylist()], np.int32)
        for words in words_of(_plain_texts(batch.column(1)), lower=False):
            own = np.diff(words.bounds)
            pieces = (np.cumsum(words.data == ord("\n"))[words.starts] + np.repeat(np.arange(len(own)), own) + n_pieces)
            held.append((words.keys, pieces, np.repeat(langs[words.first:words.first + len(own)], own),
                         words.starts + n_bytes, words.ends + n_bytes, words.data))
            n_words, n_bytes = n_words + len(words.keys), n_bytes + len(words.data)
            n_pieces += len(words.data) + len(own)
            if n_words >= words_held:
                yield gathered()
                n_words = n_bytes = 0
    if held:
        yield gathered()


class Summary:
    """A Misra-Gries summary: counts are too low by at most `given_up`, which stays below `wanted`."""

    def __init__(self, capacity: int, wanted: int):
        self.capacity, self.wanted, self.given_up = capacity, wanted, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._more: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray, given_up: int = 0) -> None:
        """Add another summary. Small ones wait until together they are worth a merge."""
        self.given_up += given_up
        self._more.append((keys, counts))
        self._waiting += len(keys)
        if self._waiting > self.capacity:
            self.settle()

    def settle(self) -> None:
        keys = np.concatenate([self.keys, *(keys for keys, _ in self._more)])
        counts = np.concatenate([self.counts, *(counts for _, counts in self._more)])
        self._more, self._waiting = [], 0
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
        self.keys = keys[heads]
        self.counts = np.add.reduceat(counts[order], heads) if len(keys) else counts
        if len(self.keys) > self.capacity:
            lower = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            # Skewed keys can bring a partition more runs than its share. It then holds more keys than planned.
            lower = min(lower, self.wanted - 1 - self.given_up)
            self.given_up += lower
            stay = self.counts > lower
            self.keys, self.counts = self.keys[stay], self.counts[stay] - lower

    def possible(self) -> np.ndarray:
        """Sorted keys that may occur `wanted` times; all that do are among them."""
        self.settle()
        return self.keys[self.counts + self.given_up >= self.wanted]


def _find_survivors(rows: DataFrame, max_words: int, min_count: int) -> tuple[str, int]:
    """Write the keys of runs that may be frequent; return their folder and the number of leading bits that name a file."""
    folder = new_shared_folder(rows.sparkSession, "frequent-runs")
    # Words have a byte at least and one between them, so a corpus has at most half as many words as bytes.
    n_bytes = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    most = n_bytes // 2 * max_words // min_count + 1
    bits = max(3, (most // CAPACITY).bit_length())
    edges = np.arange((1 << bits) + 1, dtype=np.uint64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, salts in _passages(batches, WORDS_HELD):
            keys, counts = np.unique(np.concatenate([words.runs(size, salts)[0] for size in range(1, max_words + 1)]),
                                     return_counts=True)
            cuts = np.searchsorted(keys >> np.uint64(64 - bits), edges)
            parts = []
            for part, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                if end > begin:
                    own = Summary(CAPACITY, min_count)
                    own.merge(keys[begin:end], counts[begin:end])
                    own.settle()
                    parts.append((part, len(own.keys), own.given_up, _packed(own.keys), _packed(own.counts.astype(np.uint32))))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*parts), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["part", "n", "given_up", "keys", "counts"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for i in range(len(batch)):
                part, n, given_up, keys, counts = (column[i].as_py() for column in batch.columns)
                summaries.setdefault(part, Summary(CAPACITY, min_count)).merge(
                    _unpacked(keys, n, np.uint64), _unpacked(counts, n, np.uint32).astype(np.int64), given_up)
        for part, summary in summaries.items():
            write_array(folder, f"keys-{part}", summary.possible())
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32())})

    summaries = rows.mapInArrow(summarise, "part int, n long, given_up long, keys binary, counts binary")
    summaries.repartitionById(1 << bits, F.col("part")).mapInArrow(join, "part int").collect()
    return folder, bits


def _survived(folder: str, bits: int, keys: np.ndarray) -> np.ndarray:
    """Which of the sorted keys may be frequent."""
    cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    found = np.zeros(len(keys), bool)
    for part in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[part], cuts[part + 1])
        found[own] = places_in(mapped(f"{folder}/keys-{part}", "u8"), keys[own])[1]
    return found


def count_phrases(rows: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Exact counts of all frequent runs in rows of (lang, text): (lang, phrase, words, count).

    The row of a language with an empty phrase and 0 words has its number of words.
    """
    folder, bits = _find_survivors(rows, max_words, min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, salts in _passages(batches, WORDS_HELD):
            langs = pa.array(words.names)
            yield pa.RecordBatch.from_arrays(
                [langs, pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)),
                 pa.array(np.bincount(words.langs, minlength=len(langs)))], ["lang", "phrase", "words", "count"])
            content = words.data.tobytes()
            for size in range(1, max_words + 1):
                keys, first = words.runs(size, salts)
                keys, own, counts = np.unique(keys, return_index=True, return_counts=True)
                frequent = np.flatnonzero(_survived(folder, bits, keys))
                first, counts = first[own[frequent]], counts[frequent]
                for begin in range(0, len(first), AT_ONCE):
                    some = first[begin:begin + AT_ONCE]
                    phrases = [b" ".join(content[start:end].split()) for start, end in
                               zip(words.starts[some].tolist(), words.ends[some + size - 1].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(words.langs[some])), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(np.full(len(some), size, np.int32)), pa.array(counts[begin:begin + AT_ONCE])],
                        ["lang", "phrase", "words", "count"])

    counted = rows.mapInArrow(count, "lang string, phrase string, words int, count long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(
        (F.col("words") == 0) | (F.col("count") >= min_count))


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(15,0)")


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3,
                      min_count: int = 10, absorb_percent: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are runs of characters other than space and tab, with A-Z lower-cased;
    phrases do not cross `.,;:!?` or line breaks. A phrase of 2 to `max_words`
    words occurring a >= `min_count` times is cut where its parts, occurring l and r
    times, explain it best: score is the least of a * a / (l * r) over the cuts, in
    millionths, rounded down; of equal cuts the first counts. Phrases that lie in a
    longer one with at least `absorb_percent` of their occurrences are left out. n is
    the number of words of the language. Ties go to the more frequent phrase, then by
    the bytes of the phrase. A NULL language is `und`; a NULL text is empty.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = stored(count_phrases(rows, max_words, min_count), "phrase-counts")
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', k - words)"))
    part = lambda side, count: counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("square", 1000000 * _exact("a") * _exact("a")).withColumn("product", _exact("l") * _exact("r"))
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct(F.expr("square div product").alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
        "start -> array_join(slice(split(phrase, ' '), start, size), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    apart = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                              "cut.l", "cut.r", "n", "cut.score")
