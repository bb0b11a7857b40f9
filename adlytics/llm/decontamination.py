"""Find passages of benchmark items in texts, also edited ones.

Word n-grams of the items are seeds. How many texts hold each is counted over
the corpus, and every stretch of an item keeps its rarest seeds, so common
phrases start little work and no stretch is left without a seed. Where a text
has a seed, the item is aligned with the words around it (Smith-Waterman), which
scores copies in spite of changed, added or missing words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlytics.llm.words import Words, runs_of_words, words_of

SEED_WORDS = 3
#: Of so many consecutive seeds of an item, the rarest is looked for.
STRETCH = 3
#: Share of an item's best possible score that an alignment must reach, unless it reaches EXCERPT.
SIMILAR = 0.5
#: A score that is enough however long the item is: so many equal words more than changed ones are no chance.
EXCERPT = 20
#: Items with fewer words tell nothing: any text may hold them by chance.
MIN_ITEM_WORDS = 5
#: Items with fewer words are found only as whole, unchanged copies: parts of them are common phrases.
MIN_EDITED_WORDS = 8
#: Items searched for in one pass; more are searched for in several.
ITEMS_AT_ONCE = 50_000
FOUND = "item_id long, score double, first_word long, last_word long, passage string"


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: its score and where it ends in both sequences.

    Equal words count 1; a changed, added or missing word counts -1.
    """
    steps = np.arange(1, len(words) + 1)
    row, best = np.zeros(len(words) + 1, np.int64), (0, 0, 0)
    for place, word in enumerate(item):
        matched = row[:-1] + np.where(words == word, 1, -1)
        current = np.maximum(np.maximum(matched, row[1:] - 1), 0)
        # A gap in the item costs 1 a word, so the best start of a gap is a running maximum.
        current = np.maximum.accumulate(current + steps) - steps
        row = np.r_[0, current]
        top = int(current.argmax())
        if current[top] > best[0]:
            best = int(current[top]), place + 1, top + 1
    return best


def enough(item_words: int) -> float:
    """The score from which on an alignment with an item of so many words counts."""
    return item_words if item_words < MIN_EDITED_WORDS else min(EXCERPT, SIMILAR * item_words)


@dataclass(frozen=True)
class Seeds:
    """Items' words, and the seeds' sorted keys with where they stand in items."""

    ids: list[int]
    items: list[np.ndarray]
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(ids: list[int], items: list[np.ndarray]) -> Seeds:
        runs = [runs_of_words(words, SEED_WORDS) for words in items]
        item = np.repeat(np.arange(len(items)), [len(own) for own in runs])
        place = np.concatenate([np.arange(len(own)) for own in runs] or [np.zeros(0, np.int64)])
        keys = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        return Seeds(ids, items, keys[order], item[order], place[order])

    def rarest(self, counts: dict[int, int]) -> Seeds:
        """The seeds that are the rarest of some stretch of their item."""
        often = np.array([counts.get(int(key), 0) for key in self.keys.view(np.int64)], np.int64)
        order = np.lexsort((self.place, self.item))
        wanted = np.zeros(len(order), bool)
        edges = np.r_[0, np.cumsum(np.bincount(self.item, minlength=len(self.items)))]
        for begin, end in zip(edges[:-1], edges[1:]):
            own = order[begin:end]
            for first in range(max(1, len(own) - STRETCH + 1)):
                stretch = own[first:first + STRETCH]
                wanted[stretch[np.argmin(often[stretch])]] = True
        return Seeds(self.ids, self.items, self.keys[wanted], self.item[wanted], self.place[wanted])

    def hits(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys that are seeds."""
        if not len(self.keys):
            return np.zeros(0, np.int64)
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[places] == keys)

    def found(self, words: Words) -> Iterator[tuple[int, int, float, int, int, str]]:
        """(text of the block, item, score, first word, last word, passage)."""
        at = self.hits(runs_of_words(words.keys, SEED_WORDS))
        texts = np.searchsorted(words.bounds, at, "right") - 1
        low = np.searchsorted(self.keys, (runs := runs_of_words(words.keys, SEED_WORDS)[at]))
        high = np.searchsorted(self.keys, runs, "right")
        begins = sorted({(int(text), int(self.item[seed]), int(place - self.place[seed]), int(place))
                         for text, place, first, last in zip(texts, at, low, high) for seed in range(first, last)})
        for (text, item), seeds in groupby(begins, key=lambda seed: seed[:2]):
            for score, start, end in self._passages(words, text, item, (seed[2:] for seed in seeds)):
                passage = words.data[words.starts[start]:words.ends[end - 1]].tobytes().decode("utf-8", "replace")
                begin = int(words.bounds[text])
                yield text, self.ids[item], score / len(self.items[item]), start - begin, end - 1 - begin, passage

    def _passages(self, words: Words, text: int, item: int, seeds: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """(score, start, end) of the item's passages in a text, none of which overlap.

        A seed is where the item would begin and where the seed stands. Each is
        searched around until it is in a passage or nothing more is found.
        """
        wanted = self.items[item]
        slack = len(wanted) // 4 + 2
        starts, ends, tried = [], [], set()
        for begin, place in seeds:
            while True:
                after = bisect_right(starts, place)
                if after and place < ends[after - 1]:
                    break
                first = max(int(words.bounds[text]), begin - slack, *ends[after - 1:after])
                last = min(int(words.bounds[text + 1]), begin + len(wanted) + 2 * slack, *starts[after:after + 1])
                if (first, last) in tried:
                    break
                tried.add((first, last))
                score, item_end, end = align(wanted, words.keys[first:last])
                if score < enough(len(wanted)):
                    break
                _, _, size = align(wanted[:item_end][::-1], words.keys[first:first + end][::-1])
                end += first
                after = bisect_right(starts, end - size)
                starts.insert(after, end - size)
                ends.insert(after, end)
                yield score, end - size, end


def _seed_blocks(docs: DataFrame, benchmark: DataFrame, item_id: str, item_text: str) -> Iterator[Seeds]:
    """The items' rarest seeds, a bounded number of items at a time."""
    ids, items = [], []

    def counted() -> Seeds:
        seeds = Seeds.of(ids, items)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(seeds.keys), np.int64)
            for batch in batches:
                for words in words_of(batch.column(0)):
                    runs = runs_of_words(words.keys, SEED_WORDS)
                    np.add.at(total, np.searchsorted(seeds.keys, runs[seeds.hits(runs)]), 1)
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.keys[held].view(np.int64)), pa.array(total[held])], ["key", "n"])

        found = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return seeds.rarest({row["key"]: row["n"] for row in found.toLocalIterator()})

    for row in benchmark.select(F.col(item_id), F.col(item_text)).distinct().toLocalIterator():
        words = next(words_of(pa.array([row[1]], pa.string())))
        if row[0] is not None and len(words.keys) >= MIN_ITEM_WORDS:
            ids.append(row[0])
            items.append(words.keys)
        if len(ids) == ITEMS_AT_ONCE:
            yield counted()
            ids, items = [], []
    yield counted()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return one row for each passage of `docs` that resembles a benchmark item:

    doc_id, item_id, score (1 for a whole, unchanged copy, less for excerpts),
    first_word and last_word (counted from 0 in the text), passage. Items with
    fewer than MIN_EDITED_WORDS words match only whole, unchanged copies. NULL texts and
    items with fewer than MIN_ITEM_WORDS words or a NULL id match nothing.
    """
    rows = docs.select(F.col(text).cast("binary").alias("text"), F.col(doc_id).alias("doc_id"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {FOUND}"
    results = []
    for seeds in _seed_blocks(rows, benchmark, item_id, item_text):
        shared = rows.sparkSession.sparkContext.broadcast(seeds)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(words.first + row[0], *row[1:]) for words in words_of(batch.column(0)) for row in shared.value.found(words)]
                places, *columns = zip(*found) if found else [()] * 6
                kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(places, pa.int64())), *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                    ["doc_id", "item_id", "score", "first_word", "last_word", "passage"])

        results.append(rows.mapInArrow(run, schema))
    whole = results[0]
    for part in results[1:]:
        whole = whole.union(part)
    return whole


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return the rows of `docs` whose text has no passage of a benchmark item."""
    rows = docs.select(F.col(text).cast("binary").alias("text"))
    place = docs.columns.index(text)
    for seeds in _seed_blocks(rows, benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for words in words_of(batch.column(place)):
                    for row in shared.value.found(words):
                        clean[words.first + row[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
