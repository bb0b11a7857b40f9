"""Quality rules applied in the order that rejects most for the least work.

A sample tells each rule's time per text and how many of the texts that reach
it it rejects. Rules with the most rejections per second come first, and a
rejected text is not given to later rules. The order changes the work, never
which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlytics.llm.words import Words, mix, runs_of_words, words_of

SAMPLE_ROWS = 2_000
_symbol = np.zeros(256, bool)
_symbol[list(b"#*$%&|<>")] = True
_upper = np.zeros(256, bool)
_upper[ord("A"):ord("Z") + 1] = True
_letter = _upper.copy()
_letter[ord("a"):ord("z") + 1] = True
_starts_character = (np.arange(256) & 0xC0) != 0x80


class Measures:
    """Measures of a block of texts, each worked out when first asked for."""

    def __init__(self, words: Words):
        self.words = words
        self.n_words = np.diff(words.bounds)

    def _bytes(self, wanted: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(wanted[self.words.data])]
        return np.diff(total[self.words.offsets])

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values)][self.words.bounds])

    @cached_property
    def _text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Characters in words."""
        total = np.r_[0, np.cumsum(_starts_character[self.words.data])]
        return self._per_text(total[self.words.ends] - total[self.words.starts])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Characters that running text seldom has: # * $ % & | < >."""
        return self._bytes(_symbol)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = self.words.data.tobytes(), self.words.offsets
        filled = [[line for line in data[begin:end].split(b"\n") if line and not line.isspace()]
                  for begin, end in zip(offsets[:-1], offsets[1:])]
        return (np.array([len(lines) for lines in filled], np.int64),
                np.array([len(lines) - len(set(lines)) for lines in filled], np.int64))

    @property
    def n_lines(self) -> np.ndarray:
        """Lines that have a word."""
        return self._lines[0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line."""
        return self._lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words that lie in a run of three that the text has at least twice."""
        runs, texts = runs_of_words(self.words.keys, 3), self._text_of_word
        inside = texts[:len(runs)] == texts[2:] if len(runs) else np.zeros(0, bool)
        places = np.flatnonzero(inside)
        _, back, counts = np.unique(runs[places] ^ mix(texts[places] + 1), return_inverse=True, return_counts=True)
        again = places[counts[back] > 1]
        covered = np.zeros(len(texts), bool)
        for step in range(3):
            covered[again + step] = True
        return self._per_text(covered)

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self._bytes(_letter)

    @cached_property
    def n_upper(self) -> np.ndarray:
        return self._bytes(_upper)


@dataclass(frozen=True)
class Rule:
    """`fails` tells for each text of a block whether the rule rejects it."""

    name: str
    fails: Callable[[Measures], np.ndarray]


SHORT = Rule("short", lambda m: m.n_words < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words)
RULES = (
    SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated lines", lambda m: 10 * m.n_dup_lines > 5 * m.n_lines),
    Rule("shouting", lambda m: 10 * m.n_upper > 3 * m.n_letters),
    Rule("long words", lambda m: m.word_chars > 14 * m.n_words),
)


def order_rules(texts: pa.Array, rules: tuple[Rule, ...]) -> list[Rule]:
    """Order rules by rejections per second among the texts still kept.

    Each step puts next the rule that does best on what the earlier ones left.
    """
    rest, ordered = list(rules), []
    while rest and len(texts):
        gains, failing = [], []
        for rule in rest:
            begun = time.perf_counter()
            fails = np.concatenate([rule.fails(Measures(words)) for words in words_of(texts, lower=False)])
            gains.append(fails.sum() / (time.perf_counter() - begun))
            failing.append(fails)
        best = int(np.argmax(gains))
        ordered.append(rest.pop(best))
        texts = texts.filter(pa.array(~failing[best]))
    return ordered + rest


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, report: tuple[str, ...] = (),
                text: str = "text", keep: tuple[str, ...] = ("doc_id",), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every whole text; return the columns `keep`, the measures named in
    `report`, `kept` and, for rejected texts, `failed_rule`, the first rule in
    the chosen order that rejects it.

    NULL counts as the empty text. The sample that sets the order holds at most
    `sample_rows` texts.
    """
    rows = docs.select(F.col(text).cast("binary").alias("text"), F.struct(*keep).alias("kept_columns"))
    sample = rows.select("text").limit(sample_rows).toArrow().column("text").combine_chunks()
    ordered = order_rules(sample, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), lower=False):
                texts = batch.column(0).slice(words.first, len(words.bounds) - 1)
                measures = Measures(words)
                reported = [pa.array(getattr(measures, name), pa.int64()) for name in report]
                failed = np.full(len(texts), -1)
                open_rows = np.arange(len(texts))
                for place, rule in enumerate(ordered):
                    fails = rule.fails(measures)
                    failed[open_rows[fails]] = place
                    if fails.any():
                        open_rows = open_rows[~fails]
                        measures = measures_of(measures, ~fails)
                names = pa.array([rule.name for rule in ordered] + [None], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(words.first, len(texts)), *reported, pa.array(failed < 0),
                     names.take(pa.array(np.where(failed < 0, len(ordered), failed)))],
                    ["kept_columns", *report, "kept", "failed_rule"])

    kind = rows.schema["kept_columns"].dataType.simpleString()
    measured = "".join(f"{name} long, " for name in report)
    return rows.mapInArrow(run, f"kept_columns {kind}, {measured}kept boolean, failed_rule string").select(
        "kept_columns.*", *report, "kept", "failed_rule")


def measures_of(measures: Measures, wanted: np.ndarray) -> Measures:
    """Measures of some of the texts; what is known already is taken over."""
    words = measures.words
    sizes = np.diff(words.offsets)
    in_text, in_word = np.repeat(wanted, sizes), np.repeat(wanted, measures.n_words)
    moved = np.repeat(words.offsets[:-1] - np.r_[0, np.cumsum(np.where(wanted, sizes, 0))[:-1]], measures.n_words)
    part = Measures(Words(words.first, np.r_[0, np.cumsum(measures.n_words[wanted])], words.keys[in_word],
                          (words.starts - moved)[in_word], (words.ends - moved)[in_word],
                          words.data[in_text], np.r_[0, np.cumsum(sizes[wanted])]))
    for name, value in measures.__dict__.items():
        if name in ("word_chars", "n_symbols", "n_repeat_words", "n_letters", "n_upper"):
            part.__dict__[name] = value[wanted]
        elif name == "_lines":
            part.__dict__[name] = tuple(column[wanted] for column in value)
    return part
