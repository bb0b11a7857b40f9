"""Text quality on an ordered scale by cumulative-link regression.

One weighted sum of hashed text features and a rising threshold between every
two grades give the probability of each grade or better. The features are a
text's distinct words and how large a share of it is symbols, capitals, repeats
and so on, each share in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from adlytics.llm.rule_cascade import Measures
from adlytics.llm.shared import stored
from adlytics.llm.words import Words, mix, words_of

#: Rated texts the model is fitted on, at most; those with the smallest hashes of their ids.
FIT_ROWS = 20_000
MIN_TEXTS = 5
STEPS = 250
PENALTY = 1e-4


def _shares(words: Words) -> np.ndarray:
    """One key for each text and share: which share it is and its step."""
    measures = Measures(words)
    size = np.maximum(measures.n_words, 1)
    shares = (measures.n_symbols / size, measures.n_upper / np.maximum(measures.n_letters, 1),
              measures.n_repeat_words / size, measures.n_dup_lines / np.maximum(measures.n_lines, 1),
              measures.word_chars / size / 20)
    steps = [np.searchsorted([0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7], share) for share in shares]
    return np.stack([mix(np.uint64(1000 * i + 1) + step.astype(np.uint64)) for i, step in enumerate(steps)], 1)


def features_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct features as hashes."""
    for words in words_of(texts):
        for own, begin, end in zip(_shares(words), words.bounds[:-1], words.bounds[1:]):
            yield np.unique(np.r_[words.keys[begin:end], own])


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the known features, by sorted hash, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability of a grade above each threshold."""
        totals = []
        for keys in features_of(texts):
            if not len(self.features):
                totals.append(0.0)
                continue
            places = np.minimum(np.searchsorted(self.features, keys), len(self.features) - 1)
            totals.append(self.weights[places[self.features[places] == keys]].sum())
        return _logistic(np.array(totals, float)[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(row: np.ndarray, column: np.ndarray, n_columns: int, grades: np.ndarray,
                n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ordered thresholds by penalised likelihood.

    Text row[i] has feature column[i]. Grades are 0 to n_grades - 1. Without
    texts, every grade is equally likely.
    """
    even = np.arange(1, n_grades) / n_grades
    share = np.array([np.mean(grades < k) for k in range(1, n_grades)]).clip(0.01, 0.99) if len(grades) else even
    start = np.log(share / (1 - share))
    # The first threshold and the logarithms of the steps to the next ones keep them in order.
    values = np.r_[np.zeros(n_columns), start[0], np.log(np.maximum(np.diff(start), 0.1))]
    slow, fast = np.zeros_like(values), np.zeros_like(values)
    cut = lambda: np.cumsum(np.r_[values[n_columns], np.exp(values[n_columns + 1:])])
    for step in range(1, STEPS + 1 if len(grades) else 1):
        total = np.bincount(row, values[column], len(grades))
        edges = np.r_[-np.inf, cut(), np.inf]
        above, below = _logistic(edges[grades + 1] - total), _logistic(edges[grades] - total)
        chance = np.maximum(above - below, 1e-9)
        slope = np.bincount(column, (1 - above - below)[row], n_columns) / len(grades)
        up, down = above * (1 - above) / chance, below * (1 - below) / chance
        moved = np.array([down[grades == k + 1].sum() - up[grades == k].sum() for k in range(n_grades - 1)]) / len(grades)
        later = np.cumsum(moved[::-1])[::-1]
        gradient = np.r_[slope + PENALTY * values[:n_columns], later[0], later[1:] * np.exp(values[n_columns + 1:])]
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient ** 2
        values -= 0.05 * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-8)
    return values[:n_columns], cut()


def train_quality_model(docs: DataFrame, ratings: DataFrame, n_grades: int, text: str = "text",
                        doc_id: str = "doc_id", fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on rated texts; `ratings` has (doc_id, grade), where the lowest of several counts.

    NULL ids and grades are left out. At most `fit_rows` ratings are used.
    """
    sample = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    rated = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).join(
        F.broadcast(sample), "doc_id").select("text", F.col("grade").cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [own.view(np.int64) for own in features_of(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["grade", "features"])

    rated = stored(rated.mapInArrow(run, "grade int, features array<long>"), "rated-features")
    counts = rated.select(F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"))
    known = np.sort(counts.where(F.col("n") >= MIN_TEXTS).select("feature").toArrow()["feature"].to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def columns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for keys in batch.column(1):
                keys = keys.values.to_numpy().view(np.uint64)
                places = np.searchsorted(shared.value, keys)
                found = places < len(shared.value)
                found[found] = shared.value[places[found]] == keys[found]
                columns.append(places[found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([own.astype(np.int32) for own in columns], pa.list_(pa.int32()))], ["grade", "columns"])

    found = rated.mapInArrow(columns_of, "grade int, columns array<int>").toArrow().combine_chunks()
    sizes = found["columns"].combine_chunks().value_lengths().to_numpy()
    weights, thresholds = fit_ordinal(
        np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), found["columns"].combine_chunks().flatten().to_numpy(),
        len(known), found["grade"].to_numpy().astype(np.int64), n_grades)
    return OrdinalModel(known, weights, thresholds)


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add expected_grade and tail_probability, that of the highest grade.

    Existing columns of these names are replaced. NULL counts as the empty text.
    """
    names = [name for name in docs.columns if name not in ("expected_grade", "tail_probability")]
    rows = docs.select(*names)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = shared.value.tails(batch.column(names.index(text))) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(1)), pa.array(np.ascontiguousarray(tails[:, -1]))],
                [*names, "expected_grade", "tail_probability"])

    schema = StructType(list(rows.schema)).add("expected_grade", "double").add("tail_probability", "double")
    return rows.mapInArrow(run, schema)
