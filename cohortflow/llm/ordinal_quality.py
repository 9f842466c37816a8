"""Ordinal regression of graded text quality.

The model is a cumulative-link one: P(grade <= j) = sigmoid(threshold_j - s),
with one score ``s`` per text, a weighted mean over hashed features of its
words, and ordered thresholds shared by all texts. It gives the expected
grade and the probability of reaching a grade. Features are the lower-cased
word, its shape (letter case, digits, punctuation) and how often the text
repeats its own word pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import Words, hash_strings, map_texts, mix, segment_sums, split_words

N_WEIGHTS = 1 << 18
REPEAT_BINS = 16
MAX_LABELLED = 8000
MIN_TAIL = 0.5


def _word_features(words: Words) -> np.ndarray:
    """Two weight indexes per distinct word: of its lower-cased form and of its shape."""
    shape = pc.replace_substring_regex(words.vocab, r"\p{Ll}+", "a")
    shape = pc.replace_substring_regex(shape, r"\p{Lu}+", "A")
    shape = pc.replace_substring_regex(shape, r"[0-9]+", "0")
    lower = hash_strings(pc.utf8_lower(words.vocab))
    both = np.stack([lower, mix(hash_strings(shape) + np.uint64(1))], axis=1)
    return REPEAT_BINS + (both % np.uint64(N_WEIGHTS - REPEAT_BINS)).astype(np.int64)


def _repeat_bin(words: Words) -> np.ndarray:
    """Per text, the binned share of its word pairs that it holds more than once."""
    out = np.zeros(len(words.counts), np.int64)
    codes = words.codes.astype(np.int64)
    for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:])):
        if b - a > 1:
            pairs = codes[a:b - 1] << 32 | codes[a + 1:b]
            share = 1 - len(np.unique(pairs)) / len(pairs)
            out[i] = 1 + min(int(share * (REPEAT_BINS - 1)), REPEAT_BINS - 2)
    return out


@dataclass
class OrdinalModel:
    """Fitted weights, ordered thresholds and the grades they separate."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        each = self.weights[_word_features(words)].sum(axis=1).astype(np.float64)
        total = segment_sums(each[words.codes], words.starts)
        return total / np.maximum(words.counts, 1) + self.weights[_repeat_bin(words)]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > j) for each threshold j, a row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The expected grade and the probability of a grade above the lowest one."""
        above = self.above(self.scores(texts))
        return self.grades[0] + above @ np.diff(self.grades), above[:, 0]


def fit_ordinal(index: np.ndarray, value: np.ndarray, starts: np.ndarray, grade: np.ndarray,
                epochs: int = 60, rate: float = 0.3, decay: float = 1e-5) -> OrdinalModel:
    """Fit by full-batch Adam on sparse rows ``(index, value)[starts[i]:starts[i + 1]]``."""
    grades, rank = np.unique(grade, return_inverse=True)
    n, m = len(grade), len(grades) - 1
    if m < 1:
        raise ValueError("ratings need at least two grades")
    row = np.repeat(np.arange(n), np.diff(starts))
    weights = np.zeros(N_WEIGHTS)
    below = np.array([(rank <= j).mean() for j in range(m)])
    start = np.log(below / (1 - below))
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    state = [np.zeros(N_WEIGHTS), np.zeros(N_WEIGHTS), np.zeros(m), np.zeros(m)]

    def ordered(free: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))

    def adam(x: np.ndarray, g: np.ndarray, first: np.ndarray, second: np.ndarray, t: int) -> None:
        first += 0.1 * (g - first)
        second += 0.01 * (g * g - second)
        x -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)

    for t in range(1, epochs + 1):
        score = np.bincount(row, weights[index] * value, minlength=n)
        edges = np.concatenate([[-np.inf], ordered(free), [np.inf]])
        with np.errstate(over="ignore"):
            upper = 1 / (1 + np.exp(-(edges[rank + 1] - score)))
            lower = 1 / (1 + np.exp(-(edges[rank] - score)))
        likely = np.maximum(upper - lower, 1e-12)
        slope_up, slope_low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        by_score = (slope_up - slope_low) / n
        at = np.zeros(m + 2)
        np.add.at(at, rank + 1, -slope_up / n)
        np.add.at(at, rank, slope_low / n)
        tail = np.cumsum(at[1:-1][::-1])[::-1]
        by_free = tail * np.concatenate([[1.0], np.exp(free[1:])])
        by_weight = np.bincount(index, by_score[row] * value, minlength=N_WEIGHTS) + decay * weights
        adam(weights, by_weight, state[0], state[1], t)
        adam(free, by_free, state[2], state[3], t)
    return OrdinalModel(weights.astype(np.float32), ordered(free), grades.astype(np.float64))


def train_quality(docs: DataFrame, ratings: DataFrame, grade: str = "quality",
                  max_labelled: int = MAX_LABELLED) -> OrdinalModel | None:
    """Learn from ``ratings`` (doc_id, grade) of ``docs``.

    At most ``max_labelled`` ratings are used, chosen by a hash of the id, so
    the sample is the same on every run. Null ids and grades are left out.
    Without two different grades there is nothing to learn: None.
    """
    sample = (ratings.select("doc_id", F.col(grade).cast("double").alias("grade")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        index = _word_features(words)[words.codes]
        bins, out_index, out_value = _repeat_bin(words), [], []
        for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:])):
            own, times = np.unique(index[a:b], return_counts=True)
            out_index.append(np.append(own, bins[i]).astype(np.int32).tobytes())
            out_value.append(np.append(times / max(b - a, 1), 1.0).astype(np.float32).tobytes())
        return pa.record_batch([batch.column("grade"), pa.array(out_index, pa.binary()),
                                pa.array(out_value, pa.binary())], ["grade", "index", "value"])

    got = map_texts(rows, features, "grade double, index binary, value binary").toArrow()
    grade_of = got["grade"].to_numpy()
    if len(np.unique(grade_of)) < 2:
        return None
    index = [np.frombuffer(x, np.int32) for x in got["index"].to_pylist()]
    value = np.concatenate([np.frombuffer(x, np.float32) for x in got["value"].to_pylist()])
    starts = np.concatenate([[0], np.cumsum([len(x) for x in index])])
    return fit_ordinal(np.concatenate(index), value, starts, grade_of)


def rate_quality(docs: DataFrame, model: OrdinalModel | None, min_tail: float = MIN_TAIL) -> DataFrame:
    """doc_id, expected_grade, tail (P of a grade above the lowest), kept.

    Null and empty texts have no evidence against them beyond the
    thresholds and are rated as such; without a model every row is kept with
    null figures.
    """
    if model is None:
        nothing: Column = F.lit(None).cast("double")
        return docs.select("doc_id", nothing.alias("expected_grade"), nothing.alias("tail"),
                           F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        grade, tail = shared.value.predict(batch.column("text"))
        return pa.record_batch([batch.column("doc_id"), pa.array(grade), pa.array(tail),
                                pa.array(tail >= min_tail)], ["doc_id", "expected_grade", "tail", "kept"])

    return map_texts(docs.select("doc_id", "text"), rate,
                     "doc_id bigint, expected_grade double, tail double, kept boolean")


def keep_good(docs: DataFrame, model: OrdinalModel | None, min_tail: float = MIN_TAIL) -> DataFrame:
    """The rows of ``docs``, all columns, whose tail probability is at least ``min_tail``."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.predict(batch.column("text"))[1] >= min_tail))

    return map_texts(docs, keep, docs.schema)
