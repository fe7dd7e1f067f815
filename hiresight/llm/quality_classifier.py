"""Graded text quality by a cumulative-link model over hashed text features.

One weight per hashed feature, shared by all grades, gives a text a place on a single scale; ordered
thresholds cut that scale into grades. So the model gives the probability of each grade or better (the
tail) and the expected grade. Features are the lower-cased words, their shapes (runs of lower-case
letters, capitals, digits and marks), and whether words and short phrases repeat within the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.labelled import labelled_sample
from hiresight.llm.words import mix, window_hashes, word_hashes

FEATURE_BITS = 18
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")


def _shapes(data: bytes) -> np.ndarray:
    """A hash of each word's shape: ``Word***`` is ``Aa*``."""
    kinds = _SHAPE[np.frombuffer(data, np.uint8)]
    return word_hashes(kinds[np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))].tobytes())


def features(data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their weights, the square roots of their shares of the words."""
    words = word_hashes((data or b"").lower())
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0)
    phrases = window_hashes(words, 3)
    seen = [len(x) - len(np.unique(x)) for x in (words, phrases)] + [int((words[1:] == words[:-1]).sum())]
    shapes = _shapes(data)
    hashed = np.concatenate([words, mix(shapes + np.uint64(1)), mix(window_hashes(shapes, 2) + np.uint64(2))])
    buckets, counts = np.unique(hashed >> np.uint64(64 - FEATURE_BITS), return_counts=True)
    ids = np.concatenate([buckets.astype(np.int64), (1 << FEATURE_BITS) + np.arange(len(seen))])
    return ids, np.sqrt(np.concatenate([counts, seen]) / len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Feature weights and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, data: bytes | None) -> np.ndarray:
        """Probability of grade 1 or better, of grade 2 or better, and so on."""
        ids, values = features(data)
        return _sigmoid(self.weights[ids] @ values - self.thresholds)


def fit_grades(grades: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], n_grades: int,
               rounds: int = 150, rate: float = 0.1, penalty: float = 1e-5) -> GradeModel:
    """Maximum likelihood by gradient steps with momentum (Adam) over all rows at once.

    Thresholds are the first one plus positive gaps, which keeps them ordered.
    """
    size, cuts = (1 << FEATURE_BITS) + 3, n_grades - 1
    params = np.zeros(size + cuts)
    if len(rows):
        ids, values = (np.concatenate(x) for x in zip(*rows))
        row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        first, second = np.zeros_like(params), np.zeros_like(params)
        levels = np.arange(cuts)
    for step in range(1, rounds + 1 if len(rows) else 1):
        weights, gaps = params[:size], np.exp(params[size + 1:])
        thresholds = params[size] + np.concatenate([[0.0], np.cumsum(gaps)])
        place = np.bincount(row, weights[ids] * values, len(rows))
        tail = np.column_stack([np.ones(len(rows)), _sigmoid(place[:, None] - thresholds), np.zeros(len(rows))])
        at = np.arange(len(rows))
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-9)
        slope = tail * (1 - tail)
        d_place = -(slope[at, grades] - slope[at, grades + 1]) / chance / len(rows)
        inner = slope[:, 1:-1] / chance[:, None] / len(rows)
        d_cut = (inner * ((grades[:, None] == levels + 1) * 1.0 - (grades[:, None] == levels))).sum(axis=0)
        grad = np.concatenate([np.bincount(ids, d_place[row] * values, size) + penalty * weights,
                               [d_cut.sum()], np.cumsum(d_cut[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return GradeModel(params[:size], params[size] + np.concatenate([[0.0], np.cumsum(np.exp(params[size + 1:]))]))


def _vectors(texts: pa.Array) -> pa.Array:
    found = [features(x.as_py()) for x in texts]
    return pa.array([{"ids": i, "weights": w} for i, w in found],
                    pa.struct([("ids", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64()))]))


def train_grades(docs: DataFrame, labels: DataFrame, grade: Column, n_grades: int, rows: int = 3000,
                 text: str = "text") -> GradeModel:
    """Fit the model on at most ``rows`` rated documents of each grade.

    ``grade`` is a column over ``labels`` (0 to ``n_grades - 1``, null: not rated). Grades are weighted
    as they are sampled. Without rated documents every tail probability is one half or less.
    """
    vector = F.arrow_udf(_vectors, "struct<ids: array<bigint>, weights: array<double>>")
    sample = labelled_sample(docs.select("doc_id", F.col(text).cast("binary").alias("data")), labels, grade, rows)
    found = sample.select("doc_id", "label", vector("data").alias("v")).toArrow().sort_by("doc_id")
    return fit_grades(found["label"].to_numpy().astype(np.int64),
                      [(v["ids"].values.to_numpy(), v["weights"].values.to_numpy()) for v in found["v"]], n_grades)


def _grader(model) -> Callable[[pa.Array], pa.Array]:
    def grade(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.tails(x.as_py()) for x in texts], pa.list_(pa.float64()))
    return grade


def grade_tails(docs: DataFrame, model: GradeModel, text: str = "text", into: str = "tails") -> DataFrame:
    """``docs`` with an array column: the probability of grade 1 or better, 2 or better, ...

    Their sum is the expected grade. Null and wordless texts get the model's prior; ``into`` replaces a
    column of that name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    return docs.withColumn(into, F.arrow_udf(_grader(sent), "array<double>").asNondeterministic()(F.col(text).cast("binary")))


def text_grade() -> Column:
    """Ratings as grades: 0 is poor text, 1 well-formed but toxic, 2 well-formed and clean."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def select_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``well_formed`` (chance of grade 1 or better) and ``kept``.

    A document is kept if ``well_formed`` is at least ``least``. The model is fitted on ``labels``
    (``doc_id``, ``quality``, ``toxic``); columns of these names in ``docs`` are replaced.
    """
    model = train_grades(docs, labels, text_grade(), 3)
    return (grade_tails(docs.drop("expected_grade", "well_formed", "kept"), model, into="_tails")
            .withColumn("expected_grade", F.aggregate("_tails", F.lit(0.0), lambda a, b: a + b))
            .withColumn("well_formed", F.col("_tails")[0]).withColumn("kept", F.col("_tails")[0] >= least).drop("_tails"))
