"""Ordinal quality classifier: cumulative-link regression on graded ratings.

One weight per hashed token gives a document a single score; ordered thresholds on
that score separate the grades. The model yields the expected grade and the
probability of reaching any grade, which is what selection needs.

The model is fitted on the driver from a sample of rated documents whose size is
bounded by a parameter; scoring covers every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
#: Rated documents that the fit uses at most, drawn by a hash of their id.
MAX_RATED = 20_000
#: Rated documents that a token must occur in to count.
MIN_DOCUMENTS = 10
STEPS = 300
STEP_SIZE = 8.0
RIDGE = 1e-5
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def token_features(text: str | None) -> np.ndarray:
    """Indexes of the distinct lower-cased words and punctuation runs of a text."""
    tokens = set(_TOKEN.findall(text.lower())) if text else ()
    return np.unique(np.fromiter((xxhash.xxh32_intdigest(t) % FEATURES for t in tokens), np.int32, len(tokens)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """``weights`` and ``rarity`` (inverse document frequency, 0 for tokens that don't
    count) per feature, and ascending ``thresholds`` between grades 0, 1, ..."""

    weights: np.ndarray
    rarity: np.ndarray
    thresholds: np.ndarray

    def reach(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of reaching grade 1, 2, ...: none for a text without tokens."""
        if not len(features):
            return np.zeros(len(self.thresholds))
        values = self.rarity[features]
        score = values @ self.weights[features] / max(np.sqrt(values @ values), 1e-9)
        return _sigmoid(score - self.thresholds)


def fit(documents: list[np.ndarray], grades: np.ndarray, min_documents: int = MIN_DOCUMENTS, steps: int = STEPS, ridge: float = RIDGE) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by accelerated gradient steps."""
    top = max(1, int(grades.max(initial=0)))
    sizes = np.array([len(d) for d in documents], np.int64)
    index = np.concatenate([np.empty(0, np.int32), *documents])
    row = np.repeat(np.arange(len(documents)), sizes)
    frequency = np.bincount(index, minlength=FEATURES)
    rarity = np.where(frequency >= min_documents, np.log((len(documents) + 1) / (frequency + 1)), 0.0)
    values = rarity[index]
    values /= np.sqrt(np.maximum(np.bincount(row, values * values, len(documents)), 1e-9))[row]
    share = (np.searchsorted(np.sort(grades), np.arange(1, top + 1)) + 0.5) / (len(grades) + 1)
    thresholds = np.log(share / (1 - share))
    weights = np.zeros(FEATURES)
    ahead, ahead_thresholds = weights, thresholds
    for step in range(steps):
        edges = np.concatenate([[-np.inf], ahead_thresholds, [np.inf]])
        score = np.bincount(row, ahead[index] * values, len(documents))
        above, below = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        above[grades == top], below[grades == 0] = 1, 0
        chance = np.maximum(above - below, 1e-9)
        slope = above + below - 1  # of the log-likelihood by the score
        by_edge = (np.bincount(grades + 1, above * (1 - above) / chance, top + 2) - np.bincount(grades, below * (1 - below) / chance, top + 2))[1:-1]
        new = ahead + STEP_SIZE * (np.bincount(index, slope[row] * values, FEATURES) / max(len(documents), 1) - ridge * ahead)
        new_thresholds = np.maximum.accumulate(ahead_thresholds + by_edge / max(len(documents), 1))
        momentum = step / (step + 3)
        ahead, ahead_thresholds = new + momentum * (new - weights), np.sort(new_thresholds + momentum * (new_thresholds - thresholds))
        weights, thresholds = new, new_thresholds
    return OrdinalModel(weights, rarity, thresholds)


def train(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on the documents that ``ratings`` (doc_id, grade from 0 up) rates."""
    sample = ratings.filter("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated).select("doc_id", "grade")

    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([token_features(text.as_py()) for text in texts], pa.list_(pa.int32()))

    # At most max_rated small rows, so they go to the documents.
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.arrow_udf(extract, "array<int>")("text").alias("features"), "grade")
    rows = rated.toArrow()
    return fit([np.array(f.as_py(), np.int32) for f in rows["features"]], rows["grade"].to_numpy().astype(np.int64))


def _assess(model: OrdinalModel) -> Column:
    def reach(texts: pa.Array) -> pa.Array:
        return pa.array([model.reach(token_features(text.as_py())) for text in texts], pa.list_(pa.float64()))

    return F.arrow_udf(reach, "array<double>")("text")


def score(docs: DataFrame, model: OrdinalModel, min_grade: int | None = None, min_probability: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, kept`` for every row of ``docs``.

    The tail probability is that of reaching ``min_grade`` (by default the best one);
    documents are kept from ``min_probability`` on. Null and empty texts have no
    tokens: they get grade and probability zero and are not kept. Repeated rows are scored alike; other columns are
    ignored; an empty table gives an empty result."""
    grade = len(model.thresholds) if min_grade is None else min_grade
    reach = docs.select("doc_id", _assess(model).alias("reach"))
    return reach.select(
        "doc_id", F.aggregate("reach", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"),
        F.get("reach", F.lit(grade - 1)).alias("tail_probability")).withColumn("kept", F.col("tail_probability") >= min_probability)
