"""Grade documents with an ordinal cumulative-link regression on graded ratings.

One weight per hashed text feature gives each document a score. Ordered thresholds
on that score separate the grades: the probability of a grade above k is the
logistic function of the score less threshold k. All grades share the weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.llm.arrow import add_columns
from cabsight.llm.words import mix, split_words

FEATURES = 1 << 18


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, joined, and their number per text.

    Features are the words and their last three bytes, in lower case.
    """
    words = split_words(texts, lower=True)
    data = words.data.astype(np.uint64)
    last = [data[np.maximum(words.ends - i, words.starts)] << np.uint64(8 * i) for i in (1, 2, 3)]
    hashed = np.stack([words.hashes, mix(last[0] + last[1] + last[2])]) & np.uint64(FEATURES - 1)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    found = np.unique((rows * FEATURES + hashed.astype(np.int64)).ravel())
    return found % FEATURES, np.bincount(found // FEATURES, minlength=len(texts))


def _sums(weights: np.ndarray, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(counts)), counts), weights[found], len(counts))


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of a grade above each threshold, with 1 before and 0 after them."""
    inner = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -40, 40)))
    return np.hstack([np.ones((len(score), 1)), inner, np.zeros((len(score), 1))])


def fit(documents: list[np.ndarray], grades: np.ndarray, levels: int, passes: int = 20, rate: float = 0.1,
        decay: float = 1e-4) -> Model:
    """Fit weights and thresholds by adaptive gradient steps over small batches."""
    weights, thresholds = np.zeros(FEATURES), np.linspace(-1, 1, levels - 1)
    squares, threshold_squares = np.full(FEATURES, 1e-6), np.full(levels - 1, 1e-6)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for batch in np.array_split(order.permutation(len(documents)), len(documents) // 64 + 1):
            if not len(batch):
                continue
            found, counts = np.concatenate([documents[i] for i in batch]), np.array([len(documents[i]) for i in batch])
            rows, grade = np.arange(len(batch)), grades[batch]
            above = _above(_sums(weights, found, counts), thresholds)
            low, high = above[rows, grade], above[rows, grade + 1]
            likely = np.maximum(low - high, 1e-9)
            slope = 1 - low - high  # of the log-likelihood, by the score
            step = np.bincount(found, np.repeat(-slope, counts), FEATURES) / len(batch)
            touched = np.flatnonzero(step)
            step = step[touched] + decay * weights[touched]
            squares[touched] += step**2
            weights[touched] -= rate * step / np.sqrt(squares[touched])
            move = np.zeros(levels + 1)
            np.add.at(move, grade, low * (1 - low) / likely)
            np.add.at(move, grade + 1, -high * (1 - high) / likely)
            move = move[1:-1] / len(batch)
            threshold_squares += move**2
            thresholds = np.sort(thresholds - rate * move / np.sqrt(threshold_squares))
    return Model(weights.astype(np.float32), thresholds)


def train(rated: DataFrame, levels: int, sample: int = 20_000, key: str = "doc_id", text: str = "text",
          grade: str = "grade") -> Model:
    """Fit a model to at most ``sample`` rated documents.

    ``rated`` has one row per rated document: its key, whole text and grade from 0
    to ``levels - 1``. Rows with a null grade or text are left out. The sample is
    fixed by a hash of the key, so that equal tables give equal models.
    """
    rows = rated.where(F.col(grade).isNotNull() & F.col(text).isNotNull())
    chosen = rows.select(F.col(key), F.xxhash64(key).alias("_order")).orderBy("_order").limit(sample)
    rows = rows.join(F.broadcast(chosen.select(key).distinct()), key)

    def compute(batch):
        found, counts = features(batch.column(0))
        ends = np.cumsum(np.r_[0, counts]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, found.astype(np.int32))]

    found = add_columns(rows.select(text, grade, key), "features array<int>", compute).drop(text).toArrow()
    order = np.argsort(found[key].to_numpy(), kind="stable")
    column = found["features"].combine_chunks()
    documents = [column[int(i)].values.to_numpy() for i in order]
    return fit(documents, found[grade].to_numpy().astype(np.int64)[order], levels)


def grade(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``top_grade_probability``, judged by each whole text.

    A null or empty text has no features and gets the grade that the thresholds
    alone imply. Columns of these names are replaced; an empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch):
        weights, thresholds = shared.value
        found, counts = features(batch.column(batch.schema.get_field_index(text)))
        above = _above(_sums(weights, found, counts), thresholds)
        return [pa.array(above[:, 1:-1].sum(axis=1)), pa.array(above[:, -2])]

    return add_columns(df, "expected_grade double, top_grade_probability double", compute)


def select(df: DataFrame, model: Model, at_least: float = 0.5, text: str = "text") -> DataFrame:
    """The documents that reach the top grade with a probability of ``at_least``."""
    return grade(df, model, text).where(F.col("top_grade_probability") >= at_least)
