"""Score texts for toxicity with a linear classifier trained by weak supervision.

Voters are words (a lexicon) and beginnings of words (patterns) that stand out in texts
rated toxic. Each fires on a text or not. A generative label model of the hidden true
label explains their votes and the rater's: it estimates how often each voter fires on
toxic and on clean texts, and, since voters overlap, how each depends on the one that it
is most correlated with. Its posterior labels, which outvote a rater's slips, train a
logistic regression on words and word beginnings.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.session import shared_root

BEGINNINGS = (4, 5)
EVIDENCE = 10.0
VOCABULARY, VOTERS = 20_000, 64


class Model(NamedTuple):
    """A vocabulary and its classifier; without them, ``share`` is every text's score."""

    share: float
    vocabulary: CountVectorizerModel | None = None
    classifier: LogisticRegressionModel | None = None


def _with_features(df: DataFrame, text: str) -> DataFrame:
    """Add ``features``, the distinct words of a text and their beginnings, marked by a star."""
    def begin(size: int) -> Column:
        long = F.filter("words", lambda w: F.length(w) >= size)
        return F.transform(long, lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"))
    return (df.withColumn("words", F.array_remove(words, ""))
            .withColumn("features", F.array_distinct(F.concat("words", *map(begin, BEGINNINGS)))).drop("words"))


def _standing_out(rated: DataFrame, toxic: int, clean: int) -> list:
    """Features that are unevenly spread over toxic and clean texts, most telling first.

    ``evidence`` is the likelihood-ratio statistic of each feature's two-by-two table.
    """
    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    both, held = toxic + clean, F.col("in_toxic") + F.col("in_clean")
    absent = F.lit(both) - held
    evidence = 2 * (part(F.col("in_toxic"), held * toxic / both) + part(F.col("in_clean"), held * clean / both)
                    + part(F.lit(toxic) - F.col("in_toxic"), absent * toxic / both)
                    + part(F.lit(clean) - F.col("in_clean"), absent * clean / both))
    return (rated.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
            .where(held >= 3).withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE)
            .orderBy(F.desc("evidence"), "feature").limit(VOCABULARY)
            .withColumn("marks_toxic", F.col("in_toxic") * clean > F.col("in_clean") * toxic)
            .select("feature", "marks_toxic").collect())


def choose_voters(fired: np.ndarray, most: int = VOTERS, overlap: float = 0.95) -> np.ndarray:
    """Columns of ``fired``, in order, whose texts no chosen column covers almost wholly."""
    chosen: list[int] = []
    for j in range(fired.shape[1]):
        own = fired[:, j]
        if len(chosen) < most and own.any() and not (
                chosen and fired[own][:, chosen].mean(axis=0).max() >= overlap):
            chosen.append(j)
    return np.array(chosen, np.int64)


def _partners(votes: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each voter the one it depends on, or itself: a tree of the strongest correlations.

    Strength is the mutual information of two voters given the label.
    """
    n = votes.shape[1]
    strength = np.zeros((n, n))
    for weight in (label, 1 - label):
        total = weight.sum() + 1
        on = (votes * weight[:, None]).T @ votes
        single = np.diag(on)
        for a, b, both in ((1, 1, on), (1, 0, single[:, None] - on), (0, 1, single - on),
                           (0, 0, total - single[:, None] - single + on)):
            alone = (single if a else total - single)[:, None] * (single if b else total - single) / total
            strength += np.where(both > 0, both * np.log(np.maximum(both, 1e-12) / np.maximum(alone, 1e-12)), 0)
    partner, reach = np.arange(n), np.zeros(n)
    left = np.ones(n, bool)
    for _ in range(n):
        j = int(np.flatnonzero(left)[np.argmax(reach[left])])
        left[j] = False
        closer = left & (strength[j] > reach)
        reach[closer], partner[closer] = strength[j][closer], j
    return partner


def posterior_labels(votes: np.ndarray, rating: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, given which voters fired and how it was rated.

    Fits the label model by expectation maximisation, starting from the ratings.
    """
    label = rating.astype(np.float64)
    votes = np.column_stack([votes, rating]).astype(np.float64)
    partner = np.append(_partners(votes[:, :-1], label), votes.shape[1] - 1)  # a rater judges for himself
    # The state of a voter and its partner, as a number from 0 to 3.
    state = (2 * votes[:, partner] * (partner != np.arange(len(partner))) + votes).astype(np.int64)
    for _ in range(rounds):
        odds = np.full(len(label), np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
        for j in range(state.shape[1]):
            seen = np.array([np.bincount(state[:, j], w, 4) for w in (label, 1 - label)]) + 0.5
            share = np.log(seen / (seen.reshape(2, 2, 2).sum(axis=2).repeat(2, axis=1)))
            odds += (share[0] - share[1])[state[:, j]]
        label = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
    return label


def train(rated: DataFrame, text: str = "text", toxic: str = "toxic") -> Model:
    """Learn from rated texts: one row each, with the text and its rating, 1 for toxic or 0.

    The driver holds the votes on these rows, so give it a bounded sample. Rows without
    a rating are left out. Without both toxic and clean texts, or without a
    telling word, the model gives every text the share of toxic ones.
    """
    shared_root(rated.sparkSession)
    rows = (rated.where(F.col(toxic).isin(0, 1)).select(F.col(text).alias("text"), F.col(toxic).cast("long").alias("toxic"))
            .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    total, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = bad / total if total else 0.0
    rows = _with_features(rows, "text").drop("text")
    words = _standing_out(rows, bad, total - bad) if 0 < bad < total else []
    if not words:
        return Model(share)

    marks = [w.feature for w in words if w.marks_toxic][:10 * VOTERS]
    place = {w: i for i, w in enumerate(marks)}
    votes = rows.select("row", "toxic", F.array_intersect("features", F.array(*map(F.lit, marks))).alias("fired")).toArrow()
    fired = np.zeros((votes.num_rows, len(marks)), bool)
    for i, found in enumerate(votes["fired"].to_pylist()):
        fired[i, [place[w] for w in found]] = True
    label = posterior_labels(fired[:, choose_voters(fired)], votes["toxic"].to_numpy())

    # Each text trains both answers, weighed by their posterior probabilities.
    labels = rated.sparkSession.createDataFrame(
        [(r, y, w) for r, p in zip(votes["row"].to_pylist(), label.tolist(), strict=True)
         for y, w in ((1.0, p), (0.0, 1 - p)) if w > 1e-3], "row long, label double, weight double")
    vocabulary = CountVectorizerModel.from_vocabulary([w.feature for w in words], "features", "vector")
    vocabulary.setBinary(True)
    examples = vocabulary.transform(rows.join(F.broadcast(labels), "row")).select("vector", "label", "weight")
    classifier = LogisticRegression(featuresCol="vector", labelCol="label", weightCol="weight", regParam=1e-4,
                                    standardization=False, maxIter=60).fit(examples)
    return Model(share, vocabulary, classifier)


def score(df: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic.

    Only the text counts. A null or empty text has no words and gets the classifier's
    base rate. A column called ``name`` is replaced; an empty table stays empty.
    """
    kept = [c for c in df.columns if c.lower() != name.lower()]
    if model.classifier is None:
        return df.select(*kept, F.lit(model.share).alias(name))
    # The row travels as one column, so its names can't clash with the classifier's.
    rows = _with_features(df.select(F.struct(*kept).alias("row"), F.col(text).alias("text")), "text").drop("text")
    found = model.classifier.transform(model.vocabulary.transform(rows))
    return found.select("row.*", vector_to_array("probability")[1].alias(name))
