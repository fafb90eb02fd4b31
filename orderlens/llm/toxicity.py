"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

The features say which words and which stems (first letters of words) a text holds; stems
cover inflected and compound forms. One weight per feature is shared by all severity grades; only the thresholds between the
ordered grades differ: P(grade >= k) = sigmoid(sum of weights - threshold k).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6)
SAMPLE_PER_LABEL = 3000


def features(text: str | None) -> set[str]:
    """The lower-cased words of a text and their stems, marked by a dash."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in STEMS))


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the features that matter and the increasing thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def reach(self, text: str | None) -> np.ndarray:
        """Probability that the text reaches grade 1, 2, ...; a null text counts as empty."""
        found = self.weights.keys() & features(text)
        score = sum(self.weights[w] for w in sorted(found))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``(text, toxic, weight)`` of at most ``per_label`` toxic and as many clean labelled documents.

    ``weight`` is how many labelled documents each one stands for. The choice is by a hash of the
    id, so it does not depend on how the tables are stored. Ids or labels that are null, and
    labels of unknown documents, are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(per_label)
              .withColumn("weight", F.lit(max(1.0, sizes.get(label, 0) / per_label))) for label in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "weight")


def fit_severity(sample: DataFrame, grades: int = 4, min_documents: int = 5, min_signal: float = 4.0) -> SeverityModel:
    """Fit the model on a bounded ``sample(text, toxic, weight)``, which is gathered as feature indices.

    Features count if at least ``min_documents`` texts hold them and their shares among toxic and
    clean texts differ by ``min_signal`` standard errors. The labels only say yes or no, so
    toxic texts are graded by how many stems they hold that mark toxic texts: one or none is grade
    1, two are grade 2, and so on. Without both toxic and clean texts nothing can be learnt:
    every text then gets grade 0.
    """
    @pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(features(text)))

    sample = sample.select(found("text").alias("features"), "toxic", "weight").persist()
    try:
        if sample.select("toxic").distinct().count() < 2:
            return SeverityModel({}, tuple(50.0 + k for k in range(grades - 1)))
        counter = CountVectorizer(inputCol="features", outputCol="found", minDF=min_documents, binary=True).fit(sample)
        rows = [(r["found"].indices, r["toxic"], r["weight"]) for r in  # one partition at a time, without the ones
                counter.transform(sample).select("found", "toxic", "weight").toLocalIterator()]
    finally:
        sample.unpersist()
    toxic = np.array([label for _, label, _ in rows])
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(held) for held, _, _ in rows])
    feature = np.concatenate([held for held, _, _ in rows])
    names = np.array(counter.vocabulary)

    shares = [np.bincount(feature[toxic[row] == label], minlength=len(names)) / (toxic == label).sum() for label in (0, 1)]
    pooled = np.bincount(feature, minlength=len(names)) / len(rows)
    error = np.sqrt(pooled * (1 - pooled) * (1 / (toxic == 0).sum() + 1 / (toxic == 1).sum())) + 1e-12
    useful = np.abs(shares[1] - shares[0]) / error >= min_signal
    marker = useful & (shares[1] >= 20 * shares[0]) & np.array([len(n) == 1 + min(STEMS) and n[-1] == "-" for n in names])
    marks = np.bincount(row, weights=marker[feature], minlength=len(rows))
    grade = np.where(toxic == 1, np.clip(marks, 1, grades - 1), 0).astype(np.int64)

    row, feature = row[useful[feature]], (np.cumsum(useful) - 1)[feature[useful[feature]]]
    penalty = 0.03 / np.sqrt(len(rows))  # chance signals shrink likewise as the sample grows
    weights, thresholds = fit_cumulative_link(row, feature, grade, int(useful.sum()), grades, penalty)
    stands_for = np.array([weight for _, _, weight in rows])
    rarer = np.log(stands_for[toxic == 0].mean() / stands_for[toxic == 1].mean())  # than in the sample
    return SeverityModel({str(n): float(w) for n, w in zip(names[useful], weights) if w},
                         tuple(float(t + rarer) for t in thresholds))


def fit_cumulative_link(row: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_features: int, grades: int,
                        penalty: float = 0.0004, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the ordinal likelihood with an absolute penalty.

    ``row`` and ``feature`` list the features present in each text. Accelerated proximal gradient
    steps; the penalty sets the weights of features that carry no signal to exactly zero.
    """
    n = len(grade)
    vector = np.ones(n_features)
    for _ in range(12):  # the largest curvature bounds the step
        vector /= np.linalg.norm(vector)
        vector = np.bincount(feature, weights=np.bincount(row, weights=vector[feature], minlength=n)[row], minlength=n_features)
    step = 2 * n / (np.linalg.norm(vector) + n)
    reached = np.arange(grades)[None, :] <= grade[:, None]
    start = np.log((~reached[:, 1:]).sum(0) + 1) - np.log(reached[:, 1:].sum(0) + 1)
    w, theta = np.zeros(n_features), np.maximum.accumulate(start)
    w_ahead, theta_ahead, momentum = w, theta, 1.0
    rows = np.arange(n)
    for _ in range(steps):
        score = np.bincount(row, weights=w_ahead[feature], minlength=n)
        above = np.ones((n, grades + 1))
        above[:, 1:grades] = 1 / (1 + np.exp(np.clip(theta_ahead[None, :] - score[:, None], -500, 500)))
        above[:, grades] = 0
        low, high = above[rows, grade], above[rows, grade + 1]
        push = 1 - low - high
        share = np.maximum(low - high, 1e-12)
        by_theta = np.zeros((n, grades + 1))
        by_theta[rows, grade] -= low * (1 - low) / share
        by_theta[rows, grade + 1] += high * (1 - high) / share
        w_next = w_ahead + step * np.bincount(feature, weights=push[row], minlength=n_features) / n
        w_next = np.sign(w_next) * np.maximum(np.abs(w_next) - step * penalty, 0)
        theta_next = np.maximum.accumulate(theta_ahead + step * by_theta[:, 1:grades].mean(0)
                                           ) + 1e-6 * np.arange(grades - 1)
        next_momentum = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = (momentum - 1) / next_momentum
        w_ahead, theta_ahead = w_next + ahead * (w_next - w), np.maximum.accumulate(
            theta_next + ahead * (theta_next - theta)) + 1e-6 * np.arange(grades - 1)
        w, theta, momentum = w_next, theta_next, next_momentum
    return w, theta


def severity(text: Column | str, model: SeverityModel) -> Column:
    """Struct of ``expected_severity`` (the mean grade), ``severity`` (the likeliest side of each
    threshold) and ``toxic`` (grade 1 or above is likelier than not)."""
    @pandas_udf("expected_severity double, severity int, toxic boolean")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            reach = np.array([model.reach(t) for t in texts]).reshape(len(texts), -1)
            above = (reach > 0.5).sum(1)
            yield pd.DataFrame({"expected_severity": reach.sum(1), "severity": above.astype("int32"),
                                "toxic": above > 0})

    return grade(text)
