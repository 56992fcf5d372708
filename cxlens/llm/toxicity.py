"""Severity of toxic language by cumulative-link ordinal regression on words.

One weight per word serves all grades: the chance that a text is worse than
grade k is sigmoid(score - threshold k), with ordered thresholds.  The expected
severity is the sum of these chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.word_model import WordWeights, design, select_words, word_sample

#: Training uses at most so many documents of each label, and so many words.
SAMPLE_PER_LABEL, WORDS = 5_000, 256
#: Words that mark toxic documents at least this surely (z) tell how severe one is.
MARKED_Z = 6.0
#: The cut lies a quarter above the chance that this share of clean documents stays below.
CLEAN_BELOW_CUT = 0.999


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, ridge: float = 1e-4, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the grades (0 to K - 1) likeliest, by gradient ascent (Adam)."""
    k, n = int(grades.max()) + 1, len(grades)
    params = np.zeros(x.shape[1] + k - 1)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[:x.shape[1]], params[x.shape[1]:]
        theta = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        edges = np.concatenate([[-np.inf], theta, [np.inf]])
        score = x @ w
        low, high = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        by_edge = (np.bincount(grades + 1, high * (1 - high) / chance, k + 1)
                   - np.bincount(grades, low * (1 - low) / chance, k + 1))[1:k]
        tail = np.cumsum(by_edge[::-1])[::-1]
        by_gap = tail * np.concatenate([[1.0], np.exp(gaps[1:])])
        grad = np.concatenate([x.T @ (low + high - 1), by_gap]) / n - ridge * params
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        params += 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    gaps = params[x.shape[1]:]
    return params[:x.shape[1]], np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def severity_grades(toxic: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Grade 0 for clean documents; 1 to 3 for toxic ones, by thirds of their number of marked words."""
    if not toxic.any():
        return np.zeros(len(toxic), int)
    cuts = np.quantile(marked[toxic], [1 / 3, 2 / 3])
    return np.where(toxic, 1 + (marked[:, None] > cuts).sum(axis=1), 0)


@dataclass
class ToxicityModel:
    words: WordWeights
    thresholds: np.ndarray
    #: The chance of a grade above 0 from which a text counts as toxic.
    cut: float = 0.5

    def column(self, text: Column | str) -> Column:
        """struct(severity, toxic): the expected grade, and whether marking words make a grade above 0 likely enough."""
        def rate(texts: pd.Series) -> pd.DataFrame:
            score = self.words.sums(texts.tolist())[0]
            worse = sigmoid(score - self.thresholds[None, :])
            return pd.DataFrame({"severity": worse.sum(axis=1), "toxic": (worse[:, 0] > self.cut) & (score[:, 0] > 0)})
        rate.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
        return F.pandas_udf(rate, "severity double, toxic boolean")(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    A sample of at most 5,000 documents per label is used.  Without labelled
    toxic documents the model finds nothing.
    """
    sample = word_sample(docs, labels, F.col("toxic"), SAMPLE_PER_LABEL)
    if not sample.where("label = 1").limit(1).count():
        return ToxicityModel(WordWeights(np.zeros(0, np.uint64), np.zeros((0, 1))), np.array([np.inf]))
    keys, z = select_words(sample, [1], WORDS)
    label, x = design(sample, keys)
    toxic = label == 1
    grades = severity_grades(toxic, np.expm1(x[:, z[:, 0] >= MARKED_Z]).sum(axis=1))
    weights, thresholds = fit_ordinal(x, grades)
    clean = sigmoid(x[~toxic] @ weights - thresholds[0])
    cut = 1.25 * np.quantile(clean, CLEAN_BELOW_CUT) if len(clean) else 0.5
    return ToxicityModel(WordWeights(keys, weights[:, None]), thresholds, float(np.clip(cut, 0.1, 0.5)))


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, severity) of every toxic document, severity from 0 to 3.

    Null and empty texts are not toxic; repeated rows give repeated rows.
    """
    rated = docs.select("doc_id", fit_toxicity(docs, labels).column("text").alias("r"))
    return rated.where("r.toxic").select("doc_id", "r.severity")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return docs.where(~fit_toxicity(docs, labels).column("text")["toxic"])
