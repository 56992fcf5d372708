"""Sampling rates that mix documents to target weights of domains.

A classifier learnt from labelled documents gives each document its chances of
belonging to every domain.  Nonnegative rates per document are then fitted by
projected gradient descent, so that the expected tokens of each domain match the
targets while rates stay near 1.  A step depends on the data only through one
number per domain, so a pass sums those over the cluster, and every document's
rate follows from the short history of these numbers; no state is kept per
document between passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.word_model import WordWeights, design, select_words, word_sample

#: Training uses at most so many documents of each domain, and so many words that mark each.
SAMPLE_PER_DOMAIN, WORDS_PER_DOMAIN = 1_000, 64
#: How strongly rates are held near 1, and the change of a domain's share at which the fit ends.
PULL, TOLERANCE = 1e-3, 1e-5


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class DomainModel:
    domains: list[str]
    words: WordWeights
    prior: np.ndarray

    def column(self, text: Column | str) -> Column:
        """struct(n_tokens, p): the number of words and the chances of the domains, in their order."""
        def classify(texts: pd.Series) -> pd.DataFrame:
            sums, n_words = self.words.sums(texts.tolist())
            return pd.DataFrame({"n_tokens": n_words, "p": list(_softmax(sums + self.prior))})
        classify.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
        return F.pandas_udf(classify, "n_tokens long, p array<double>")(text)


def fit_domains(docs: DataFrame, labels: DataFrame, ridge: float = 1e-3, steps: int = 300) -> DomainModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, domain), by softmax regression on words.

    A sample of at most 1,000 documents per domain is used.  Without labelled
    documents, all belong to one domain, ``und``.
    """
    sample = word_sample(docs, labels, F.col("domain"), SAMPLE_PER_DOMAIN)
    domains = sorted(r[0] for r in sample.select("label").distinct().collect())
    if not domains:
        return DomainModel(["und"], WordWeights(np.empty(0, np.uint64), np.empty((0, 1))), np.zeros(1))
    keys = select_words(sample, domains, WORDS_PER_DOMAIN)[0]
    labels, x = design(sample, keys)
    label, x = np.searchsorted(domains, labels.astype(str)), np.hstack([x, np.ones((len(x), 1))])
    y, w = np.eye(len(domains))[label], np.zeros((x.shape[1], len(domains)))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        grad = x.T @ (y - _softmax(x @ w)) / len(x) - ridge * w
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        w += 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return DomainModel(domains, WordWeights(keys, w[:-1]), w[-1])


def _rate(p: Column, history: list[list[float]]) -> Column:
    """A document's rate after the steps so far, each given by one slope per domain."""
    if not history:
        return F.lit(1.0)
    steps = F.array(*[F.array(*map(F.lit, h)) for h in history])

    def step(x: Column, h: Column) -> Column:
        slope = F.aggregate(F.zip_with(p, h, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        return F.greatest(F.lit(0.0), x - (slope + PULL * (x - 1)) / (1 + PULL))
    return F.aggregate(steps, F.lit(1.0), step)


def fit_rates(rows: DataFrame, targets: list[float]) -> Column:
    """The rate of each row of ``rows`` (n_tokens, p), so that domain shares of tokens match ``targets``."""
    n_domains = len(targets)

    def shares(rate: Column) -> np.ndarray:
        sums = rows.select("n_tokens", "p", rate.alias("x")).agg(
            F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * F.col("x") * F.col("p")[k]) for k in range(n_domains)]).first()
        return np.array([v or 0.0 for v in sums[1:]], float) / max(1, sums[0] or 0)

    goal = np.array(targets, float) / sum(targets)
    scale = np.maximum(now := shares(F.lit(1.0)), 1e-9)
    history: list[list[float]] = []
    while True:
        history.append(((now - goal) / scale).tolist())
        before, now = now, shares(_rate(F.col("p"), history))
        if np.abs(now - before).max() < TOLERANCE:
            return _rate(F.col("p"), history)


def mix(docs: DataFrame, model: DomainModel, smoothing: float = 0.3) -> DataFrame:
    """Add n_tokens, domain_chances, rate and copies to every document.

    Each domain's target is its present share of tokens to the power of
    ``smoothing``, so that small domains gain.  ``copies`` rounds the rate up or
    down by the document's hash, so that its expected value is the rate.  Texts
    without words have no tokens and get the rate of their chances.  Columns of
    these names in ``docs`` are replaced.
    """
    rows = docs.select(F.struct("*").alias("doc"), model.column("text").alias("m")).select("doc", "m.*")
    light = docs.select(model.column("text").alias("m")).select("m.*").checkpoint()
    total = light.agg(*[F.sum(F.col("n_tokens") * F.col("p")[k]) for k in range(len(model.domains))]).first()
    mass = np.maximum(np.array([v or 0.0 for v in total], float), 1e-9) ** smoothing
    rate = fit_rates(light, mass.tolist())
    added = ["n_tokens", "domain_chances", "rate", "copies"]
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    chances = F.map_from_arrays(F.array(*map(F.lit, model.domains)), "p").alias("domain_chances")
    draw = F.pmod(F.xxhash64(F.col("doc")["doc_id"], F.col("doc")["text"]), F.lit(1 << 20)) / float(1 << 20)
    return (rows.withColumn("rate", rate)
            .select(*kept, "n_tokens", chances, "rate", F.floor(F.col("rate") + draw).alias("copies")))
