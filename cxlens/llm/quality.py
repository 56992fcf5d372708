"""Quality scores by Bradley-Terry ranking of document pairs.

Pairs of a good and a poor labelled document say which one is preferred.  The
chance of preferring one over the other is the sigmoid of the difference of
their scores, and scores are linear in measures of how a text is written.  All
labelled documents take part, in groups within which every pair counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.toxicity import sigmoid
from cxlens.llm.words import word_blocks
from cxlens.session import shared_dir

#: Number of measures of a text.
SIZE = 134
#: Documents are compared in groups of about so many, with about so many of either label at least.
GROUP, LEAST = 500, 30
#: Intervals in which scores are counted, twice, to find the threshold.
BINS = 1_000
#: The score of a text at the threshold.
CUT = 0.3
CHUNK = 1 << 20


def measures(texts: list[str | None]) -> np.ndarray:
    """How each text is written: shares of ASCII characters, of longer UTF-8 parts, of repeated words and lines, sizes."""
    out = np.zeros((len(texts), SIZE))
    for first, offsets, hashes in word_blocks(texts):
        for i in range(len(offsets) - 1):
            words = hashes[offsets[i]:offsets[i + 1]]
            if len(words):
                out[first + i, 129] = 1 - len(np.unique(words)) / len(words)
                out[first + i, 130] = np.log1p(len(words)) / 10
    for row, text in enumerate(texts):
        if not text:
            continue
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        counts = sum(np.bincount(data[k:k + CHUNK], minlength=256) for k in range(0, len(data), CHUNK))
        out[row, :128] = np.sqrt(counts[:128] / len(data))
        out[row, 128] = np.sqrt(counts[128:].sum() / len(data))
        lines = text.split("\n")
        out[row, 131] = 1 - len(set(lines)) / len(lines)
        out[row, 132] = np.sqrt(counts[65:91].sum() / len(data))
        out[row, 133] = np.log1p(len(text) / len(lines)) / 10
    return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The labels and measures of each group; its rows follow one another."""
    kept, last = [], None
    for batch in batches:
        group, label = batch.column("group").to_numpy(), batch.column("label").to_numpy()
        x = batch.column("x").flatten().to_numpy().reshape(-1, SIZE).astype(float)
        for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
            if len(rows) and kept and group[rows[0]] != last:
                yield np.concatenate([a for a, _ in kept]), np.concatenate([b for _, b in kept])
                kept = []
            if len(rows):
                last = group[rows[0]]
                kept.append((label[rows], x[rows]))
    if kept:
        yield np.concatenate([a for a, _ in kept]), np.concatenate([b for _, b in kept])


def pair_sums(good: np.ndarray, poor: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient, curvature and number of all pairs of a good and a poor row, in one array."""
    wrong = sigmoid((poor @ w)[None, :] - (good @ w)[:, None])
    v = wrong * (1 - wrong)
    grad = wrong.sum(1) @ good - wrong.sum(0) @ poor
    cross = good.T @ v @ poor
    curve = (good.T * v.sum(1)) @ good + (poor.T * v.sum(0)) @ poor - cross - cross.T
    return np.concatenate([grad, curve.ravel(), [wrong.size]])


def fit_pairs(rows: DataFrame, ridge: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Weights under which good rows score above the poor ones of their group, by Newton's method.

    Every step is one pass over all rows (group, label, x), which lie group by group.
    """
    w = np.zeros(SIZE)
    for _ in range(steps):
        def add(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = sum(pair_sums(x[label == 1], x[label == 0], w) for label, x in _groups(batches))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "v"])
        sums = rows.mapInArrow(add, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
        total = sums.sort_values("at")["v"].to_numpy()
        pairs = max(total[-1], 1)
        grad = total[:SIZE] / pairs - ridge * w
        step = np.linalg.solve(total[SIZE:-1].reshape(SIZE, SIZE) / pairs + ridge * np.eye(SIZE), grad)
        w = w + step
        if np.abs(step).max() < 1e-3 * np.abs(w).max():
            break
    return w


def meeting_point(scores: DataFrame, low: float, high: float) -> float:
    """The score below which as large a share of good rows lies as of poor rows above it, from counts of all rows."""
    for _ in range(2):
        at = F.width_bucket("s", F.lit(low), F.lit(high), F.lit(BINS))
        bins = scores.groupBy(at.alias("bin")).agg(
            F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("poor")).toPandas()
        good, poor = (np.bincount(bins["bin"], bins[c], BINS + 2).cumsum() for c in ("good", "poor"))
        first = int(np.clip(np.argmax(good / good[-1] >= 1 - poor / poor[-1]), 1, BINS))
        width = (high - low) / BINS
        low, high = low + (first - 1) * width, low + first * width
        if not low < high:
            break
    return (low + high) / 2


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1; CUT where the ranking score equals the threshold."""
        return sigmoid(measures(texts) @ self.weights - self.threshold + np.log(CUT / (1 - CUT)))

    def column(self, text: Column | str) -> Column:
        def rate(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(texts.tolist()))
        rate.__annotations__ = {"texts": pd.Series, "return": pd.Series}
        return F.pandas_udf(rate, "double")(text)


def _measured(texts: pd.Series) -> pd.Series:
    return pd.Series(list(measures(texts.tolist()).astype(np.float32)))


def labelled_groups(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(group, own, label, x): every labelled document in a group of about GROUP that holds both labels.

    Documents of a rare label also join further groups, where ``own`` is false.
    """
    shared_dir(docs.sparkSession)
    known = (labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("long").alias("label"))
             .where("_id is not null and label in (0, 1)").dropDuplicates(["_id"]))
    sizes = dict(known.groupBy("label").count().collect())
    groups = max(1, -(-sum(sizes.values()) // GROUP))
    copies = {k: min(groups, -(-LEAST * groups // n)) for k, n in sizes.items()}
    # measures are smaller than texts, so they are what the join moves
    measured = docs.select(F.col("doc_id").alias("_id"), F.pandas_udf(_measured, "array<float>")("text").alias("x"))
    last = F.when(F.col("label") == 1, copies.get(1, 1) - 1).otherwise(copies.get(0, 1) - 1)
    rows = measured.join(known, "_id").select("_id", "label", "x", F.explode(F.sequence(F.lit(0), last)).alias("copy"))
    rows = rows.select(F.pmod(F.xxhash64("_id") + F.col("copy"), F.lit(groups)).alias("group"), (F.col("copy") == 0).alias("own"), "_id", "label", "x")
    return rows.repartition("group").sortWithinPartitions("group", "_id").drop("_id").checkpoint()


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0/1), from all labelled documents.

    Each good document is compared with every poor one of its group.  The threshold lies
    between the labels where they part cleanly, else where their shares of errors meet.
    With one label only, every text scores alike, on that label's side.
    """
    rows = labelled_groups(docs, labels)
    found = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(found) < 2:
        return QualityModel(np.zeros(SIZE), np.inf if 0 in found else -np.inf)
    w = fit_pairs(rows)

    def score(x: pd.Series) -> pd.Series:
        return pd.Series(np.stack(x.to_numpy()).astype(float) @ w)
    score.__annotations__ = {"x": pd.Series, "return": pd.Series}
    scores = rows.where("own").select("label", F.pandas_udf(score, "double")("x").alias("s"))
    good, poor = scores.agg(F.min(F.when(F.col("label") == 1, F.col("s"))), F.max(F.when(F.col("label") == 0, F.col("s")))).first()
    return QualityModel(w, (good + poor) / 2 if good >= poor else meeting_point(scores, good, poor))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted) for every document; null and empty texts get a score too."""
    return (docs.select("doc_id", model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))
