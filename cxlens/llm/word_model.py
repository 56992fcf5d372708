"""Linear models on the words of a text: bounded training samples, features and scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.words import NON_LETTERS, word_blocks
from cxlens.session import shared_dir


def _distinct_words(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for _, offsets, hashes in word_blocks(texts.tolist(), NON_LETTERS):
        for a, b in zip(offsets[:-1], offsets[1:]):
            words, counts = np.unique(hashes[a:b], return_counts=True)
            rows.append((words.view(np.int64), counts.astype(np.int32)))
    return pd.DataFrame(rows, columns=["words", "counts"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, rows_per_label: int,
                    features: Column, id_col: str = "doc_id") -> DataFrame:
    """(_id, label, f.*) of up to ``rows_per_label`` labelled documents for each label value.

    The documents are those whose hashed id comes first, so the sample doesn't
    depend on the order or number of partitions.  Labels must take few values.
    ``features`` is made from the column ``text``.
    """
    known = (labels.select(F.col(id_col).alias("_id"), label.alias("label")).where("_id is not null and label is not null")
             .dropDuplicates(["_id"]))
    values = [r[0] for r in known.select("label").distinct().orderBy("label").collect()]
    chosen = known.limit(0)
    for v in values:
        chosen = chosen.union(known.where(F.col("label") == v).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label))
    # only id and text, as other columns of the documents may be called like those made here
    texts = docs.select(F.col(id_col).alias("_id"), F.col("text").alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("_id", "label", features.alias("f")).select("_id", "label", "f.*")


def word_sample(docs: DataFrame, labels: DataFrame, label: Column, rows_per_label: int) -> DataFrame:
    """A labelled sample with the hashes and counts of each text's distinct words."""
    shared_dir(docs.sparkSession)
    words = F.pandas_udf(_distinct_words, "words array<long>, counts array<int>")("text")
    return labelled_sample(docs, labels, label, rows_per_label, words).checkpoint()


def select_words(sample: DataFrame, classes: list, most: int, least_docs: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The words whose share of documents differs most between a class and the rest.

    Up to ``most`` words for each class, as sorted hashes, with how sure the
    difference is (z) for every class.
    """
    sizes = dict(sample.groupBy("label").count().collect())
    rows = sum(sizes.values())
    seen = (sample.select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col("label") == c, 1)).alias(f"n{k}") for k, c in enumerate(classes)])
            .where(F.col("n") >= least_docs))
    share = (F.col("n") + 1) / (rows + 2)
    scores = []
    for k, c in enumerate(classes):
        inside, outside = max(1, sizes.get(c, 0)), max(1, rows - sizes.get(c, 0))
        scores.append(((F.col(f"n{k}") / inside - (F.col("n") - F.col(f"n{k}")) / outside)
                       / F.sqrt(share * (1 - share) * (1 / inside + 1 / outside))).alias(f"z{k}"))
    seen = seen.select("word", *scores).checkpoint()
    best = pd.concat([seen.orderBy(F.abs(f"z{k}").desc(), "word").limit(most).toPandas() for k in range(len(classes))])
    best = best.drop_duplicates("word")
    keys = best["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], best.drop(columns="word").to_numpy(float)[order]


def design(sample: DataFrame, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labels of a sample, and log(1 + count) of the selected words for each document."""
    def matched(words: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for w, n in zip(words, counts):
            _, at, of = np.intersect1d(keys, w.view(np.uint64), True, return_indices=True)
            rows.append((at, n[of]))
        return pd.DataFrame(rows, columns=["at", "n"])
    matched.__annotations__ = {"words": pd.Series, "counts": pd.Series, "return": pd.DataFrame}
    found = F.pandas_udf(matched, "at array<int>, n array<int>")("words", "counts")
    rows = sample.select("_id", "label", found.alias("f")).select("_id", "label", "f.*").toPandas()
    rows = rows.sort_values("_id", kind="stable")
    x = np.zeros((len(rows), len(keys)))
    for row, (at, n) in enumerate(zip(rows["at"], rows["n"])):
        x[row, at] = np.log1p(n)
    return rows["label"].to_numpy(), x


@dataclass
class WordWeights:
    """Weights (words x outputs) of selected words, by sorted word hash."""

    keys: np.ndarray
    weights: np.ndarray

    def sums(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(texts x outputs) sums of weight * log(1 + count), and the number of words of each text."""
        out = np.zeros((len(texts), self.weights.shape[1]))
        n_words = np.zeros(len(texts), np.int64)
        for first, offsets, hashes in word_blocks(texts, NON_LETTERS):
            n = len(offsets) - 1
            n_words[first:first + n] = np.diff(offsets)
            if not len(self.keys):
                continue
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[at] == hashes)
            text = np.searchsorted(offsets, hit, side="right") - 1
            cells, counts = np.unique(text * len(self.keys) + at[hit], return_counts=True)
            value = np.log1p(counts)[:, None] * self.weights[cells % len(self.keys)]
            for k in range(value.shape[1]):
                out[first:first + n, k] = np.bincount(cells // len(self.keys), value[:, k], n)
        return out, n_words
