"""Language identification by interpolated Kneser-Ney models of characters.

Spark counts the character trigrams of each language over all training texts.
Letters are folded into 127 classes (Latin letters keep their own), everything
else is a gap between words, so a language never has more than 128 ** 3
trigrams.  The models keep the log-probabilities of seen trigrams in arrays
sorted by trigram, and back off for the others.  The language with the lowest
cross-entropy per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = 128
DISCOUNT = 0.75
BLOCK_CHARS = 1 << 19
#: Differences of cross-entropy are sharpened by this before they become a share.
SHARPNESS = 20.0
#: A text is accepted up to the cross-entropy that this share of its language's training texts stays below.
ACCEPTED_SHARE = 0.999


@lru_cache(maxsize=1)
def _class_of() -> np.ndarray:
    """Class of every code point: 0 for all but letters."""
    point = np.arange(0x110000)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    kind = 60 + point % 68
    kind[97:123] = np.arange(1, 27)
    kind[223:256] = np.arange(27, 60)
    return np.where(letter, kind, 0).astype(np.uint8)


def _trigrams(text: str) -> np.ndarray:
    """The trigrams of a text in lower case, each run of other characters being one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.concatenate([[0, 0], _class_of()[points], [0]]).astype(np.int32)
    kind = kind[np.concatenate([[True, True], (kind[2:] != 0) | (kind[1:-1] != 0)])]
    return (kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:]


def _texts_trigrams(texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Trigrams by text in blocks of about one size; the parts of a long text follow each other."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        parts = [_trigrams(text[k:k + BLOCK_CHARS]) for k in range(0, len(text), BLOCK_CHARS)] or [np.zeros(0, np.int32)]
        block.append(np.concatenate(parts))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield first, block
            first, block, size = i + 1, [], 0
    if block:
        yield first, block


def count_trigrams(docs: DataFrame) -> DataFrame:
    """(lang, trigram, n) over all texts of ``docs`` (lang, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sums = total.setdefault(lang, np.zeros(CLASSES ** 3, np.int64))
                for _, block in _texts_trigrams(texts.tolist()):
                    keys, n = np.unique(np.concatenate(block), return_counts=True)
                    sums[keys] += n
            if len(total) > 8:  # bounds the memory of a task with many languages
                yield from _rows(total)
                total = {}
        yield from _rows(total)

    def _rows(total: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
        for lang, sums in total.items():
            keys = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": lang, "trigram": keys, "n": sums[keys]})

    return (docs.select("lang", "text").mapInPandas(count, "lang string, trigram int, n long")
            .groupBy("lang", "trigram").agg(F.sum("n").alias("n")))


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of the seen trigrams, log back-off weights by context, and bigram log-probabilities."""
    pairs = CLASSES ** 2
    follows, context = keys % pairs, keys // CLASSES
    # lower orders count the distinct contexts in which a character is seen, not its occurrences
    before_pair = np.bincount(follows, minlength=pairs).reshape(CLASSES, CLASSES)
    before = before_pair.sum(axis=0)
    single = before_pair.astype(bool).sum(axis=0)
    p1 = (np.maximum(single - DISCOUNT, 0) + DISCOUNT * (single > 0).sum() / CLASSES) / max(1, single.sum())
    p1 = p1 / p1.sum() if before.sum() else np.full(CLASSES, 1 / CLASSES)
    total = before_pair.sum(axis=1, keepdims=True)
    kinds = (before_pair > 0).sum(axis=1, keepdims=True)
    p2 = np.where(total > 0, (np.maximum(before_pair - DISCOUNT, 0) + DISCOUNT * kinds * p1) / np.maximum(total, 1), p1).ravel()
    sums = np.bincount(context, counts, pairs)
    after = np.bincount(context, minlength=pairs)
    back = np.where(sums > 0, DISCOUNT * after / np.maximum(sums, 1), 1.0)
    p3 = (counts - DISCOUNT) / sums[context] + back[context] * p2[follows]
    return np.log(p3), np.log(back), np.log(p2)


@dataclass
class LanguageModels:
    langs: list[str]
    keys: np.ndarray
    seen: np.ndarray
    back: np.ndarray
    pairs: np.ndarray
    limits: np.ndarray

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(texts x languages) cross-entropy per character, and whether a text has letters."""
        out, letters = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), bool)
        for first, block in _texts_trigrams(texts):
            sizes = np.array([len(t) for t in block])
            grams = np.concatenate(block)
            at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
            new = np.flatnonzero(self.keys[at] != grams)
            text = np.repeat(np.arange(len(block)), sizes)
            letters[first:first + len(block)] = np.bincount(text, grams % CLASSES != 0, len(block)) > 0
            for k in range(len(self.langs)):
                value = self.seen[at, k]
                value[new] = self.back[grams[new] // CLASSES, k] + self.pairs[grams[new] % CLASSES ** 2, k]
                out[first:first + len(block), k] = -np.bincount(text, value, len(block)) / np.maximum(sizes, 1)
        return out, letters

    def own_entropy(self, lang: str, text: str) -> Column:
        """Cross-entropy of a text under the model of its own language, null without letters."""
        place = {name: k for k, name in enumerate(self.langs)}

        def measure(langs: pd.Series, texts: pd.Series) -> pd.Series:
            entropy, letters = self.entropies(texts.tolist())
            own = entropy[np.arange(len(texts)), [place[name] for name in langs]]
            return pd.Series(np.where(letters, own, np.nan))
        measure.__annotations__ = {"langs": pd.Series, "texts": pd.Series, "return": pd.Series}
        return F.pandas_udf(measure, "double")(lang, text)

    def column(self, text: Column | str) -> Column:
        """struct(lang_pred, score, accepted)."""
        def predict(texts: pd.Series) -> pd.DataFrame:
            if not self.langs:
                return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "accepted": False})
            entropy, letters = self.entropies(texts.tolist())
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            share = 1 / np.exp(SHARPNESS * (least[:, None] - entropy)).sum(axis=1)
            return pd.DataFrame({"lang_pred": np.where(letters, np.array(self.langs, object)[best], "und"),
                                 "score": np.where(letters, share, 0.0),
                                 "accepted": letters & (least <= self.limits[best])})
        predict.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
        return F.pandas_udf(predict, "lang_pred string, score double, accepted boolean")(text)


def fit_languages(docs: DataFrame) -> LanguageModels:
    """Learn from all rows of ``docs`` (lang, text) that have a language.

    The limits of acceptance come from the cross-entropies of the same texts.
    """
    docs = docs.where("lang is not null")
    counts = count_trigrams(docs).toPandas()  # at most CLASSES ** 3 rows a language
    langs = sorted(counts["lang"].unique())
    keys = np.unique(counts["trigram"].to_numpy(np.int32))
    seen = np.zeros((len(keys), len(langs)), np.float32)
    back, pairs = (np.zeros((CLASSES ** 2, len(langs)), np.float32) for _ in range(2))
    for k, lang in enumerate(langs):
        own = counts[counts["lang"] == lang].sort_values("trigram")
        trigrams = own["trigram"].to_numpy(np.int64)
        known, back[:, k], pairs[:, k] = kneser_ney(trigrams, own["n"].to_numpy(float))
        seen[:, k] = back[keys // CLASSES, k] + pairs[keys % CLASSES ** 2, k]
        seen[np.searchsorted(keys, trigrams), k] = known
    models = LanguageModels(langs, keys, seen, back, pairs, np.full(len(langs), np.inf))
    limits = (docs.select("lang", models.own_entropy("lang", "text").alias("e")).groupBy("lang")
              .agg(F.percentile_approx("e", ACCEPTED_SHARE, 100_000).alias("e")).collect())  # one row a language
    for lang, limit in limits:
        if limit is not None:
            models.limits[langs.index(lang)] = limit
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every document.

    ``lang_pred`` is the likeliest language, or ``und`` for a null text or one
    without letters; ``accepted`` is false where the text fits that language
    worse than its own texts do.
    """
    return docs.select("doc_id", models.column("text").alias("r")).select("doc_id", "r.*")
