"""Documents that hold items of a benchmark, by BM25 retrieval and a check of word overlap.

The items form an inverted index with BM25 weights.  Every document is cut into
overlapping passages, and each passage queries the index: items are found when
the passage reaches a set share of the score that the item gives itself.  The
largest weight of each word over all items, and over each block of items, bounds
what a passage can reach (block-max WAND), so that few passages are scored in
full.  Found items are confirmed by the overlap of question and answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.words import shingles, word_blocks

#: Longer items are indexed in pieces of so many words; a passage holds two pieces, and passages overlap by half.
PIECE_WORDS = 64
PASSAGE_WORDS = 2 * PIECE_WORDS
#: Share of an item's own BM25 score that a passage must reach.
LEAST_SCORE = 0.6
#: Share of the question's five-word shingles, and of the answer's words, that must occur.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.75, 0.5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
#: Items of one index; a larger benchmark is searched index by index.
ITEMS_PER_INDEX = 50_000
HITS = "array<struct<item_id:{}, score:double, question:double, answer:double>>"


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    return [h[a:b] for _, o, h in word_blocks(texts) for a, b in zip(o[:-1], o[1:])]


@dataclass
class Postings:
    """Weights by (word, group), sorted; groups are items or blocks of items."""

    start: np.ndarray
    group: np.ndarray
    weight: np.ndarray

    def sums(self, words: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum of the weights of distinct words for every group."""
        n = self.start[words + 1] - self.start[words]
        at = np.repeat(self.start[words] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        return np.bincount(self.group[at], self.weight[at], n_groups)


class ItemIndex:
    """The BM25 index of benchmark items (id, question, answer)."""

    def __init__(self, items: pd.DataFrame):
        self.ids = items["item_id"].tolist()
        self.questions, self.answers = _hashes(items["question"].tolist()), _hashes(items["answer"].tolist())
        pieces, self.item = [], []
        for k, (q, a) in enumerate(zip(self.questions, self.answers)):
            words = np.concatenate([q, a])
            n = -(-len(words) // PIECE_WORDS)
            pieces += np.array_split(words, n) if n else []
            self.item += [k] * n
        sizes = np.array([len(p) for p in pieces])
        every = np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)
        self.words, word = np.unique(every, return_inverse=True)
        cells, count = np.unique(word * max(1, len(pieces)) + np.repeat(np.arange(len(pieces)), sizes), return_counts=True)
        word, piece = cells // max(1, len(pieces)), cells % max(1, len(pieces))
        seen = np.bincount(word, minlength=len(self.words))
        idf = np.log1p((len(pieces) - seen + 0.5) / (seen + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean()) if len(pieces) else sizes
        weight = idf[word] * count * (K1 + 1) / (count + norm[piece])
        weight = weight / np.bincount(piece, weight, len(pieces))[piece]
        self.n_pieces, self.n_blocks = len(pieces), -(-len(pieces) // BLOCK_ITEMS)
        start = np.searchsorted(word, np.arange(len(self.words) + 1))
        self.postings = Postings(start, piece, weight)
        cells, first = np.unique(word * max(1, self.n_blocks) + piece // BLOCK_ITEMS, return_index=True)
        most = np.maximum.reduceat(weight, first) if len(first) else weight
        self.blocks = Postings(np.searchsorted(cells // max(1, self.n_blocks), np.arange(len(self.words) + 1)),
                               cells % max(1, self.n_blocks), most)
        self.most = np.maximum.reduceat(weight, start[:-1]) if len(self.words) else weight

    def candidates(self, hashes: np.ndarray) -> dict[int, list[tuple[float, int]]]:
        """Items that passages of the text retrieve: for each passage the share of the item's own score, and its start."""
        found: dict[int, list[tuple[float, int]]] = {}
        if not len(self.words) or not len(hashes):
            return found
        word = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[word] == hashes
        bound = np.concatenate([[0.0], np.cumsum(np.where(known, self.most[word], 0.0))])
        starts = np.arange(0, max(1, len(hashes) - PIECE_WORDS), PIECE_WORDS)
        ends = np.minimum(starts + PASSAGE_WORDS, len(hashes))
        for at, end in zip(starts, ends):
            if bound[end] - bound[at] < LEAST_SCORE:
                continue
            words = np.unique(word[at:end][known[at:end]])
            if self.most[words].sum() < LEAST_SCORE:
                continue
            if not (self.blocks.sums(words, self.n_blocks) >= LEAST_SCORE).any():
                continue
            scores = self.postings.sums(words, self.n_pieces)
            for piece in np.flatnonzero(scores >= LEAST_SCORE):
                found.setdefault(self.item[piece], []).append((float(scores[piece]), int(at)))
        return found

    def hits(self, hashes: np.ndarray) -> list[dict]:
        """The retrieved items whose question and answer do occur in the text near one of the passages, the best such one."""
        out = []
        for k, passages in self.candidates(hashes).items():
            question, answer = self.questions[k], self.answers[k]
            span = len(question) + len(answer)
            size = min(5, len(question))
            asked = shingles(question, size)
            # a passage with an excerpt may score as high as the one with the whole item
            for score, at in sorted(passages, key=lambda p: (-p[0], p[1])):
                near = hashes[max(0, at - span):at + PASSAGE_WORDS + span]
                shared = np.isin(asked, shingles(near, size)).mean() if size else 1.0
                answered = np.isin(answer, near).mean() if len(answer) else 1.0
                if shared >= QUESTION_OVERLAP and answered >= ANSWER_OVERLAP:
                    out.append({"item_id": self.ids[k], "score": score, "question": float(shared), "answer": float(answered)})
                    break
        return out


def split_items(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, question, answer) of items that are one text: the last sentence or line is the answer."""
    text = F.rtrim(F.coalesce(text_col, F.lit("")))
    head = F.regexp_extract(text, r"(?s)^(.*[.?!\n])\s*\S.*$", 1)
    return items.select(F.col(id_col).alias("item_id"), F.when(head == "", text).otherwise(head).alias("question"),
                        F.when(head == "", F.lit("")).otherwise(text.substr(F.length(head) + 1, F.length(text))).alias("answer"))


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    n = -(-items.count() // ITEMS_PER_INDEX)
    for k in range(n):
        yield ItemIndex(items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(n)) == k)
                        .select("item_id", "question", "answer").orderBy("item_id", "question", "answer").toPandas())


def _searcher(index: Broadcast, kind: str):
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.hits(h) for h in _hashes(texts.tolist())], dtype=object)
    search.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(search, kind)


def leaks(items: DataFrame, text: Column | str) -> Column:
    """Array of the items (item_id, question, answer) that a text holds; empty for null and empty texts."""
    spark, kind = items.sparkSession, HITS.format(items.schema["item_id"].dataType.simpleString())
    found = F.array().cast(kind)
    for index in _indexes(items):
        found = F.concat(found, _searcher(spark.sparkContext.broadcast(index), kind)(text))
    return found


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question, answer) for every benchmark item that a document holds.

    ``score`` is the passage's share of the item's own BM25 score; the other two
    are the shares of the question's shingles and of the answer's words found.
    Items without words are never found; repeated rows give repeated rows.
    """
    return docs.select("doc_id", F.explode(leaks(items, "text")).alias("h")).select("doc_id", "h.*")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.where(F.size(leaks(items, "text")) == 0)
