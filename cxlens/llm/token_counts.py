"""Token counts under a unigram vocabulary, with work shared between words.

A text is cut into pre-tokens (a word with the blanks before it).  The distinct
ones of a batch are walked in sorted order, which visits them as the branches of
a trie: the best split of a common beginning is computed once, and each end
stores its number of tokens.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n+")
BLANK = "▁"
#: Pre-tokens whose counts a task remembers before it starts anew.
REMEMBERED = 500_000


class Vocabulary:
    """Log-probabilities of pieces; characters outside count one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.root: dict = {}  # by next character; the score of a whole piece is under ""
        for piece, score in scores.items():
            node = self.root
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = score

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of tokens in the likeliest split of each word."""
        out, before = {}, ""
        # by length of the present beginning: its score, its tokens, and the pieces begun in it
        path: list[tuple[float, int, list]] = [(0.0, 0, [])]
        for word in sorted(words):
            same = len(os.path.commonprefix((before, word)))
            del path[same + 1:]
            for char in word[same:]:
                best, tokens, begun = path[-1]
                top, n = best + self.unknown, tokens + len(char.encode("utf-8", "surrogatepass"))
                still = []
                for score, count, node in (*begun, (best, tokens, self.root)):
                    node = node.get(char)
                    if node is not None:
                        still.append((score, count, node))
                        end = node.get("")
                        if end is not None and score + end > top:
                            top, n = score + end, count + 1
                path.append((top, n, still))
            out[word], before = path[-1][1], word
        return out


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """The pieces of a SentencePiece model.

    A unigram model brings log-probabilities.  Other models only rank their
    pieces; Zipf's law turns the rank into a probability.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    pieces = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    scores = [sp.get_score(i) for i in pieces]
    if scores and min(scores) <= 1 - len(scores):
        total = math.log(sum(1 / r for r in range(1, len(scores) + 1)))
        scores = [-math.log1p(-s) - total for s in scores]
    return Vocabulary({sp.id_to_piece(i): s for i, s in zip(pieces, scores)})


def pre_tokens(text: str) -> list[str]:
    """Words with the blanks before them, and runs of line feeds; a text begins with a blank."""
    return _PRE_TOKEN.findall(" " + text)


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens) for every document; null and empty texts have 0 tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, int] = {}

    def count(texts: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(shared.value)
        out = []
        for text in texts:
            words = pre_tokens(text) if text else []
            new = {w for w in words if w not in known}
            if new:
                if len(known) > REMEMBERED:
                    known.clear()
                    new = set(words)
                marked = vocabulary.counts({w.replace(" ", BLANK) for w in new})
                known.update((w, marked[w.replace(" ", BLANK)]) for w in new)
            out.append(sum(map(known.__getitem__, words)))
        return pd.Series(out, dtype="int64")
    count.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(count, "long")(text_col).alias("n_tokens"))
