"""Byte-pair encoding of whole texts, exactly as a vocabulary's own merges would do it.

A text is cut into words.  For every beginning of a word there is one last token
that the merges can leave there: of the vocabulary's tokens that end at that
character, the one that never merges with the last token before it.  An automaton
finds the tokens that end at each character, so a word is encoded in one pass,
and following the last tokens back from its end gives its ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

WORD_END = "</w>"
#: Stands for the end of a word inside the automaton; no byte is written with it.
_END = "\0"
_NEVER, _START = 1 << 62, -2
#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 300_000
#: Texts that are encoded or decoded at a time.
ROWS = 256
#: Unicode's white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _byte_letters() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a lower-casing BPE tokenizer with word ends, from its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"not a BPE vocabulary whose words end with {WORD_END}")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merged: dict[tuple[int, int], int] = {}
        self.rank, self.left, self.right = ([-1] * (max(ids.values()) + 1) for _ in range(3))
        for rank, (a, b) in enumerate(model["merges"]):
            pair, whole = (ids[a], ids[b]), ids[a + b]
            if self.rank[whole] >= 0 or max(self.rank[i] for i in pair) >= rank:
                raise ValueError(f"merge {rank} makes a token again or uses one that comes later")
            self.merged[pair] = rank
            self.rank[whole], (self.left[whole], self.right[whole]) = rank, pair
        self.tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            if self.rank[i] < 0 or self.stay_apart(self.left[i], self.right[i], self.rank[i]):
                end = token.endswith(WORD_END)
                text = token.removesuffix(WORD_END) + _END * end
                self.tokens.add_word(text, (i, len(text)))
        self.tokens.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.letters = _byte_letters()
        marks = "'s|'t|'re|'ve|'m|'ll|'d"
        self.words = regex.compile(rf"{marks}|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
        self.ascii_words = re.compile(rf"{marks}|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.definition, self.library = definition, None

    def stay_apart(self, a: int, b: int, until: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins text that begins with token a and goes on with token b.

        Goes back in time: undoes the later one of the merges that made the two
        tokens at the border, and asks each time whether the pair found there
        would have merged first.  Equal merges are done from left to right.
        """
        while True:
            if self.merged.get((a, b), _NEVER) < until:
                return False
            if self.rank[a] > self.rank[b]:
                until, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                until, b = self.rank[b] + 1, self.left[b]
            else:
                return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word."""
        text = "".join(map(self.letters.__getitem__, word.encode("utf-8"))) + _END
        size = len(text)
        inner = size - 1  # the last character and the word's end are one symbol, so no token ends between them
        last = [-1] * (size + 1)  # by length of the beginning: the token that ends there
        last[0] = _START
        start = [0] * (size + 1)
        apart = self.apart
        for at, (token, length) in self.tokens.iter(text):
            end = at + 1
            before = last[end - length]
            if last[end] != -1 or before == -1 or end == inner:
                continue
            if before != _START:
                fits = apart.get((before, token))
                if fits is None:
                    fits = apart[before, token] = self.stay_apart(before, token)
                if not fits:
                    continue
            last[end], start[end] = token, end - length
        ids, end = [], size
        while end:
            ids.append(last[end])
            end = start[end]
        return tuple(reversed(ids))

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if text.isascii():
            return self.ascii_words.findall(text.lower())
        if "Cn" in map(unicodedata.category, set(text)):  # characters that only the tokenizer's own tables may know
            self.library = self.library or Tokenizer.from_str(self.definition)
            pieces = self.library.pre_tokenizer.pre_tokenize_str(plain := self.library.normalizer.normalize_str(text))
            return [plain[a:b] for _, (a, b) in pieces]
        # sigma has one small form here, also at the end of a word
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> list[int]:
        """The ids of a text; special tokens are found wherever they are spelt out."""
        out: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            words = self.split(part)
            new = set(words).difference(self.known)
            if new:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                    self.apart.clear()
                    new = set(words)
                self.known.update((w, self.encode_word(w)) for w in new)
            out.extend(chain.from_iterable(map(self.known.__getitem__, words)))
        return out


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """A vocabulary that all texts of a worker share."""
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def load_names(definition: str) -> dict[int, str]:
    """The text of every token, word ends and special tokens included."""
    spec = json.loads(definition)
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that the results of long texts don't add up."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) for every document: the token ids of its whole text.

    ``definition`` is the tokenizer's JSON.  ``ids`` holds unsigned 32-bit integers in
    little-endian order, as files of training tokens do.  Null and empty texts, and
    texts of blanks only, have none.  Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(shared.value)
        for part in _parts(batches):
            ids = [np.array(vocabulary.encode(t or ""), "<u4") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array((i.tobytes() for i in ids), pa.binary())],
                ["doc_id", "n_tokens", "ids"])
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``: the tokens that ``ids`` stands for, word ends included, parted by blanks."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    columns = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = load_names(shared.value)
        for part in _parts(batches):
            texts = (" ".join(map(names.__getitem__, np.frombuffer(i or b"", "<u4").tolist())) for i in part.column("ids").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*columns, "decoded"])
    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
