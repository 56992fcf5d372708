"""Ids and decoded texts are compared with the tokenizers library under the same vocabulary."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cxlens.llm import bpe
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_random_texts(definition):
    # made-up texts of repeated letters, marks, odd spaces, new and rare characters, and special tokens
    pick = random.Random(5)
    letters = "aaabbbtheinrs'’ éÉßΣςσİ中文字 \t\n\x85\x1c0123½²Ⅷ!?<|>endoftext\U0001f642́각ᲉꟋ_-"
    vocabulary, library = bpe.Vocabulary(definition), Tokenizer.from_str(definition)
    for n in range(5_000):
        text = "".join(pick.choices(letters, k=pick.randrange(30))) + pick.choice(["", "", "<|endoftext|>", "<|ENDOFTEXT|>x"])
        want = library.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text) == want, ascii(text)


def test_whole_documents(spark, odd_docs, no_docs, definition):
    got = bpe.decode_ids(bpe.encode_texts(odd_docs, definition), definition).collect()
    library = Tokenizer.from_str(definition)
    texts = [*enumerate(ODD_TEXTS), (3, "word"), (None, "no id here")]
    want = [(i, len(e.ids), e.ids, library.decode(e.ids, skip_special_tokens=False))
            for i, e in ((i, library.encode(t or "", add_special_tokens=False)) for i, t in texts)]
    assert [(r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got] == want
    assert bpe.encode_texts(no_docs, definition).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="not a BPE vocabulary"):
        bpe.Vocabulary('{"added_tokens": [], "model": {"type": "BPE", "end_of_word_suffix": null, "vocab": {}, "merges": []}}')
