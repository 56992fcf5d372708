import re

import numpy as np

from cxlens.llm import words


def test_words_are_hashed_one_to_one(monkeypatch):
    texts = ["The cat\vsat on THE mat", None, "", "a  b c é", "z " * 5_000 + "end", "b a"]
    for block in (1 << 18, 64):  # whole texts, and a long text in pieces
        monkeypatch.setattr(words, "BLOCK_CHARS", block)
        got = [h[a:b] for _, o, h in words.word_blocks(texts) for a, b in zip(o[:-1], o[1:])]
        plain = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
        assert [len(x) for x in got] == [len(x) for x in plain]
        pairs = {(w, int(h)) for ws, hs in zip(plain, got) for w, h in zip(ws, hs)}
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_shingles_keep_order_and_length():
    a = np.arange(1, 8, dtype=np.uint64)
    assert len(words.shingles(a)) == 3 and len(words.shingles(a[:2])) == 1 and len(words.shingles(a[:0])) == 0
    assert words.shingles(a[:2])[0] != words.shingles(a[1::-1])[0]
