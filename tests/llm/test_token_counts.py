import os
import random

from tokenizers import Tokenizer, models

from cxlens.llm.token_counts import Vocabulary, count_tokens


def test_counts_equal_a_unigram_tokenizer():
    rng = random.Random(2)
    pieces = {c: -9.0 + i / 7 for i, c in enumerate("abcd")}
    pieces |= {"".join(rng.choices("abcd", k=rng.randint(2, 5))): -rng.uniform(3, 12) for _ in range(60)}
    library = Tokenizer(models.Unigram([("?", -50.0), *pieces.items()], 0, False))
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 20))) for _ in range(500)]
    assert Vocabulary(pieces).counts(words) == {w: len(library.encode(w).tokens) for w in words}


def test_unknown_characters_count_bytes():
    assert Vocabulary({"a": -1.0}).counts(["aéa"]) == {"aéa": 4}


def test_odd_rows(odd_docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    got = [(r.doc_id, r.n_tokens) for r in count_tokens(odd_docs, model).collect()]
    assert len(got) == 9 and {n for i, n in got if i in (0, 1)} == {0} and all(n for i, n in got if i not in (0, 1))
    assert count_tokens(no_docs, model).count() == 0
