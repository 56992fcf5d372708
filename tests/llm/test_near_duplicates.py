import random
import re

from cxlens.llm import near_duplicates
from cxlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force(docs):
    """Size of each shingle set and smallest id of each group, by comparing all pairs."""
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def families(seed):
    """Texts with copies that differ in a few words, around the threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    docs = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 7, 12, 60, 200]))]
        for _ in range(8):
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            docs.append((len(docs), " ".join(copy)))
    rng.shuffle(docs)
    return docs


def test_groups_equal_brute_force(spark):
    docs = families(5)
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_texts_of_one_template_do_not_meet(spark, monkeypatch):
    """Texts that share 70 % of a template are no links, and few of their pairs are compared."""
    rng = random.Random(9)
    template = [f"form{i}" for i in range(200)]
    docs = [(i, " ".join(template + [f"w{rng.randrange(10 ** 9)}" for _ in range(40)])) for i in range(600)]
    docs += [(600 + i, docs[i][1] + " end") for i in range(20)]
    compared = []
    confirm = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, sets: compared.append(pairs.count()) or confirm(pairs, sets))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: i % 600 for i in range(620)}
    assert compared[1] < 2_000  # of 190,000 pairs


def test_odd_rows(odd_docs, no_docs):
    got = near_duplicate_groups(odd_docs).collect()
    assert len(got) == 9 and all(r.kept for r in got)
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == 8  # the repeated row is one document
    assert near_duplicate_groups(no_docs).count() == drop_near_duplicates(no_docs).count() == 0
