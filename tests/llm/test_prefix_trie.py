import hashlib
import random

import pytest

from cxlens.llm import prefix_trie as pt


def brute_force(conversations):
    """Nodes by plain loops; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _frame(spark, conversations):
    rows = [(c, d * 3, role, text, "x", 1) for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string, depth int").repartition(5)


@pytest.mark.parametrize("stretch,batch", [(256, 200_000), (3, 10)])
def test_trie_equals_brute_force(spark, monkeypatch, stretch, batch):
    monkeypatch.setattr(pt, "STRETCH", stretch)
    monkeypatch.setattr(pt, "BATCH_TURNS", batch)
    monkeypatch.setattr(pt, "ID_BLOCK", 4)
    pick = random.Random(1)
    # made-up turns of few different texts, so that conversations share beginnings
    conversations = {c: [(pick.choice("uu" "a"), pick.choice(["é", "yes", ""])) for _ in range(pick.randrange(9))] for c in range(60)}
    conversations |= {100 + c: conversations[7] + [("u", "more")] * (c % 3) for c in range(20)}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = pt.prefix_trie(_frame(spark, conversations), ids).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(conversations)


def test_trie_finds_every_shared_beginning():
    pick = random.Random(2)
    trie, numbers = pt.PrefixTrie(), {}
    for _ in range(2_000):
        path = "".join(pick.choices("ab", [9, 1], k=pick.randrange(1, 40)))
        steps = [path[:i + 1].encode() for i in range(len(path))]
        for step, n in zip(steps, trie.insert(steps), strict=True):
            assert numbers.setdefault(step, n) == n
    assert sorted(numbers.values()) == list(range(trie.size))


def test_odd_turns(spark):
    # made-up turns: null numbers, roles and texts, a repeated row, a null conversation
    rows = [(1, None, None, None), (1, 2, "u", "hi"), (1, 2, "u", "hi"), (2, 5, "", ""), (2, 6, "u", "hi"), (None, 1, "u", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = sorted(map(tuple, pt.prefix_trie(turns).collect()), key=lambda r: r[1])
    want = brute_force({1: [("", ""), ("u", "hi"), ("u", "hi")], 2: [("", ""), ("u", "hi")]})
    assert sorted(got, key=repr) == want
    assert pt.prefix_trie(turns.where("conv_id is null")).count() == 0
