import numpy as np

from cxlens.llm import neighbours


def test_neighbours_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8)) * rng.choice([0.01, 1, 50], size=(300, 1))
    x[50:60] = x[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist())]
    rows += [(1000, None), (1010, [0.0] * 8), (1020, [float("nan")] * 8), (1030, [None] + [1.0] * 7), (1040, [1.0, 2.0]), (1050, [])]
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 16)
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 500)
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 10 = 0")
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = {q: sorted((float(np.sqrt(((x[q] - x[i]) ** 2).sum())), i) for i in range(300) if i != q)[:10] for q in range(0, 300, 10)}
    assert {q: [i for _, i in v] for q, v in found.items()} == {q: [i for _, i in v] for q, v in want.items()}
    assert np.allclose([[s for s, _ in found[q]] for q in want], [[s for s, _ in want[q]] for q in want])


def test_no_vectors(spark):
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), "id % 2 = 0").count() == 0


def test_equal_and_repeated_vectors(spark):
    # vectors that 8 bits hold exactly, each many times under its own id, and every row twice
    rng = np.random.default_rng(6)
    x = rng.choice([-0.1, 0.1], size=(6, 64))[rng.integers(0, 6, 400)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows[::-1] + rows, "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, "id % 40 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    distance = lambda q, i: float(np.sqrt(((x[q] - x[i]) ** 2).sum()))
    assert found == {q: [i for _, i in sorted((distance(q, i), i) for i in range(400) if i != q)[:10]] for q in range(0, 400, 40)}
