import hashlib
import math

import numpy as np

from cxlens.llm import clusters


def _brute_force(rows, k, rounds, size):
    """Clusters by plain loops over Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        now = assign()
        for j in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(kept, now) if c == j]
            if own:
                centres[j] = [sum(column) // len(own) for column in zip(*own)]
    now = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    total = sum(d for d, _ in now)
    return sorted((i, c, d, sum(x for x, y in now if y == c), total, digest[c]) for (i, _), (d, c) in zip(kept, now))


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 6)).round(1) + rng.integers(0, 4, size=(200, 1))
    x[50:60] = x[40]
    x[60, 0] = -1e5
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [math.nan] * 6), (905, [math.inf] * 6)]
    vectors = spark.createDataFrame([(*r, "a", 0) for r in rows], "vec_id long, embedding array<double>, cluster string, v int")
    got = clusters.cluster_vectors(vectors.repartition(5), k=7, rounds=4, size=6)
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, 7, 4, 6)


def test_few_and_huge_vectors(spark):
    vectors = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    got = sorted((r.vec_id, r.distance) for r in clusters.cluster_vectors(vectors, size=2).collect())
    assert got == [(1, 0), (2, 0), (2, 0)]
    assert clusters.cluster_vectors(vectors.where("vec_id > 5"), size=2).count() == 0
