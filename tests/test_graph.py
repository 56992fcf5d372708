import os

import duckdb
import numpy as np

from cxlens.plans import graph


def _loc_rows(path):
    con = duckdb.connect()
    rows = con.execute(f"select h09toh16_site, h17toh00_site, h01toh08_site "
                       f"from read_parquet('{path}/device_location.parquet')").fetchall()
    con.close()
    return rows


def test_site_communities_brute_force(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = _loc_rows(path)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        for s in r:
            if s is not None:
                parent.setdefault(s, s)
        for u, v in ((r[0], r[1]), (r[1], r[2]), (r[0], r[2])):
            if u is not None and v is not None and u != v:
                parent[find(u)] = find(v)
    comps = {}
    for s in parent:
        comps.setdefault(find(s), []).append(s)
    want = {}
    for members in comps.values():
        smallest = min(members, key=lambda t: t.encode("utf-8"))
        for m in members:
            want[m] = (smallest, len(members))
    got = {r["site_id"]: (r["component"], r["component_size"]) for r in graph.site_communities(spark, path).collect()}
    assert got == want


def test_site_rank_brute_force(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = _loc_rows(path)
    nodes = sorted({s for r in rows for s in r if s is not None})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in rows:
        for u, v in ((r[0], r[1]), (r[1], r[2])):
            if u is not None and v is not None and u != v:
                w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(10000):
        dangling = x[out == 0].sum()
        contrib = (x[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        nx = 0.15 / n + 0.85 * (contrib + dangling / n)
        if np.abs(nx - x).sum() < 1e-12:
            x = nx
            break
        x = nx
    got = {r["site_id"]: r["pagerank"] for r in graph.site_rank(spark, path).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[s] - x[idx[s]]) for s in nodes) < 1e-9
