"""Nearest neighbours by blocks of quantised vectors with exact error bounds.

Vectors are rounded to 8-bit integers with a scale of their own.  The distance
of two rounded vectors differs from the true one by at most the sum of their
rounding errors, so most pairs are ruled out on products of integer blocks.  The
rest is computed again in double precision, and each query keeps its best few.
Queries and candidates are cut into blocks, and each pair of blocks is one small
group of a Spark join, so neither side ever passes through the driver.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries of one block, numbers in a block of candidates (8 MB), and candidates compared at once.
QUERY_BLOCK, BLOCK_NUMBERS, TILE = 4_096, 1 << 20, 2_048
#: Rounding error of a distance in double precision, as a share of the two vectors' lengths: the root of that of its square.
DOUBLE_ERROR = 1e-7


@dataclass
class Rounded:
    """Vectors as 8-bit integers times a scale, with the length of the rounding error."""

    values: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Rounded:
        scale = np.abs(x).max(axis=1) / 127
        values = np.rint(x / scale[:, None]).astype(np.int8)
        back = values * scale[:, None]
        return cls(values, scale, np.linalg.norm(x - back, axis=1), (back ** 2).sum(axis=1))

    def distances(self, other: Rounded) -> np.ndarray:
        """Distances of the rounded vectors; float32 products of up to 1,024 terms hold the integers exactly."""
        dots = np.zeros((len(self.values), len(other.values)))
        for k in range(0, self.values.shape[1], 1024):
            dots += self.values[:, k:k + 1024].astype(np.float32) @ other.values[:, k:k + 1024].astype(np.float32).T
        dots *= self.scale[:, None] * other.scale
        return np.sqrt(np.maximum(self.norm[:, None] + other.norm - 2 * dots, 0))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): vectors that aren't null, empty or zero and hold finite numbers only."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(~F.exists("v", lambda x: x.isNull()))
            .where(~bad & F.exists("v", lambda x: x != 0)))


def _search(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """The k nearest candidates of each query, within a pair of blocks."""
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, x = queries["id"].to_numpy(), np.stack(queries["v"].to_numpy())
        rounded = Rounded.of(x)
        best: list[list[tuple[float, int]]] = [[] for _ in ids]  # heaps with the worst kept neighbour on top
        for at in range(0, len(candidates), TILE):
            part = candidates.iloc[at:at + TILE]
            other, y = part["id"].to_numpy(), np.stack(part["v"].to_numpy())
            tile = Rounded.of(y)
            about = rounded.distances(tile)
            slack = rounded.error[:, None] + tile.error + DOUBLE_ERROR * (np.sqrt(rounded.norm)[:, None] + np.sqrt(tile.norm))
            # no more than k candidates are surely nearer than the k-th smallest upper bound
            bound = np.full(len(ids), np.inf)
            last = k + len(other) - len(np.unique(other))  # rows that repeat an id take no place
            if len(other) > last:
                bound = np.partition(about + slack, last, axis=1)[:, last]
            bound = np.minimum(bound, [-h[0][0] if len(h) == k else np.inf for h in best])
            for q, c in zip(*np.nonzero(about - slack <= bound[:, None])):
                if other[c] == ids[q]:
                    continue
                entry = (-float(np.sqrt(((x[q] - y[c]) ** 2).sum())), -int(other[c]))
                again = next((e for e in best[q] if e[1] == entry[1]), None)
                if again is not None:
                    if entry > again:
                        best[q][best[q].index(again)] = entry
                        heapq.heapify(best[q])
                elif len(best[q]) < k:
                    heapq.heappush(best[q], entry)
                elif entry > best[q][0]:
                    heapq.heapreplace(best[q], entry)
        rows = [(q, -i, -d) for q, heap in zip(ids, best) for d, i in heap]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
    return search


def _blocks(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
    """The rows with the number of their own block, once for each block of the other side."""
    return rows.select("id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("id", "v"), F.lit(own_count)).alias(own),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``id``; ``score`` is the Euclidean distance,
    and ties go to the smaller id.  Vectors that are null, zero or not finite take
    no part, and only vectors of one length are compared.  An id that repeats
    counts once, by its nearest vector; as a query it stands for its smallest vector.
    Every pair of blocks returns at most k rows a query.
    """
    rows = usable(vectors, id_col, vector_col)
    queries = rows.where(is_query).groupBy("id").agg(F.min("v").alias("v"))
    total = rows.agg(F.sum(F.size("v")).alias("numbers"), F.count_if(F.expr(is_query)).alias("queries")).first()
    query_blocks = max(1, -(-total["queries"] // QUERY_BLOCK))
    row_blocks = max(1, -(-(total["numbers"] or 0) // BLOCK_NUMBERS))
    block = ["size", "query_block", "row_block"]
    left = _blocks(queries, "query_block", query_blocks, "row_block", row_blocks)
    right = _blocks(rows.distinct(), "row_block", row_blocks, "query_block", query_blocks)
    found = (left.groupBy(*block).cogroup(right.groupBy(*block))
             .applyInPandas(_search(k), "query_id long, vec_id long, score double"))
    best = (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).groupBy("query_id")
            .agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near")))
    return (best.select("query_id", F.posexplode("near").alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score"))
