"""Clusters of vectors around centroids, in whole numbers and without products.

Components become integers, so few different values occur in each dimension.  For
every dimension, a table holds the squared difference of each occurring value to
each centroid; the distance of a vector is then the sum of the entries it looks up.
All arithmetic is exact, so the result does not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components count as at most this large, so that every distance fits in 64 bits.
LARGEST = 1 << 27
#: Vectors measured at a time.
TILE = 4_096


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v): ``floor(scale * x)`` of the vectors with ``size`` components, all of them finite."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("v", lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c * scale))).cast("int"))
    return (vectors.select(F.col(id_col).alias("vec_id"), x.alias("v")).where((F.size("v") == size) & finite)
            .select("vec_id", whole.alias("v")))


def _rows(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Tiles of a batch's vectors, with the number of the first."""
    values = batch.column("v").flatten().to_numpy().reshape(-1, size).astype(np.int64)
    for at in range(0, len(values), TILE):
        yield at, values[at:at + TILE]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equal ones the first), and its squared distance."""
    distances = np.zeros((len(x), len(centroids)), np.int64)
    for column, centres in zip(x.T, centroids.T):
        occurring, place = np.unique(column, return_inverse=True)
        distances += ((occurring[:, None] - centres) ** 2)[place]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(x)), cluster]


def _move(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)  # the last column counts
        for batch in batches:
            for _, x in _rows(batch, size):
                cluster, _ = nearest(x, centroids)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                sums[found, :size] += np.add.reduceat(x[order], first)
                sums[:, size] += np.bincount(cluster, minlength=k)
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "place": place.ravel(), "total": sums.ravel()})

    totals = (rows.mapInArrow(add_up, "cluster long, place long, total long").groupBy("cluster", "place")
              .agg(F.sum(F.col("total").cast("decimal(38)")).alias("total")))
    sums = np.zeros((k, size + 1), object)
    for r in totals.collect():  # one number for each centroid and dimension
        sums[r.cluster, r.place] = int(r.total)
    kept = sums[:, size] > 0
    moved = centroids.copy()
    moved[kept] = sums[kept, :size] // sums[kept, size:]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: str = "2",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving k centroids to the mean of their vectors.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (its
    sum over the cluster and over all), centroid_sha256 (of the final centroid's components).

    A component x counts as floor(scale * x), at most 2**27 in size.  Vectors of
    another length than ``size`` and those with null or non-finite components are left
    out.  The first centroids are the vectors whose hashed ids come first, so
    they don't depend on row order; fewer than k vectors make fewer clusters, and
    none an empty result.  Repeated rows count each.  Ties go to the smaller
    cluster.  An inertia beyond 64 bits is null.
    """
    rows = whole_vectors(vectors, size, scale, id_col, vector_col).checkpoint()
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.v for r in rows.orderBy(first.asc_nulls_last(), "v").limit(k).collect()], np.int64).reshape(-1, size)
    if len(centroids):
        for _ in range(rounds):
            centroids = _move(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _rows(batch, size):
                cluster, distance = nearest(x, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(at, len(x)), pa.array(cluster, pa.int32()),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    assigned = rows.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    per_cluster = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    sums = {r.cluster: r.cluster_inertia for r in per_cluster.collect()}  # one row for each centroid
    whole = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    clusters = rows.sparkSession.createDataFrame(
        [(i, sums.get(i), whole, d) for i, d in digests], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
