"""Graph algorithms over DataFrames: connected components and weighted PageRank.

Both iterate joins and aggregations over an edge table (one row per
distinct edge) and a vertex table, cutting lineage with reliable
checkpoints in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.session import shared_dir

def _directed(edges: DataFrame) -> DataFrame:
    """Each edge in both directions."""
    return edges.select("src", "dst").union(edges.select("dst", "src"))


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or else the smaller) neighbours of every vertex on the smallest id around it.

    Keeps connectivity.  Hanging the larger ones flattens paths below a vertex,
    hanging the smaller ones (and the vertex itself) merges its parents.
    """
    near = _directed(edges) if larger else edges.select(F.greatest("src", "dst").alias("src"),
                                                        F.least("src", "dst").alias("dst"))
    least = near.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    hung = near.join(least, "src")
    if larger:
        return hung.where("dst > src").select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()
    return (hung.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
            .union(least.select("src", F.col("_m").alias("dst"))).where("src != dst").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex has one smaller neighbour and no larger one, or the other way round."""
    ends = (edges.select(F.greatest("src", "dst").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select(F.least("src", "dst"), F.lit(0), F.lit(1))))
    sums = ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.where("up > 1 or up > 0 and down > 0").limit(1).count() == 0


def component_stars(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``edges`` (src, dst; undirected) but the smallest of each component.

    Alternates the two steps of star contraction until every vertex hangs on the
    smallest id of its component, which takes a number of rounds that grows with
    the logarithm of the graph's size, not with its diameter.
    """
    shared_dir(edges.sparkSession)
    now = edges.where("src != dst").select("src", "dst").distinct().checkpoint()
    while not _are_stars(now):
        now = _relink(_relink(now, True), False).checkpoint()
    return now.select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component, component_size): component is the smallest id (binary string order) of each component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    labels = (vertices.select("id").join(component_stars(edges), "id", "left")
              .select("id", F.coalesce("component", "id").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank: (id, pagerank), ranks summing to 1.

    ``edges`` has ``src``, ``dst`` and ``weight``.  A vertex passes rank to
    its successors in proportion to edge weight; vertices without outgoing
    edges spread theirs evenly over all vertices; teleport is uniform.  It
    iterates until the sum of absolute changes is below ``tol``; each step
    shrinks that sum by ``damping`` at least, so the end is certain.
    """
    if not 0 <= damping < 1 or tol < 1e-14:
        raise ValueError("damping must lie in [0, 1) and tol above rounding errors")
    shared_dir(vertices.sparkSession)
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p")).checkpoint()
    ends = vertices.join(out.withColumnRenamed("src", "id"), "id", "left").select("id", F.col("_out").isNull().alias("_end"))
    n = vertices.count()
    ranks = ends.select("id", "_end", F.lit(1.0 / max(n, 1)).alias("rank")).checkpoint()
    change = 1.0 if n else 0.0
    while change >= tol:
        got = (trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("id"))
               .agg(F.sum(F.col("rank") * F.col("_p")).alias("_c")))
        lost = ranks.agg(F.sum(F.when(F.col("_end"), F.col("rank")))).first()[0] or 0.0
        rank = F.lit((1 - damping + damping * lost) / n) + damping * F.coalesce("_c", F.lit(0.0))
        now = ranks.join(got, "id", "left").select("id", "_end", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("_d"))
        now = now.checkpoint()
        change = now.agg(F.sum("_d")).first()[0]
        ranks = now.drop("_d")
    return ranks.select("id", F.col("rank").alias("pagerank"))
