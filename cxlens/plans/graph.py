"""Site graphs from the location table: communities and PageRank of subscriber movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.operators.graph import connected_components, pagerank
from cxlens.schemas import SITE_COLUMNS
from cxlens.sources import read_source


def site_vertices(loc: DataFrame) -> DataFrame:
    """Distinct non-null site texts of any of the three site columns."""
    sites = loc.select(F.explode(F.array(*[F.col(c) for c in SITE_COLUMNS])).alias("id"))
    return sites.where(F.col("id").isNotNull()).distinct()


def site_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of sites linked by a location row that names both."""
    loc = read_source(spark, data_dir, "device_location")
    a, b, c = (F.col(x) for x in SITE_COLUMNS)
    pairs = F.array(F.struct(a.alias("u"), b.alias("v")), F.struct(b.alias("u"), c.alias("v")),
                    F.struct(a.alias("u"), c.alias("v")))
    edges = (loc.select(F.explode(pairs).alias("e")).select("e.u", "e.v")
             .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
             .select(F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst")).distinct())
    cc = connected_components(site_vertices(loc), edges)
    return cc.select(F.col("id").alias("site_id"), "component", "component_size")


def site_rank(spark: SparkSession, data_dir: str, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of sites in the day-to-evening-to-night movement graph, edges weighted by rows."""
    loc = read_source(spark, data_dir, "device_location")
    a, b, c = (F.col(x) for x in SITE_COLUMNS)
    steps = F.array(F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), c.alias("dst")))
    edges = (loc.select(F.explode(steps).alias("e")).select("e.src", "e.dst")
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    pr = pagerank(site_vertices(loc), edges, damping, tol)
    return pr.select(F.col("id").alias("site_id"), "pagerank")
