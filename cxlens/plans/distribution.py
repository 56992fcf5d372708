"""Distribution jobs: exact and approximate percentiles and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.operators.mart import of_class
from cxlens.operators.ranking import nearest_rank_percentiles
from cxlens.operators.snapshots import current_network, current_subscribers
from cxlens.sources import read_source

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _traffic_by_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = current_subscribers(read_source(spark, data_dir, "subscribers")).select("msisdn", "screen_type")
    data = current_network(read_source(spark, data_dir, "network_data")).select(
        F.col("msisdn").alias("_k"), "data_traffic")
    return (subs.join(data, F.col("msisdn") == F.col("_k"), "inner")
            .where(F.col("data_traffic").isNotNull()).select("screen_type", "data_traffic", "msisdn"))


def data_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of data traffic per device type.

    Positions come from a range-partitioned global sort, so a device type
    holding most subscribers is still sorted by many tasks.
    """
    v = _traffic_by_screen(spark, data_dir)
    return nearest_rank_percentiles(v, "data_traffic", ["screen_type"], QUANTILES, "msisdn").select(
        "screen_type", "n", *QUANTILES)


def data_traffic_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per device type with rank error at most 1/accuracy of n (exact n)."""
    v = _traffic_by_screen(spark, data_dir)
    pct = F.percentile_approx("data_traffic", list(QUANTILES.values()), accuracy)
    g = v.groupBy("screen_type").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return g.select("screen_type", "n", *[F.col("_p")[i].alias(k) for i, k in enumerate(QUANTILES)])


def approx_daily_complainants(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct technical complainants per date (HyperLogLog++)."""
    t = of_class(read_source(spark, data_dir, "complaints")).where(F.col("msisdn").isNotNull())
    return t.groupBy("dt").agg(F.approx_count_distinct("msisdn", rsd).cast("double").alias("estimated_complainants"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

_TRAFFIC = """(select s.screen_type, d.data_traffic
   from (select distinct msisdn, screen_type from subscribers where dt = date '2025-05-01') s
   join (select distinct msisdn, data_traffic from network_data where dt = date '2025-06-30') d
     on s.msisdn = d.msisdn where d.data_traffic is not null)"""

DATA_TRAFFIC_QUANTILES_SQL = f"""
with r as (select screen_type, data_traffic,
                  row_number() over (partition by screen_type order by data_traffic) as pos,
                  count(*) over (partition by screen_type) as n from {_TRAFFIC} t)
select screen_type, max(n) as n,
       max(data_traffic) filter (where pos = ceil(0.5 * n)) as p50,
       max(data_traffic) filter (where pos = ceil(0.9 * n)) as p90,
       max(data_traffic) filter (where pos = ceil(0.99 * n)) as p99
from r group by screen_type
"""
