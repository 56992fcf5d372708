"""Site analytics: KPIs, complaint rates, rankings, device mix and subscriber movement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import kbit_to_gb, safe_ratio, site_id
from cxlens.operators.mart import of_class
from cxlens.operators.sites import subscriber_sites
from cxlens.operators.snapshots import current_network, current_subscribers, trailing
from cxlens.sources import read_source


def _subs_at_sites(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    subs = current_subscribers(read_source(spark, data_dir, "subscribers"), end_date)
    return subscriber_sites(subs, read_source(spark, data_dir, "device_location"))


def _with_network(df: DataFrame, spark: SparkSession, data_dir: str, table: str, cols: list[str],
                  end_date: dt.date = S.END_DATE) -> DataFrame:
    net = current_network(read_source(spark, data_dir, table), end_date).select(
        F.col("msisdn").alias(f"_{table}_key"), *cols)
    return df.join(net, F.col("msisdn") == F.col(f"_{table}_key"), "left")


def kpi_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site KPIs recomputed from current subscribers (never re-averaged from the mart)."""
    s = _subs_at_sites(spark, data_dir)
    s = _with_network(s, spark, data_dir, "network_voice", ["call_drop_ratio_2g"])
    s = _with_network(s, spark, data_dir, "network_data", ["data_traffic", "dl_throughput_4g"])
    return s.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.avg("arpu").alias("avg_arpu"),
        F.avg("call_drop_ratio_2g").alias("avg_call_drop_2g"),
        kbit_to_gb(F.sum("data_traffic")).alias("total_data_gb"),
        F.avg("dl_throughput_4g").alias("avg_dl_throughput_4g"))


def complaint_rate_by_site(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Share of each site's subscribers with a technical ticket in the complaint window."""
    s = _subs_at_sites(spark, data_dir, end_date)
    tech = (of_class(trailing(read_source(spark, data_dir, "complaints"), end_date))
            .where(F.col("msisdn").isNotNull()).select(F.col("msisdn").alias("_tk")).distinct())
    j = s.join(tech, F.col("msisdn") == F.col("_tk"), "left")
    return j.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count("_tk").alias("technical_complainants")).withColumn(
        "complaint_rate", safe_ratio("technical_complainants", "subscribers"))


def _top(df: DataFrame, n: int, order) -> DataFrame:
    """Rank 1..n of a small per-site table (bounded by the number of sites)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_complaint_sites(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sites with the most technical complainants in the window."""
    rates = complaint_rate_by_site(spark, data_dir).where(F.col("site_id").isNotNull())
    ranked = _top(rates, n, [F.col("technical_complainants").desc(), F.col("site_id").asc()])
    return ranked.select("rank", "site_id", "subscribers", "technical_complainants", "complaint_rate")


def _voice_by_site(spark: SparkSession, data_dir: str, min_measured: int) -> DataFrame:
    s = _subs_at_sites(spark, data_dir).where(F.col("site_id").isNotNull())
    s = _with_network(s, spark, data_dir, "network_voice", ["call_drop_ratio_2g"])
    return (s.where(F.col("call_drop_ratio_2g").isNotNull()).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("measured"), F.avg("call_drop_ratio_2g").alias("avg_call_drop_2g"))
        .where(F.col("measured") >= min_measured))


def worst_voice_sites(spark: SparkSession, data_dir: str, n: int = 10, min_measured: int = 30) -> DataFrame:
    """The ``n`` sites with the highest mean 2G drop ratio among sites with enough measurements."""
    ranked = _top(_voice_by_site(spark, data_dir, min_measured), n,
                  [F.col("avg_call_drop_2g").desc(), F.col("site_id").asc()])
    return ranked.select("rank", "site_id", "measured", "avg_call_drop_2g")


def site_drop_outliers(spark: SparkSession, data_dir: str, min_measured: int = 30,
                       threshold: float = 3.0) -> DataFrame:
    """Sites whose mean 2G drop ratio lies more than ``threshold`` population standard deviations above the site mean."""
    sites = _voice_by_site(spark, data_dir, min_measured)
    # the statistics over all sites are one scalar subquery: computed once, no join
    stats = sites.agg(F.struct(F.avg("avg_call_drop_2g").alias("mu"), F.stddev_pop("avg_call_drop_2g").alias("sigma"),
                               F.count(F.lit(1)).alias("n"))).scalar()
    z = (F.col("avg_call_drop_2g") - stats["mu"]) / stats["sigma"]
    return (sites.where((stats["n"] >= 2) & (stats["sigma"] > 0)).withColumn("z_score", z)
            .where(F.col("z_score") > threshold)
            .select("site_id", "measured", "avg_call_drop_2g", "z_score"))


def site_throughput_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites ranked densely by mean 4G download throughput of their subscribers."""
    s = _subs_at_sites(spark, data_dir).where(F.col("site_id").isNotNull())
    s = _with_network(s, spark, data_dir, "network_data", ["dl_throughput_4g"])
    per_site = (s.where(F.col("dl_throughput_4g").isNotNull()).groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("measured"), F.avg("dl_throughput_4g").alias("avg_dl_throughput_4g")))
    # one row per site: the ordered window is bounded by the number of sites
    w = Window.orderBy(F.col("avg_dl_throughput_4g").desc())
    return per_site.withColumn("throughput_rank", F.dense_rank().over(w).cast("int"))


def five_g_share_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each site's data users with any 5G traffic."""
    s = _subs_at_sites(spark, data_dir)
    net = current_network(read_source(spark, data_dir, "network_data")).select(
        F.col("msisdn").alias("_k"), "dl_traffic_5g")
    users = s.join(net, F.col("msisdn") == F.col("_k"), "inner")
    return users.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("data_users"),
        F.count_if(F.col("dl_traffic_5g") > 0).alias("five_g_users"),
        kbit_to_gb(F.sum("dl_traffic_5g")).alias("total_5g_gb")).select(
        "site_id", "data_users", "five_g_users", safe_ratio("five_g_users", "data_users").alias("five_g_share"),
        "total_5g_gb")


SCREEN_COLUMNS = [("smartphone", "Smartphone"), ("feature_phone", "Feature Phone"),
                  ("tablet", "Tablet"), ("iot_device", "IoT Device")]


def screen_mix_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-type mix of current subscribers per site, one column per declared screen type."""
    s = _subs_at_sites(spark, data_dir)
    known = F.col("screen_type").isin([v for _, v in SCREEN_COLUMNS])
    return s.groupBy("site_id").agg(
        *[F.count_if(F.col("screen_type") == F.lit(v)).alias(name) for name, v in SCREEN_COLUMNS],
        F.count_if(~known | F.col("screen_type").isNull()).alias("other_or_null"),
        F.count(F.lit(1)).alias("total"))


def top_data_users_per_site(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` heaviest data users of each site.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so a large site sends at most ``n`` rows per map task.
    """
    s = _subs_at_sites(spark, data_dir).where(F.col("site_id").isNotNull())
    s = _with_network(s, spark, data_dir, "network_data", ["data_traffic"]).where(
        F.col("data_traffic").isNotNull())
    w = Window.partitionBy("site_id").orderBy(F.col("data_traffic").desc(), F.col("msisdn").asc())
    return (s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("site_id", "rank", "msisdn", kbit_to_gb("data_traffic").alias("data_gb")))


def network_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current subscribers covered by the voice and data snapshots, per device type."""
    subs = current_subscribers(read_source(spark, data_dir, "subscribers"))
    voice = current_network(read_source(spark, data_dir, "network_voice")).select(F.col("msisdn").alias("_v"))
    data = current_network(read_source(spark, data_dir, "network_data")).select(F.col("msisdn").alias("_d"))
    j = (subs.join(voice, F.col("msisdn") == F.col("_v"), "left")
         .join(data, F.col("msisdn") == F.col("_d"), "left"))
    g = j.groupBy("screen_type").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count("_v").alias("with_voice"),
        F.count("_d").alias("with_data"),
        F.count_if(F.col("_v").isNotNull() & F.col("_d").isNotNull()).alias("with_both"))
    return g.withColumn("voice_coverage", safe_ratio("with_voice", "subscribers")).withColumn(
        "data_coverage", safe_ratio("with_data", "subscribers"))


def site_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daytime-to-night site movement: location rows and distinct lines per (day, night) pair."""
    loc = read_source(spark, data_dir, "device_location").where(
        F.col("h09toh16_site").isNotNull() & F.col("h01toh08_site").isNotNull())
    per_key = loc.groupBy(F.col("h09toh16_site").alias("day_site"), F.col("h01toh08_site").alias("night_site"),
                          "msisdn").agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.groupBy("day_site", "night_site").agg(
        F.sum("_rows").alias("lines"), F.count("msisdn").alias("subscribers")).withColumn(
        "moved", F.col("day_site") != F.col("night_site"))


def approx_distinct_subscribers_by_site(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per resolved site of every location row (HyperLogLog++)."""
    loc = read_source(spark, data_dir, "device_location")
    return loc.groupBy(site_id().alias("site_id")).agg(
        F.approx_count_distinct("msisdn", rsd).cast("double").alias("estimated_subscribers"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

_SUBS_SITES = """(
    select s.*, l.site_id from (select distinct * from subscribers where dt = date '2025-05-01') s
    left join (select distinct msisdn, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id
               from device_location
               where coalesce(h09toh16_site, h17toh00_site, h01toh08_site) is not null) l
      on s.msisdn = l.msisdn)"""
_VOICE = "(select distinct * from network_voice where dt = date '2025-06-30')"
_DATA = "(select distinct * from network_data where dt = date '2025-06-30')"

KPI_BY_SITE_SQL = f"""
select s.site_id, count(*) as subscribers, avg(s.arpu) as avg_arpu, avg(v.call_drop_ratio_2g) as avg_call_drop_2g,
       sum(d.data_traffic) / 8388608.0 as total_data_gb, avg(d.dl_throughput_4g) as avg_dl_throughput_4g
from {_SUBS_SITES} s left join {_VOICE} v on s.msisdn = v.msisdn left join {_DATA} d on s.msisdn = d.msisdn
group by s.site_id
"""

COMPLAINT_RATE_BY_SITE_SQL = f"""
with t as (select distinct msisdn from complaints where sr_classification = 'Technical'
           and dt between date '2025-05-31' and date '2025-06-30' and msisdn is not null)
select s.site_id, count(*) as subscribers, count(t.msisdn) as technical_complainants,
       count(t.msisdn) / count(*) as complaint_rate
from {_SUBS_SITES} s left join t on s.msisdn = t.msisdn group by s.site_id
"""

TOP_COMPLAINT_SITES_SQL = f"""
select cast(row_number() over (order by technical_complainants desc, site_id) as integer) as rank,
       site_id, subscribers, technical_complainants, complaint_rate
from ({COMPLAINT_RATE_BY_SITE_SQL}) r where site_id is not null
order by technical_complainants desc, site_id limit 10
"""

_VOICE_SITES = f"""(
    select s.site_id, count(*) as measured, avg(v.call_drop_ratio_2g) as avg_call_drop_2g
    from {_SUBS_SITES} s join {_VOICE} v on s.msisdn = v.msisdn
    where s.site_id is not null and v.call_drop_ratio_2g is not null
    group by s.site_id having count(*) >= 30)"""

WORST_VOICE_SITES_SQL = f"""
select cast(row_number() over (order by avg_call_drop_2g desc, site_id) as integer) as rank,
       site_id, measured, avg_call_drop_2g
from {_VOICE_SITES} x order by avg_call_drop_2g desc, site_id limit 10
"""

SITE_DROP_OUTLIERS_SQL = f"""
with x as {_VOICE_SITES},
st as (select avg(avg_call_drop_2g) as mu, stddev_pop(avg_call_drop_2g) as sigma, count(*) as n from x)
select site_id, measured, avg_call_drop_2g, (avg_call_drop_2g - mu) / sigma as z_score
from x, st where n >= 2 and sigma > 0 and (avg_call_drop_2g - mu) / sigma > 3
"""

SITE_THROUGHPUT_RANK_SQL = f"""
select site_id, measured, avg_dl_throughput_4g,
       cast(dense_rank() over (order by avg_dl_throughput_4g desc) as integer) as throughput_rank
from (select s.site_id, count(*) as measured, avg(d.dl_throughput_4g) as avg_dl_throughput_4g
      from {_SUBS_SITES} s join {_DATA} d on s.msisdn = d.msisdn
      where s.site_id is not null and d.dl_throughput_4g is not null group by s.site_id) x
"""

FIVE_G_SHARE_BY_SITE_SQL = f"""
select s.site_id, count(*) as data_users, count(*) filter (where d.dl_traffic_5g > 0) as five_g_users,
       (count(*) filter (where d.dl_traffic_5g > 0)) / count(*) as five_g_share,
       sum(d.dl_traffic_5g) / 8388608.0 as total_5g_gb
from {_SUBS_SITES} s join {_DATA} d on s.msisdn = d.msisdn group by s.site_id
"""

SCREEN_MIX_BY_SITE_SQL = f"""
select site_id,
       count(*) filter (where screen_type = 'Smartphone') as smartphone,
       count(*) filter (where screen_type = 'Feature Phone') as feature_phone,
       count(*) filter (where screen_type = 'Tablet') as tablet,
       count(*) filter (where screen_type = 'IoT Device') as iot_device,
       count(*) filter (where screen_type is null or screen_type not in
                        ('Smartphone', 'Feature Phone', 'Tablet', 'IoT Device')) as other_or_null,
       count(*) as total
from {_SUBS_SITES} s group by site_id
"""

TOP_DATA_USERS_PER_SITE_SQL = f"""
select site_id, cast(rank as integer) as rank, msisdn, data_traffic / 8388608.0 as data_gb from (
    select s.site_id, s.msisdn, d.data_traffic,
           row_number() over (partition by s.site_id order by d.data_traffic desc, s.msisdn) as rank
    from {_SUBS_SITES} s join {_DATA} d on s.msisdn = d.msisdn
    where s.site_id is not null and d.data_traffic is not null) x
where rank <= 3
"""

NETWORK_COVERAGE_REPORT_SQL = f"""
select screen_type, count(*) as subscribers, count(v.msisdn) as with_voice, count(d.msisdn) as with_data,
       count(*) filter (where v.msisdn is not null and d.msisdn is not null) as with_both,
       count(v.msisdn) / count(*) as voice_coverage, count(d.msisdn) / count(*) as data_coverage
from (select distinct * from subscribers where dt = date '2025-05-01') s
left join {_VOICE} v on s.msisdn = v.msisdn left join {_DATA} d on s.msisdn = d.msisdn
group by screen_type
"""

SITE_FLOW_MATRIX_SQL = """
select h09toh16_site as day_site, h01toh08_site as night_site, count(*) as lines,
       count(distinct msisdn) as subscribers, h09toh16_site <> h01toh08_site as moved
from device_location where h09toh16_site is not null and h01toh08_site is not null
group by 1, 2
"""
