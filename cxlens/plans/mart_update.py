"""Keeping the stored KPI mart up to date from the rows that changed, instead of rebuilding it every day.

Beside the mart, its sums are stored with the date that they hold for.  An update
finds the lines with new rows since then, takes out what those lines added on
the old date and adds what they add now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators import mart_state as M
from cxlens.sources import read_source
from cxlens.sources.catalog import read_table, replace_table, table_exists

LAYER, MART, SUMS = "marts", "mart_cx_kpi_daily", "mart_cx_kpi_daily_sums"
TABLES = ("subscribers", "location_history", "network_voice", "network_data", "complaints", "churn_label")


def _publish(spark: SparkSession, sums: DataFrame, day: dt.date) -> DataFrame:
    """Store sums and mart of a date, each in one step; the sums first, so that a repeated update completes the mart."""
    stored = replace_table(spark, sums.withColumn("as_of", F.lit(day)), LAYER, SUMS)
    return replace_table(spark, M.as_mart(stored), LAYER, MART)


def build_daily_mart(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Build the mart of what is known on ``day`` from all rows, and store it."""
    sources = {name: read_source(spark, data_dir, name) for name in TABLES}
    return _publish(spark, M.group_sums(M.known_lines(sources, day)), day)


def update_daily_mart(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Bring the stored mart to ``day`` from the lines that changed since its date; build it where there is none.

    The sources keep their history, so what a line added before can be computed
    again.  Raises a ValueError if the stored mart is of a later date.
    """
    since = read_table(spark, LAYER, SUMS).agg(F.max("as_of")).first()[0] if table_exists(spark, LAYER, SUMS) else None
    if since is None:
        return build_daily_mart(spark, data_dir, day)
    if since > day:
        raise ValueError(f"the stored mart is of {since}, after {day}")
    sources = {name: read_source(spark, data_dir, name) for name in TABLES}
    changed = M.changed_lines(sources, since, day).checkpoint()
    before, now = (M.known_lines(sources, d, changed) for d in (since, day))
    stored = read_table(spark, LAYER, SUMS).drop("as_of")
    return _publish(spark, M.merged(stored, M.group_sums(before, -1), M.group_sums(now)), day)


def kpi_mart_update(spark: SparkSession, data_dir: str, from_date: dt.date = S.END_DATE,
                    to_date: dt.date = S.END_DATE + dt.timedelta(days=15)) -> DataFrame:
    """The stored mart of ``from_date`` after its update to ``to_date``."""
    build_daily_mart(spark, data_dir, from_date)
    return update_daily_mart(spark, data_dir, to_date)


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names): the mart of the later date, built from all rows.

KPI_MART_UPDATE_SQL = """
with d as (select date '2025-07-15' as day),
s as (select * from subscribers, d where dt <= day qualify row_number() over (partition by msisdn order by dt desc) = 1),
l as (select * from location_history, d where valid_from <= day qualify row_number() over (partition by msisdn order by valid_from desc) = 1),
n as (select * from network_data, d where dt <= day qualify row_number() over (partition by msisdn order by dt desc) = 1),
v as (select * from network_voice, d where dt <= day qualify row_number() over (partition by msisdn order by dt desc) = 1),
t as (select distinct msisdn, sr_classification from complaints, d where sr_classification = 'Technical'
      and dt between day - 30 and day and ingested_at < day + 1),
c as (select distinct msisdn from churn_label, d where dt <= day),
j as (select coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id, screen_type, p_segment, t.sr_classification,
             case when s.dt - line_subscription_date <= 30 then 'Less than 1 Month'
                  when s.dt - line_subscription_date <= 60 then 'Less than 2 Months'
                  when s.dt - line_subscription_date <= 90 then 'Less than 3 Months'
                  when s.dt - line_subscription_date <= 180 then 'Less than 6 Months' else 'Greater than 6 Months' end as tenure_bucket,
             t.msisdn as complained, c.msisdn as churned, s.* exclude (screen_type, p_segment), v.* exclude (msisdn, dt, day),
             n.* exclude (msisdn, dt, day)
      from s left join l on s.msisdn = l.msisdn left join n on s.msisdn = n.msisdn left join v on s.msisdn = v.msisdn
      left join t on s.msisdn = t.msisdn left join c on s.msisdn = c.msisdn)
select site_id, screen_type, p_segment, sr_classification, tenure_bucket, count(*) as total_subs,
       count(complained) as total_technical_complaints, count(churned) as total_churned_users, avg(arpu) as avg_arpu,
       sum(voice_traffic) as total_voice_traffic, avg(call_success_ratio_2g) as avg_call_success_2g,
       avg(volte_success_ratio) as avg_volte_success, avg(call_drop_ratio_2g) as avg_call_drop_2g, avg(volte_drop_ratio) as avg_volte_drop,
       sum(data_traffic) / 8388608 as total_data_gb, sum(dl_traffic_4g) / 8388608 as total_dl_4g_gb,
       sum(dl_traffic_5g) / 8388608 as total_dl_5g_gb, avg(dl_throughput_4g) as avg_dl_throughput_4g,
       avg(dl_throughput_5g) as avg_dl_throughput_5g
from j group by 1, 2, 3, 4, 5
"""
