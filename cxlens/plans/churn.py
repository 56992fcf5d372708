"""Churn analytics over the current subscriber base and the churn label run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import safe_ratio, tenure_bucket, tenure_days
from cxlens.operators.ranking import with_positions
from cxlens.operators.snapshots import churned_keys, current_network, current_subscribers, trailing
from cxlens.sources import read_source


def labelled_subscribers(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Current subscribers (one row per msisdn) with a boolean ``churned``."""
    subs = current_subscribers(read_source(spark, data_dir, "subscribers"), end_date)
    churn = churned_keys(read_source(spark, data_dir, "churn_label"), end_date).select(
        F.col("msisdn").alias("_churn_key"))
    return (subs.join(churn, F.col("msisdn") == F.col("_churn_key"), "left")
            .withColumn("churned", F.col("_churn_key").isNotNull()).drop("_churn_key"))


def _rates(df: DataFrame, dims: list) -> DataFrame:
    return df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if("churned").alias("churned")).withColumn(
        "churn_rate", safe_ratio("churned", "subscribers"))


def churn_rate_by_segment_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by stored segment and tenure bucket."""
    subs = labelled_subscribers(spark, data_dir)
    bucket = tenure_bucket(tenure_days("line_subscription_date", F.lit(S.base_date())))
    return _rates(subs.withColumn("tenure_bucket", bucket), ["p_segment", "tenure_bucket"])


def churn_by_subscription_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by the calendar month the line started."""
    subs = labelled_subscribers(spark, data_dir).withColumn(
        "cohort_month", F.trunc("line_subscription_date", "month"))
    return _rates(subs, ["cohort_month"])


def churn_by_complaint_status(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Churn among technical complainants, other complainants and silent subscribers.

    The window's tickets are reduced to one row per key (with a technical
    flag) before the join, so a hot key joins as one row.
    """
    subs = labelled_subscribers(spark, data_dir, end_date)
    tickets = trailing(read_source(spark, data_dir, "complaints"), end_date).where(F.col("msisdn").isNotNull())
    per_key = tickets.groupBy(F.col("msisdn").alias("_k")).agg(
        F.max((F.col("sr_classification") == F.lit(S.TECHNICAL)).cast("int")).alias("_tech"))
    j = subs.join(per_key, F.col("msisdn") == F.col("_k"), "left")
    status = (F.when(F.col("_tech") == 1, F.lit("technical"))
              .when(F.col("_k").isNotNull(), F.lit("other")).otherwise(F.lit("none")))
    return _rates(j.withColumn("complaint_status", status), ["complaint_status"])


def churn_by_drop_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate across deciles of the 2G call-drop ratio.

    Deciles come from exact global positions (see
    :mod:`cxlens.operators.ranking`), not from a single-partition window.
    """
    subs = labelled_subscribers(spark, data_dir).select("msisdn", "churned")
    voice = current_network(read_source(spark, data_dir, "network_voice")).where(
        F.col("call_drop_ratio_2g").isNotNull()).select(F.col("msisdn").alias("_k"), "call_drop_ratio_2g")
    pop = subs.join(voice, F.col("msisdn") == F.col("_k"), "inner").drop("_k")
    ranked = with_positions(pop, [F.col("call_drop_ratio_2g").asc(), F.col("msisdn").asc()])
    decile = (F.lit(1) + F.floor(F.lit(10) * (F.col("_pos") - 1) / F.col("_group_rows"))).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if("churned").alias("churned"),
        F.min("call_drop_ratio_2g").alias("min_drop"),
        F.max("call_drop_ratio_2g").alias("max_drop")).select(
        "decile", "subscribers", "churned", safe_ratio("churned", "subscribers").alias("churn_rate"),
        "min_drop", "max_drop")


def churned_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of churned subscribers by stored segment and line type."""
    subs = labelled_subscribers(spark, data_dir)
    g = subs.groupBy("p_segment", "line_type").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if("churned").alias("churned"),
        F.sum("arpu").alias("total_arpu"),
        F.sum(F.when(F.col("churned"), F.col("arpu"))).alias("churned_arpu"))
    return g.withColumn("churned_share", safe_ratio("churned_arpu", "total_arpu"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

_LABELLED = """(select s.*, exists (select 1 from churn_label c where c.msisdn = s.msisdn
                                     and c.dt = date '2025-05-31') as churned
   from (select distinct * from subscribers where dt = date '2025-05-01') s)"""

CHURN_BY_SUBSCRIPTION_MONTH_SQL = f"""
select cast(date_trunc('month', line_subscription_date) as date) as cohort_month,
       count(*) as subscribers, count(*) filter (where churned) as churned,
       (count(*) filter (where churned)) / count(*) as churn_rate
from {_LABELLED} s group by 1
"""

CHURN_BY_COMPLAINT_STATUS_SQL = f"""
with w as (select * from complaints where dt between date '2025-05-31' and date '2025-06-30'),
st as (
    select s.churned,
           case when exists (select 1 from w where w.msisdn = s.msisdn and w.sr_classification = 'Technical')
                    then 'technical'
                when exists (select 1 from w where w.msisdn = s.msisdn) then 'other'
                else 'none' end as complaint_status
    from {_LABELLED} s
)
select complaint_status, count(*) as subscribers, count(*) filter (where churned) as churned,
       (count(*) filter (where churned)) / count(*) as churn_rate
from st group by 1
"""

CHURN_BY_DROP_DECILE_SQL = f"""
with p as (
    select s.msisdn, s.churned, v.call_drop_ratio_2g
    from {_LABELLED} s
    join (select distinct msisdn, call_drop_ratio_2g from network_voice
          where dt = date '2025-06-30' and call_drop_ratio_2g is not null) v on s.msisdn = v.msisdn
), r as (
    select *, row_number() over (order by call_drop_ratio_2g, msisdn) as pos, count(*) over () as n from p
)
select cast(1 + floor(10 * (pos - 1) / n) as integer) as decile, count(*) as subscribers,
       count(*) filter (where churned) as churned,
       (count(*) filter (where churned)) / count(*) as churn_rate,
       min(call_drop_ratio_2g) as min_drop, max(call_drop_ratio_2g) as max_drop
from r group by 1
"""

CHURNED_REVENUE_BY_SEGMENT_SQL = f"""
select p_segment, line_type, count(*) as subscribers, count(*) filter (where churned) as churned,
       sum(arpu) as total_arpu, sum(arpu) filter (where churned) as churned_arpu,
       case when sum(arpu) <> 0 then (sum(arpu) filter (where churned)) / sum(arpu) end as churned_share
from {_LABELLED} s group by 1, 2
"""
