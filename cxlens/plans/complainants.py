"""Distinct complainants, which can't be added up: for every combination of dimensions, and across weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators.complaints import deduplicate
from cxlens.operators.cube import by_subset, mark_firsts, uses
from cxlens.operators.mart import of_class
from cxlens.operators.places import stays
from cxlens.operators.snapshots import current_subscribers
from cxlens.sources import read_source
from cxlens.sources.catalog import replace_table

CUBE_DIMS = ["month", "sr_classification", "site_id", "screen_type", "p_segment"]

#: Binary logarithm of the number of keys that a summary keeps.  With up to 65,536 complainants
#: results are exact; beyond, the standard error is 0.4 % of the complainants of both date ranges.
SKETCH_SIZE = 16


def complainant_cube(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Distinct complainants and tickets for each of the 32 subsets of month, class, site, device and segment.

    A ticket belongs to the site at which its line was on the ticket's date.
    Tickets are first added up for each line and combination.  Each such row is marked
    with the subsets in which it is the first of its line, so that from there on
    complainants add up like tickets: lines are merged before rows are copied
    for the subsets, and the copies are made where their site's rows are.
    """
    tickets = deduplicate(read_source(spark, data_dir, "complaints").where("msisdn is not null"), "msisdn", "dt", "sr_classification")
    daily = tickets.groupBy("msisdn", "dt", "sr_classification").agg(F.count(F.lit(1)).alias("tickets"))
    places = stays(read_source(spark, data_dir, "location_history")).withColumnRenamed("msisdn", "_key")
    there = (F.col("msisdn") == F.col("_key")) & (F.col("dt") >= F.col("since")) & (F.col("until").isNull() | (F.col("dt") < F.col("until")))
    people = current_subscribers(read_source(spark, data_dir, "subscribers"), end_date).select("msisdn", "screen_type", "p_segment")
    placed = daily.join(places, there, "left").withColumn("month", F.trunc("dt", "month"))
    # device and segment are the same in all rows of a line
    own = CUBE_DIMS[:3]
    per_line = mark_firsts(placed.groupBy("msisdn", *own).agg(F.sum("tickets").alias("tickets")), "msisdn", own)
    merged = per_line.join(people, "msisdn", "left").groupBy(*CUBE_DIMS, "firsts").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tickets").alias("tickets"))
    first = F.getbit("firsts", F.col("subset").bitwiseAND(7))
    counts = by_subset(merged.repartition("site_id"), CUBE_DIMS).groupBy("subset", *CUBE_DIMS).agg(
        F.sum(F.col("lines") * first).alias("complainants"), F.sum("tickets").alias("tickets"))
    names = F.concat_ws(",", *[F.when(uses(i), F.lit(d)) for i, d in enumerate(CUBE_DIMS)])
    return counts.select(names.alias("dimensions"), *CUBE_DIMS, "complainants", "tickets")


def daily_summaries(tickets: DataFrame, value: str = S.TECHNICAL) -> DataFrame:
    """(dt, complainants): for each date a sketch of the keys with a ticket of one class, at most 512 KB each."""
    keys = of_class(tickets, value).where("msisdn is not null and dt is not null")
    return keys.groupBy("dt").agg(F.theta_sketch_agg("msisdn", SKETCH_SIZE).alias("complainants"))


def shared_complainants(periods: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to each pair of periods the complainants of either, and of both.

    ``periods`` has a sketch ``complainants`` for each ``period``; ``pairs`` has ``period`` and ``later``.
    """
    both = (pairs.join(periods.withColumnRenamed("complainants", "_a"), "period")
            .join(periods.select(F.col("period").alias("later"), F.col("complainants").alias("_b")), "later"))

    def estimate(of_both) -> Column:
        return F.theta_sketch_estimate(of_both).cast("double")

    return both.select("period", "later", estimate(F.theta_union("_a", "_b", SKETCH_SIZE)).alias("estimated_complainants"),
                       estimate(F.theta_intersection("_a", "_b")).alias("estimated_returning"))


def returning_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many technical complainants of one week complain in another, from stored daily summaries alone."""
    summaries = replace_table(spark, daily_summaries(read_source(spark, data_dir, "complaints")), "marts", "daily_complainants")
    weeks = summaries.groupBy(F.date_trunc("week", "dt").cast("date").alias("period")).agg(
        F.theta_union_agg("complainants", SKETCH_SIZE).alias("complainants"))
    last = summaries.agg(F.max("dt")).scalar()
    later = F.sequence(F.date_add("period", 7), F.greatest(last, F.date_add("period", 7)), F.make_dt_interval(days=F.lit(7)))
    pairs = weeks.select("period", F.explode(later).alias("later"))
    return shared_complainants(weeks, pairs).withColumnsRenamed({"period": "week_start", "later": "later_week_start"})


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.  That of the weeks counts exactly.

COMPLAINANT_CUBE_SQL = """
with t as (select distinct ticket_id, msisdn, dt, sr_classification from complaints where msisdn is not null),
l as (select distinct msisdn, valid_from, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id from location_history),
s as (select distinct msisdn, screen_type, p_segment from subscribers where dt = date '2025-05-01'),
j as (select t.ticket_id, t.msisdn, date_trunc('month', t.dt)::date as month, t.sr_classification, l.site_id, s.screen_type, s.p_segment
      from t asof left join l on t.msisdn = l.msisdn and t.dt >= l.valid_from left join s on t.msisdn = s.msisdn)
select concat_ws(',', case when grouping(month) = 0 then 'month' end, case when grouping(sr_classification) = 0 then 'sr_classification' end,
                 case when grouping(site_id) = 0 then 'site_id' end, case when grouping(screen_type) = 0 then 'screen_type' end,
                 case when grouping(p_segment) = 0 then 'p_segment' end) as dimensions,
       month, sr_classification, site_id, screen_type, p_segment,
       count(distinct msisdn) as complainants, count(distinct ticket_id) as tickets
from j group by cube (month, sr_classification, site_id, screen_type, p_segment)
"""

RETURNING_COMPLAINANTS_SQL = """
with w as (select distinct date_trunc('week', dt)::date as week, msisdn from complaints
           where sr_classification = 'Technical' and msisdn is not null),
n as (select week, count(*) as n from w group by 1),
b as (select a.week, b.week as later, count(*) as n from w a join w b on a.msisdn = b.msisdn and a.week < b.week group by 1, 2)
select a.week as week_start, c.week as later_week_start, (a.n + c.n - coalesce(b.n, 0))::double as estimated_complainants,
       coalesce(b.n, 0)::double as estimated_returning
from n a join n c on a.week < c.week left join b on b.week = a.week and b.later = c.week
"""
