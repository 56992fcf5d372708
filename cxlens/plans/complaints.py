"""Complaint-log jobs: windows, deduplication, daily trends, gaps, episodes, top keys, lateness, notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators import complaints as C
from cxlens.operators.snapshots import current_subscribers, trailing
from cxlens.sources import read_source

TICKET_COLUMNS = ["ticket_id", "msisdn", "dt", "sr_classification", "opened_at", "ingested_at", "note"]


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "complaints")


def complaints_in_window(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE,
                         days: int = S.COMPLAINT_WINDOW_DAYS) -> DataFrame:
    """Every ticket row of the trailing window ending at ``end_date`` (both ends inclusive)."""
    return trailing(_tickets(spark, data_dir), end_date, days)


def complaints_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket_id with its stored columns."""
    return C.deduplicate(_tickets(spark, data_dir)).select(*TICKET_COLUMNS)


def complaints_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets and complainants per date and stored class."""
    return C.counts_by(_tickets(spark, data_dir), ["dt", "sr_classification"])


def technical_tickets_7day_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily technical ticket counts over the whole date range, with a trailing 7-day mean.

    The per-date table has one row per calendar day, so its ordered window
    is small whatever the ticket volume.
    """
    t = _tickets(spark, data_dir)
    daily = (C.deduplicate(t.where(C.is_technical()), "dt").groupBy("dt")
             .agg(F.count(F.lit(1)).alias("technical_tickets")))
    days = t.agg(F.explode(F.sequence(F.min("dt"), F.max("dt"))).alias("dt"))
    filled = days.join(daily, "dt", "left").select(
        "dt", F.coalesce(F.col("technical_tickets"), F.lit(0)).cast("long").alias("technical_tickets"))
    w = Window.orderBy("dt").rowsBetween(-6, Window.currentRow)
    return filled.select("dt", "technical_tickets", F.avg("technical_tickets").over(w).alias("avg_7d"))


def repeat_complainants(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Keys with two or more technical tickets in the complaint window."""
    t = trailing(_tickets(spark, data_dir), end_date).where(C.is_technical() & F.col("msisdn").isNotNull())
    per_ticket = t.groupBy("msisdn", "ticket_id").agg(F.min("opened_at").alias("opened_at"))
    per_key = per_ticket.groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min("opened_at").alias("first_opened"),
        F.max("opened_at").alias("last_opened")).where(F.col("tickets") >= 2)
    subs = (read_source(spark, data_dir, "subscribers").select(F.col("msisdn").alias("_k"))
            .distinct().withColumn("_sub", F.lit(True)))
    return per_key.join(subs, F.col("msisdn") == F.col("_k"), "left").select(
        "msisdn", "tickets", "first_opened", "last_opened",
        F.coalesce(F.col("_sub"), F.lit(False)).alias("is_subscriber"))


def ticket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the same key's previous ticket, for every ticket."""
    g = C.gaps(_tickets(spark, data_dir))
    return g.select("msisdn", "ticket_id", "opened_at",
                    F.col("_prev_tie").alias("prev_ticket_id"),
                    (C.micros_between("_prev_time", "opened_at") / F.lit(C.MICROS_PER_HOUR)).alias("gap_hours"))


def complaint_episodes(spark: SparkSession, data_dir: str, quiet_hours: float = 72.0) -> DataFrame:
    """Each key's tickets grouped into episodes separated by quiet gaps over ``quiet_hours``."""
    return C.episodes(_tickets(spark, data_dir), quiet_hours)


def top_complainants(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most distinct tickets and their share of all tickets."""
    t = C.deduplicate(_tickets(spark, data_dir), "msisdn")
    per_key = t.groupBy("msisdn").agg(F.count(F.lit(1)).alias("tickets"), F.count("msisdn").alias("_known"))
    # the total is a scalar subquery over the same counts, so the log is deduplicated once
    total = per_key.agg(F.sum("tickets")).scalar()
    order = [F.col("tickets").desc(), F.col("msisdn").asc()]
    # a condition on the counts leaves the shared deduplication as it is
    top = per_key.where(F.col("_known") > 0).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "msisdn", "tickets",
                      (F.col("tickets") / total).alias("share"))


def approx_heavy_complainants(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of all distinct tickets with non-null keys.

    Counts come from a map-side combined aggregation (one row per key and
    partition crosses the shuffle), so they are exact and every key at or
    above the support is reported.
    """
    t = C.deduplicate(_tickets(spark, data_dir), "msisdn").where(F.col("msisdn").isNotNull())
    per_key = t.groupBy("msisdn").agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.sum("_n")).scalar()
    return (per_key.where(F.col("_n") >= F.lit(support) * total)
            .select("msisdn", F.col("_n").cast("double").alias("estimated_tickets")))


def ticket_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets by ISO weekday and hour of opening."""
    t = C.deduplicate(_tickets(spark, data_dir), "opened_at", "sr_classification")
    return t.groupBy((F.weekday("opened_at") + 1).cast("int").alias("weekday"),
                     F.hour("opened_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(C.is_technical()).alias("technical_tickets"))


def late_ticket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late ticket rows arrive per ticket date (strict thresholds)."""
    t = C.deduplicate(_tickets(spark, data_dir), "dt", "opened_at", "ingested_at").withColumn(
        "_delay", C.micros_between("opened_at", "ingested_at"))
    h = int(C.MICROS_PER_HOUR)
    return t.groupBy("dt").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("_delay") > h).alias("late_1h"),
        F.count_if(F.col("_delay") > 24 * h).alias("late_24h"),
        F.count_if(F.col("_delay") > 48 * h).alias("late_48h"),
        (F.max("_delay") / F.lit(C.MICROS_PER_HOUR)).alias("max_delay_hours"))


def tickets_by_segment(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Tickets and complainants by the complainant's device, segment and ticket class.

    Tickets are reduced to one row per (key, class) before the join with
    the subscriber base, so the skewed key joins as a handful of rows.
    """
    t = C.deduplicate(_tickets(spark, data_dir), "msisdn", "sr_classification")
    per_key = t.groupBy("msisdn", "sr_classification").agg(F.count(F.lit(1)).alias("_tickets"))
    subs = current_subscribers(read_source(spark, data_dir, "subscribers"), end_date).select(
        F.col("msisdn").alias("_k"), "screen_type", "p_segment")
    j = per_key.join(subs, F.col("msisdn") == F.col("_k"), "left")
    return j.groupBy("screen_type", "p_segment", "sr_classification").agg(
        F.sum("_tickets").alias("tickets"), F.count("msisdn").alias("complainants"))


# Java's Unicode character classes: \s matches every Unicode white space.
_WHITE_SPACE_RUN = r"(?U)\s+"


def note_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies in ticket notes: tickets containing each token and total occurrences."""
    t = C.deduplicate(_tickets(spark, data_dir), "note").where(F.col("note").isNotNull())
    tokens = t.select("ticket_id", F.explode(F.split(F.col("note"), _WHITE_SPACE_RUN)).alias("token")).where(
        F.col("token") != "")
    per_ticket = tokens.groupBy("ticket_id", F.lower("token").alias("token")).agg(
        F.count(F.lit(1)).alias("_occ"))
    return per_ticket.groupBy("token").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("_occ").alias("occurrences"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

_DEDUP = "(select * from complaints qualify row_number() over (partition by ticket_id) = 1)"

COMPLAINTS_IN_WINDOW_SQL = """
select * from complaints where dt between date '2025-05-31' and date '2025-06-30'
"""

COMPLAINTS_DEDUPLICATED_SQL = f"""
select ticket_id, msisdn, dt, sr_classification, opened_at, ingested_at, note from {_DEDUP} c
"""

COMPLAINTS_DAILY_SQL = """
select dt, sr_classification, count(distinct ticket_id) as tickets, count(distinct msisdn) as complainants
from complaints group by dt, sr_classification
"""

TECHNICAL_TICKETS_7DAY_AVG_SQL = """
with days as (
    select cast(d as date) as dt
    from (select min(dt) as lo, max(dt) as hi from complaints) r,
         generate_series(r.lo, r.hi, interval 1 day) g(d)
), daily as (
    select dt, count(distinct ticket_id) as n from complaints where sr_classification = 'Technical' group by dt
), filled as (
    select days.dt, coalesce(daily.n, 0) as technical_tickets from days left join daily on days.dt = daily.dt
)
select dt, cast(technical_tickets as bigint) as technical_tickets,
       avg(technical_tickets) over (order by dt rows between 6 preceding and current row) as avg_7d
from filled
"""

REPEAT_COMPLAINANTS_SQL = """
select msisdn, count(distinct ticket_id) as tickets, min(opened_at) as first_opened,
       max(opened_at) as last_opened,
       exists (select 1 from subscribers s where s.msisdn = c.msisdn) as is_subscriber
from complaints c
where sr_classification = 'Technical' and msisdn is not null
  and dt between date '2025-05-31' and date '2025-06-30'
group by msisdn having count(distinct ticket_id) >= 2
"""

TICKET_GAPS_SQL = f"""
select msisdn, ticket_id, opened_at,
       lag(ticket_id) over w as prev_ticket_id,
       (epoch_us(opened_at) - epoch_us(lag(opened_at) over w)) / 3600000000.0 as gap_hours
from {_DEDUP} c where msisdn is not null
window w as (partition by msisdn order by opened_at, ticket_id)
"""

COMPLAINT_EPISODES_SQL = f"""
with t as (
    select msisdn, ticket_id, opened_at, sr_classification,
           lag(opened_at) over (partition by msisdn order by opened_at, ticket_id) as prev
    from {_DEDUP} c where msisdn is not null
), f as (
    select *, sum(case when prev is null or epoch_us(opened_at) - epoch_us(prev) > 72 * 3600000000
                       then 1 else 0 end)
              over (partition by msisdn order by opened_at, ticket_id
                    rows between unbounded preceding and current row) as ep
    from t
)
select msisdn, min(opened_at) as episode_start, max(opened_at) as episode_end, count(*) as tickets,
       count(*) filter (where sr_classification = 'Technical') as technical_tickets
from f group by msisdn, ep
"""

TOP_COMPLAINANTS_SQL = """
with k as (
    select msisdn, count(distinct ticket_id) as tickets from complaints where msisdn is not null group by msisdn
)
select cast(row_number() over (order by tickets desc, msisdn) as integer) as rank, msisdn, tickets,
       tickets / (select count(distinct ticket_id) from complaints) as share
from k order by tickets desc, msisdn limit 20
"""

TICKET_HOUR_PROFILE_SQL = f"""
select cast(isodow(opened_at) as integer) as weekday, cast(hour(opened_at) as integer) as hour,
       count(*) as tickets, count(*) filter (where sr_classification = 'Technical') as technical_tickets
from {_DEDUP} c group by 1, 2
"""

LATE_TICKET_REPORT_SQL = f"""
select dt, count(*) as tickets,
       count(*) filter (where epoch_us(ingested_at) - epoch_us(opened_at) > 3600000000) as late_1h,
       count(*) filter (where epoch_us(ingested_at) - epoch_us(opened_at) > 24 * 3600000000) as late_24h,
       count(*) filter (where epoch_us(ingested_at) - epoch_us(opened_at) > 48 * 3600000000) as late_48h,
       max(epoch_us(ingested_at) - epoch_us(opened_at)) / 3600000000.0 as max_delay_hours
from {_DEDUP} c group by dt
"""

TICKETS_BY_SEGMENT_SQL = """
with s as (select distinct msisdn, screen_type, p_segment from subscribers where dt = date '2025-05-01')
select s.screen_type, s.p_segment, c.sr_classification,
       count(distinct c.ticket_id) as tickets, count(distinct c.msisdn) as complainants
from complaints c left join s on c.msisdn = s.msisdn
group by 1, 2, 3
"""

APPROX_HEAVY_COMPLAINANTS_SQL = """
with t as (select distinct ticket_id, msisdn from complaints where msisdn is not null),
     k as (select msisdn, count(*) as n from t group by msisdn)
select msisdn, cast(n as double) as estimated_tickets from k
where n >= 0.01 * (select count(*) from t)
"""

# Java's Unicode white space (the Spark split pattern) as an RE2 class for DuckDB.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

NOTE_TERM_FREQUENCY_SQL = f"""
with t as (select note, ticket_id from complaints where note is not null
           qualify row_number() over (partition by ticket_id) = 1),
tok as (select ticket_id, lower(unnest(regexp_split_to_array(note, '{_WS}'))) as token from t)
select token, count(distinct ticket_id) as tickets, count(*) as occurrences from tok where token <> '' group by token
"""
