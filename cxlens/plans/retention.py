"""What comes before churn: tenure, sequences of tickets, and combinations of attributes."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import safe_ratio, tenure_bucket, tenure_days
from cxlens.operators.complaints import deduplicate
from cxlens.operators.cube import by_subset, uses
from cxlens.operators.mart import of_class
from cxlens.operators.places import stays
from cxlens.operators.snapshots import churned_keys, current_subscribers, trailing
from cxlens.sources import read_source

PROFILE = ["line_type", "screen_type", "p_segment", "tenure_bucket", "site_id", "technical_complaint"]


def _lines(spark: SparkSession, data_dir: str, end_date: dt.date) -> DataFrame:
    """The subscribers of the base snapshot, with ``churned``: 1 or 0."""
    churned = churned_keys(read_source(spark, data_dir, "churn_label"), end_date).withColumn("churned", F.lit(1))
    return (current_subscribers(read_source(spark, data_dir, "subscribers"), end_date).join(churned, "msisdn", "left")
            .withColumn("churned", F.coalesce("churned", F.lit(0))))


def _with_lift(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the churn rate, and its ratio to that of all lines."""
    rate = safe_ratio("churned", "lines")
    overall = lines.agg(F.avg("churned")).scalar()
    return counts.withColumns({"churn_rate": rate, "lift": safe_ratio(rate, overall)})


def churn_survival(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """The share of lines still active at each tenure, by the product-limit estimate.

    Lines are watched from the base snapshot to the churn run; those still active
    then count for as long as they were seen.  Lines are added up by tenure first, so
    the windows hold one row for each segment and tenure.
    """
    first, last = S.base_date(end_date), S.churn_date(end_date)
    watched = (last - first).days
    known = _lines(spark, data_dir, end_date).withColumn("tenure", tenure_days()).where("tenure >= 0")
    by_tenure = known.groupBy("p_segment", "tenure").agg(F.count(F.lit(1)).alias("lines"), F.sum("churned").alias("churned"))
    segment = Window.partitionBy("p_segment").orderBy("tenure")
    # who churns after so many days was watched together with all that reached this tenure since the snapshot
    at_risk = F.sum("lines").over(segment.rangeBetween(0, watched - 1))
    events = by_tenure.withColumn("at_risk", at_risk).where("churned > 0")
    return events.select("p_segment", (F.col("tenure") + watched).alias("tenure_days"), "at_risk", "churned",
                         F.product(1 - F.col("churned") / F.col("at_risk")).over(segment).alias("survival"))


def churn_ticket_paths(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Sequences of up to three tickets, other tickets between them allowed, and the churn of lines that had them.

    A line has the path a > b > c if a ticket b lies after its first a, and its last c
    after that b.  So each line needs only its first and last ticket of each class, and the
    first b after the first a: minima and maxima, which Spark combines before the shuffle.
    """
    classes = S.COMPLAINT_CLASSES
    tickets = deduplicate(read_source(spark, data_dir, "complaints").where(
        (F.col("dt") < F.lit(S.churn_date(end_date))) & F.col("sr_classification").isin(classes) & F.col("msisdn").isNotNull()),
        "msisdn", "sr_classification", "opened_at").select("msisdn", "sr_classification", F.struct("opened_at", "ticket_id").alias("at"))

    def of(i: int) -> Column:
        return F.col("sr_classification") == classes[i]

    every = range(len(classes))
    ends = tickets.groupBy("msisdn").agg(*[F.min(F.when(of(i), F.col("at"))).alias(f"first_{i}") for i in every],
                                         *[F.max(F.when(of(i), F.col("at"))).alias(f"last_{i}") for i in every])
    firsts = ends.select("msisdn", *[f"first_{i}" for i in every])
    seconds = tickets.join(firsts, "msisdn").groupBy("msisdn").agg(
        *[F.min(F.when(of(j) & (F.col("at") > F.col(f"first_{i}")), F.col("at"))).alias(f"then_{i}_{j}") for i in every for j in every])

    def path(*steps: int) -> Column:
        name = F.lit(" > ".join(classes[i] for i in steps))
        found = F.col("first_{}".format(*steps) if len(steps) == 1 else "then_{}_{}".format(*steps)).isNotNull()
        return F.when(found if len(steps) < 3 else F.col("then_{}_{}".format(*steps)) < F.col(f"last_{steps[2]}"), name)

    paths = F.array_compact(F.array(*[path(*steps) for n in (1, 2, 3) for steps in product(every, repeat=n)]))
    lines = _lines(spark, data_dir, end_date).select("msisdn", "churned")
    followed = lines.join(ends, "msisdn").join(seconds, "msisdn").select("churned", F.explode(paths).alias("path"))
    counts = followed.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.sum("churned").alias("churned"))
    return _with_lift(counts, lines)


def churn_profiles(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE, least_share: str = "0.05") -> DataFrame:
    """Combinations of attributes that at least ``least_share`` (a decimal) of all churned lines have.

    Lines are added up by all attributes before the combinations are made.
    """
    sites = stays(read_source(spark, data_dir, "location_history").where(F.col("valid_from") <= F.lit(end_date)))
    technical = of_class(trailing(read_source(spark, data_dir, "complaints"), end_date)).select("msisdn").distinct()
    lines = (_lines(spark, data_dir, end_date).withColumn("tenure_bucket", tenure_bucket(tenure_days()))
             .join(sites.where("until is null").select("msisdn", "site_id"), "msisdn", "left")
             .join(technical.withColumn("technical_complaint", F.lit(True)), "msisdn", "left")
             .withColumn("technical_complaint", F.coalesce("technical_complaint", F.lit(False))))
    groups = lines.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("lines"), F.sum("churned").alias("churned"))
    known = [~uses(i) | F.col(a).isNotNull() for i, a in enumerate(PROFILE)]
    combined = by_subset(groups, PROFILE).where("subset > 0")
    for condition in known:
        combined = combined.where(condition)
    counts = combined.groupBy("subset", *PROFILE).agg(F.sum("lines").alias("lines"), F.sum("churned").alias("churned")).drop("subset")
    least = lines.agg(F.sum("churned")).scalar().cast("decimal(20)") * F.lit(least_share).cast("decimal(10,9)")
    return _with_lift(counts.where((F.col("churned") > 0) & (F.col("churned") >= least)), lines)


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

_LINES = """
l as (select distinct s.*, msisdn in (select msisdn from churn_label where dt = date '2025-05-31') as gone
      from subscribers s where dt = date '2025-05-01')"""

CHURN_SURVIVAL_SQL = f"""
with {_LINES},
t as (select p_segment, dt - line_subscription_date as age, gone from l where line_subscription_date <= dt),
e as (select p_segment, age + 30 as tenure_days, count(*) as churned from t where gone group by 1, 2),
r as (select e.*, (select count(*) from t where t.p_segment is not distinct from e.p_segment and t.age < e.tenure_days
                   and t.age + 30 >= e.tenure_days) as at_risk from e)
select p_segment, tenure_days::int as tenure_days, at_risk, churned,
       (select product(1 - p.churned / p.at_risk) from r p where p.p_segment is not distinct from r.p_segment
        and p.tenure_days <= r.tenure_days) as survival
from r
"""

CHURN_TICKET_PATHS_SQL = f"""
with {_LINES},
t as (select distinct msisdn, ticket_id, opened_at, sr_classification as c from complaints
      where dt < date '2025-05-31' and sr_classification in ('Technical', 'Billing', 'Other')),
n as (select *, row_number() over (partition by msisdn order by opened_at, ticket_id) as k from t where msisdn in (select msisdn from l)),
p as (select distinct msisdn, c as path from n
      union select distinct a.msisdn, a.c || ' > ' || b.c from n a join n b on a.msisdn = b.msisdn and a.k < b.k
      union select distinct a.msisdn, a.c || ' > ' || b.c || ' > ' || d.c
            from (select msisdn, c, min(k) as k from n group by 1, 2) a join n b on a.msisdn = b.msisdn and a.k < b.k
            join (select msisdn, c, max(k) as k from n group by 1, 2) d on d.msisdn = b.msisdn and b.k < d.k),
r as (select path, count(*) as lines, count(*) filter (gone) as churned from p join l on p.msisdn = l.msisdn group by 1)
select path, lines, churned, churned / lines as churn_rate,
       churned / lines / nullif((select avg(gone::int) from l), 0) as lift from r
"""

CHURN_PROFILES_SQL = f"""
with {_LINES},
h as (select msisdn, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id from location_history
      where valid_from <= date '2025-06-30' qualify row_number() over (partition by msisdn order by valid_from desc) = 1),
a as (select gone, line_type, screen_type, p_segment, site_id,
             case when dt - line_subscription_date <= 30 then 'Less than 1 Month' when dt - line_subscription_date <= 60 then 'Less than 2 Months'
                  when dt - line_subscription_date <= 90 then 'Less than 3 Months'
                  when dt - line_subscription_date <= 180 then 'Less than 6 Months' else 'Greater than 6 Months' end as tenure_bucket,
             l.msisdn in (select msisdn from complaints where sr_classification = 'Technical' and msisdn is not null
                          and dt between date '2025-05-31' and date '2025-06-30') as technical_complaint
      from l left join h on l.msisdn = h.msisdn),
g as (select line_type, screen_type, p_segment, tenure_bucket, site_id, technical_complaint, count(*) as lines, count(*) filter (gone) as churned,
             grouping(line_type) as g1, grouping(screen_type) as g2, grouping(p_segment) as g3, grouping(site_id) as g4,
             grouping(line_type, screen_type, p_segment, tenure_bucket, site_id, technical_complaint) as g
      from a group by cube (line_type, screen_type, p_segment, tenure_bucket, site_id, technical_complaint))
select line_type, screen_type, p_segment, tenure_bucket, site_id, technical_complaint, lines, churned, churned / lines as churn_rate,
       churned / lines / nullif((select avg(gone::int) from a), 0) as lift
from g where g < 63 and churned > 0 and churned * 20 >= (select count(*) from a where gone)
  and (g1 = 1 or line_type is not null) and (g2 = 1 or screen_type is not null) and (g3 = 1 or p_segment is not null)
  and (g4 = 1 or site_id is not null)
"""
