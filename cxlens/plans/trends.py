"""Monitoring over time: site trends, broken deliveries, complaint surges, and what drives churn and complaints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import kbit_to_gb, safe_ratio, site_id
from cxlens.operators.mart import DATA_MEASURES, SUB_MEASURES, VOICE_MEASURES, of_class
from cxlens.operators.ranking import running_totals
from cxlens.operators.sites import located_sites
from cxlens.operators.snapshots import churned_keys, current_network, current_subscribers, trailing
from cxlens.sources import read_source

HISTORY_MEASURES = ["call_drop_ratio_2g", "data_traffic", "dl_throughput_4g"]


def _snapshot_dates(history: DataFrame) -> DataFrame:
    """(dt, prev_dt, next_dt) of every snapshot date; one row per date, so one task orders them."""
    w = Window.orderBy("dt")
    return history.select("dt").distinct().select(
        "dt", F.lag("dt").over(w).alias("prev_dt"), F.lead("dt").over(w).alias("next_dt"))


def _unpivot(measures: list[str]) -> F.Column:
    """One (measure, value) row for each measure column."""
    return F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))


def site_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network KPIs of each site on every snapshot date, beside the site's values on the date before.

    A line counts at the site where its location history places it on that date.
    """
    history = read_source(spark, data_dir, "network_history")
    lines = history.select("msisdn", "dt", *HISTORY_MEASURES).distinct()
    # each place holds until the line's next one, so a network row matches at most one
    starts = (read_source(spark, data_dir, "location_history").where("valid_from is not null")
              .groupBy(F.col("msisdn").alias("_key"), "valid_from").agg(F.max(site_id()).alias("site_id")))
    places = starts.withColumn("_until", F.lead("valid_from").over(Window.partitionBy("_key").orderBy("valid_from")))
    holds = (F.col("valid_from") <= F.col("dt")) & (F.col("_until").isNull() | (F.col("dt") < F.col("_until")))
    placed = lines.join(places, (F.col("msisdn") == F.col("_key")) & holds, "left")
    kpis = placed.groupBy("site_id", "dt").agg(
        F.count_distinct("msisdn").alias("lines"), F.avg("call_drop_ratio_2g").alias("avg_call_drop_2g"),
        kbit_to_gb(F.sum("data_traffic")).alias("total_data_gb"), F.avg("dl_throughput_4g").alias("avg_dl_throughput_4g"))
    site = Window.partitionBy("site_id").orderBy("dt")
    follows = F.lag("dt").over(site) == F.col("prev_dt")
    values = ["avg_call_drop_2g", "total_data_gb", "avg_dl_throughput_4g"]
    return kpis.join(_snapshot_dates(history).drop("next_dt"), "dt").select(
        "site_id", "dt", "lines", *values, "prev_dt", *[F.when(follows, F.lag(v).over(site)).alias(f"prev_{v}") for v in values])


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each network measure's distribution moved from one snapshot to the next.

    ``max_distance`` is the Kolmogorov-Smirnov distance of the two snapshots'
    values: near 0 for an ordinary month, large after a change of unit or a
    broken delivery.
    """
    history = read_source(spark, data_dir, "network_history")
    counts = (history.select("msisdn", "dt", *HISTORY_MEASURES).distinct().select("dt", _unpivot(HISTORY_MEASURES))
              .groupBy("dt", "measure", "value").agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(0).cast("long")
    # each snapshot is compared twice: with the one before it and with the one after it
    sides = F.inline(F.array(
        F.struct(F.when(F.col("prev_dt").isNotNull(), F.col("dt")).alias("dt"), F.col("prev_dt").alias("prev_dt"),
                 F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next_dt").alias("dt"), F.col("dt").alias("prev_dt"), none.alias("now"), F.col("n").alias("before"))))
    known = F.col("value").isNotNull()
    both = (counts.join(_snapshot_dates(history), "dt").select("measure", "value", sides).where("dt is not null")
            .groupBy("dt", "prev_dt", "measure", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
            .withColumns({"x": F.when(known, F.col("now")).otherwise(0), "y": F.when(known, F.col("before")).otherwise(0)}))
    ranked = running_totals(both, ["dt", "prev_dt", "measure"], "value", ["x", "y"])
    distance = F.abs(safe_ratio(F.col("x_below") + F.col("x"), "x_all") - safe_ratio(F.col("y_below") + F.col("y"), "y_all"))
    return ranked.groupBy("dt", "measure", "prev_dt").agg(
        F.sum("now").alias("lines"), F.sum("before").alias("prev_lines"),
        F.sum(F.col("now") - F.col("x")).alias("_nulls"), F.sum(F.col("before") - F.col("y")).alias("_prev_nulls"),
        F.max(F.when(known, distance)).alias("max_distance")).select(
        "dt", "measure", "prev_dt", "lines", "prev_lines", safe_ratio("_nulls", "lines").alias("null_share"),
        safe_ratio("_prev_nulls", "prev_lines").alias("prev_null_share"), "max_distance")


def site_complaint_surges(spark: SparkSession, data_dir: str, days: int = 28, least: int = 5, sigmas: int = 3) -> DataFrame:
    """Days on which a site has far more technical complainants than on the ``days`` dates before.

    The comparison is made in whole numbers, so a count exactly on the limit is no surge.
    """
    tickets = read_source(spark, data_dir, "complaints")
    complainants = of_class(tickets).where("dt is not null").select("msisdn", "dt").distinct()
    daily = (complainants.join(located_sites(read_source(spark, data_dir, "device_location")), "msisdn")
             .groupBy("site_id", "dt").agg(F.count(F.lit(1)).alias("complainants")))
    # dates without complainants have no row and add nothing to these sums
    recent = Window.partitionBy("site_id").orderBy(F.unix_date("dt")).rangeBetween(-days, -1)
    n = F.col("complainants")
    judged = daily.withColumns({"_sum": F.coalesce(F.sum(n).over(recent), F.lit(0)),
                                "_squares": F.coalesce(F.sum(n * n).over(recent), F.lit(0))})
    spread = days * F.col("_squares") - F.col("_sum") * F.col("_sum")
    above = days * n - F.col("_sum")
    first = tickets.agg(F.min("dt")).scalar()
    return judged.where((n >= least) & (F.datediff("dt", first) >= days) & (above > 0)
                        & (above * above > sigmas * sigmas * spread)).select(
        "site_id", "dt", "complainants", (F.col("_sum") / days).alias("baseline_mean"),
        (F.sqrt(spread) / days).alias("baseline_std"))


def experience_drivers(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """How well each measure tells churned subscribers and technical complainants from the rest.

    ``separation`` is the chance that a subscriber with the outcome has the
    greater value (the area under the ROC curve): 0.5 tells nothing, 0 and 1 part both groups.
    """
    def flagged(keys: DataFrame, name: str) -> DataFrame:
        return keys.select("msisdn", F.lit(True).alias(name))

    measures = SUB_MEASURES + VOICE_MEASURES + DATA_MEASURES
    tickets = of_class(trailing(read_source(spark, data_dir, "complaints"), end_date)).select("msisdn").distinct()
    people = current_subscribers(read_source(spark, data_dir, "subscribers"), end_date).select("msisdn", *SUB_MEASURES)
    for table, columns in (("network_voice", VOICE_MEASURES), ("network_data", DATA_MEASURES)):
        people = people.join(current_network(read_source(spark, data_dir, table), end_date).select("msisdn", *columns), "msisdn", "left")
    people = (people.join(flagged(churned_keys(read_source(spark, data_dir, "churn_label"), end_date), "churned"), "msisdn", "left")
              .join(flagged(tickets, "technical_complaint"), "msisdn", "left"))
    outcomes = ["churned", "technical_complaint"]
    counts = (people.select(*outcomes, _unpivot(measures)).where("value is not null").groupBy("measure", "value")
              .agg(F.count(F.lit(1)).alias("n"), *[F.count(o).alias(o) for o in outcomes]))
    split = counts.select("measure", "value", F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).alias("having"), (F.col("n") - F.col(o)).alias("lacking")) for o in outcomes])))
    ranked = running_totals(split, ["outcome", "measure"], "value", ["having", "lacking"])
    wins = F.col("having") * (F.col("lacking_below") + F.col("lacking") / 2)
    found = ranked.groupBy("outcome", "measure").agg(
        F.sum("having").alias("with"), F.sum("lacking").alias("without"), F.sum(F.col("value") * F.col("having")).alias("_with"),
        F.sum(F.col("value") * F.col("lacking")).alias("_without"), F.sum(wins).alias("_wins"))
    every = spark.createDataFrame([(o, m) for o in outcomes for m in measures], "outcome string, measure string")
    return every.join(found, ["outcome", "measure"], "left").select(
        "outcome", "measure", F.coalesce("with", F.lit(0)).alias("subscribers_with"),
        F.coalesce("without", F.lit(0)).alias("subscribers_without"), safe_ratio("_with", "with").alias("mean_with"),
        safe_ratio("_without", "without").alias("mean_without"),
        safe_ratio("_wins", F.col("with").cast("double") * F.col("without")).alias("separation"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

SITE_KPI_TREND_SQL = """
with placed as (
    select n.*, coalesce(l.h09toh16_site, l.h17toh00_site, l.h01toh08_site) as site_id
    from (select distinct * from network_history) n
    asof left join (select distinct * from location_history) l on n.msisdn = l.msisdn and n.dt >= l.valid_from),
k as (select site_id, dt, count(distinct msisdn) as lines, avg(call_drop_ratio_2g) as drops,
             sum(data_traffic) / 8388608 as gb, avg(dl_throughput_4g) as speed from placed group by 1, 2),
d as (select dt, (select max(p.dt) from network_history p where p.dt < h.dt) as prev_dt
      from (select distinct dt from network_history) h)
select k.site_id, k.dt, k.lines, k.drops as avg_call_drop_2g, k.gb as total_data_gb, k.speed as avg_dl_throughput_4g,
       d.prev_dt, p.drops as prev_avg_call_drop_2g, p.gb as prev_total_data_gb, p.speed as prev_avg_dl_throughput_4g
from k join d on k.dt = d.dt left join k p on p.dt = d.prev_dt and p.site_id is not distinct from k.site_id
"""

SITE_COMPLAINT_SURGES_SQL = """
with t as (
    select l.site_id, c.dt, count(distinct c.msisdn) as n
    from complaints c join (select msisdn, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id
                            from device_location) l on c.msisdn = l.msisdn
    where c.sr_classification = 'Technical' and l.site_id is not null group by 1, 2),
days as (select unnest(generate_series(min(dt), max(dt), interval 1 day))::date as dt from complaints),
filled as (select s.site_id, days.dt, coalesce(t.n, 0) as n
           from (select distinct site_id from t) s cross join days left join t on t.site_id = s.site_id and t.dt = days.dt),
b as (select *, avg(n) over w as m, stddev_pop(n) over w as s, count(*) over w as k from filled
      window w as (partition by site_id order by dt rows between 28 preceding and 1 preceding))
select site_id, dt, n as complainants, m as baseline_mean, s as baseline_std
from b where k = 28 and n >= 5 and n > m + 3 * s + 1e-9
"""
