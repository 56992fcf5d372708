"""Sites over time: the most lines at once, and lasting changes of their complaints."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators.mart import of_class
from cxlens.operators.places import stays
from cxlens.operators.sites import located_sites
from cxlens.sources import read_source

#: Costs that differ by less are equal.
EQUAL = 1e-9


def site_peak_lines(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """The largest number of lines that each site served on one day, and the lines at the end date.

    Only days on which a line comes or goes are looked at: arrivals and departures
    are added up by site and day, and their running sum holds until the next such day.
    """
    periods = stays(read_source(spark, data_dir, "location_history")).where("site_id is not null")
    changes = F.inline(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"))))
    daily = (periods.select("site_id", changes).where(F.col("day") <= F.lit(end_date))
             .groupBy("site_id", "day").agg(F.sum("change").alias("change")))
    site = Window.partitionBy("site_id").orderBy("day")
    levels = daily.select("site_id", "day", F.sum("change").over(site).alias("lines"),
                          F.datediff(F.lead("day", 1, end_date + dt.timedelta(days=1)).over(site), "day").alias("days"))
    # of all days with one level, the first and their number; the largest level wins
    per_level = levels.groupBy("site_id", "lines").agg(F.min("day").alias("peak_from"), F.sum("days").alias("peak_days"),
                                                       F.max("day").alias("_last"))
    top = F.max(F.struct("lines", "peak_from", "peak_days")).alias("top")
    return per_level.groupBy("site_id").agg(top, F.max_by("lines", "_last").alias("end_lines")).select(
        "site_id", F.col("top.lines").alias("peak_lines"), "top.peak_from", "top.peak_days", "end_lines")


def stretches(counts: np.ndarray, penalty: float) -> list[int]:
    """Where to divide daily counts, so that each stretch has a level of its own.

    A stretch costs -2 * S * ln(S / L) for S in L days, and ``penalty`` if it isn't
    the first.  Returns the first day of each stretch in the cheapest division; among
    equal ones, that with the fewest stretches and then the earliest days.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)])
    # for the days from i on: cost, number and end of the first stretch of the best division
    cost, number, end = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        total = sums[ends] - sums[i]
        own = -2 * total * np.log(np.maximum(total, 1) / (ends - i))
        all_costs = np.where(total > 0, own, 0) + cost[ends] + np.where(ends < n, penalty, 0)
        best = np.flatnonzero(all_costs <= all_costs.min() + EQUAL)
        best = best[np.argmin(number[ends[best]])]  # the first one, so the earliest end
        cost[i], number[i], end[i] = all_costs[best], number[ends[best]] + 1, ends[best]
    found, at = [], 0
    while at < n:
        found.append(at)
        at = end[at]
    return found


def _shifts(days: pd.Series, found: pd.Series, length: pd.Series) -> pd.Series:
    """For each site, (day, mean before, mean from then on) of each stretch after the first."""
    out = []
    for at, complainants, n in zip(days, found, length):
        counts = np.zeros(n, np.int64)
        counts[np.asarray(at)] = complainants
        starts = stretches(counts, 3 * np.log(n))
        means = [float(part.mean()) for part in np.split(counts, starts[1:])]
        out.append([{"at": int(s), "before": a, "after": b} for s, a, b in zip(starts[1:], means, means[1:])])
    return pd.Series(out, dtype=object)


def site_complaint_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates from which a site's daily technical complainants stay at a new level.

    One row a site with its counts by date goes to Python, as many numbers as there are dates.
    """
    tickets = read_source(spark, data_dir, "complaints")
    complainants = of_class(tickets).where("msisdn is not null and dt is not null").select("msisdn", "dt").distinct()
    daily = (complainants.join(located_sites(read_source(spark, data_dir, "device_location")), "msisdn")
             .groupBy("site_id", "dt").agg(F.count(F.lit(1)).alias("n")))
    first, last = tickets.agg(F.min("dt")).scalar(), tickets.agg(F.max("dt")).scalar()
    numbered = daily.select("site_id", F.datediff("dt", first).alias("day"), "n")
    series = numbered.groupBy("site_id").agg(F.array_sort(F.collect_list(F.struct("day", "n"))).alias("s"))
    shifts = F.pandas_udf(_shifts, "array<struct<at int, before double, after double>>")
    found = series.select("site_id", F.inline(shifts("s.day", "s.n", F.datediff(last, first) + 1)))
    return found.select("site_id", F.date_add(first, "at").alias("dt"), F.col("before").alias("level_before"), F.col("after").alias("level_after"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names), day by day; the tests check the job above against it.

SITE_PEAK_LINES_SQL = """
with p as (select distinct msisdn, valid_from, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id from location_history),
q as (select *, lead(valid_from) over (partition by msisdn order by valid_from) as until from p),
d as (select unnest(generate_series((select min(valid_from) from p), date '2025-06-30', interval 1 day))::date as day),
n as (select site_id, day, count(*) as lines from q join d on day >= valid_from and (until is null or day < until)
      where site_id is not null group by 1, 2),
m as (select *, max(lines) over (partition by site_id) as peak from n)
select site_id, max(peak) as peak_lines, min(day) filter (lines = peak) as peak_from, count(*) filter (lines = peak) as peak_days,
       coalesce(max(lines) filter (day = date '2025-06-30'), 0) as end_lines
from m group by 1
"""
