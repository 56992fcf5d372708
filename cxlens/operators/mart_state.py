"""The KPI mart as sums that can be corrected: what single lines add to it can be taken out again.

Each line is in one group of the mart.  A group keeps the number of its lines
and, for each measure, the sum and the number of known values.  Sums are exact
decimals, so that taking a value out leaves no rounding error behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import kbit_to_gb, site_id, tenure_bucket, tenure_days
from cxlens.operators.mart import (DATA_MEASURES, MEAN_MEASURES, SUB_MEASURES, SUM_MEASURES, VOICE_MEASURES,
                                   class_complainants)
from cxlens.operators.upsert import latest_per_key

MEASURES = SUB_MEASURES + DATA_MEASURES + VOICE_MEASURES
COUNTS = ["lines", "complainants", "churned"]
#: Exact to 15 digits after the point, for totals of up to 23 digits before it.
EXACT = "decimal(38,15)"


def _window(day: dt.date) -> Column:
    """Tickets that count on a day: of the trailing window, and ingested by the end of the day."""
    first, last = S.complaint_window(day)
    return F.col("dt").between(F.lit(first), F.lit(last)) & (F.to_date("ingested_at") <= F.lit(day))


def known_lines(sources: dict[str, DataFrame], day: dt.date, only: DataFrame | None = None) -> DataFrame:
    """One row for each line as it was known on ``day``: the mart's keys, the measures, and flags.

    ``only`` holds the msisdn of the lines wanted (by default all).
    """
    def rows(name: str, condition: Column) -> DataFrame:
        found = sources[name].where(condition)
        return found if only is None else found.join(only, "msisdn", "left_semi")

    def latest(name: str, columns: list[str], version: str = "dt") -> DataFrame:
        return latest_per_key(rows(name, F.col(version) <= F.lit(day)).select("msisdn", version, *columns), version=version)

    tenure = tenure_bucket(tenure_days("line_subscription_date", "dt")).alias("tenure_bucket")
    lines = latest("subscribers", ["line_subscription_date", "screen_type", "p_segment", *SUB_MEASURES]).select(
        "msisdn", "screen_type", "p_segment", tenure, *SUB_MEASURES)
    sides = [
        latest("location_history", list(S.SITE_COLUMNS), "valid_from").select("msisdn", site_id().alias("site_id")),
        latest("network_data", DATA_MEASURES).drop("dt"),
        latest("network_voice", VOICE_MEASURES).drop("dt"),
        class_complainants(rows("complaints", _window(day))),
        rows("churn_label", F.col("dt") <= F.lit(day)).select("msisdn").distinct().withColumn("churned", F.lit(True)),
    ]
    for side in sides:
        lines = lines.join(side, "msisdn", "left")
    return lines


def changed_lines(sources: dict[str, DataFrame], since: dt.date, until: dt.date) -> DataFrame:
    """The msisdn of every line that may be known otherwise on ``until`` than on ``since``."""
    new = {name: F.col(version).between(F.lit(since + dt.timedelta(days=1)), F.lit(until)) for name, version in (
        ("subscribers", "dt"), ("location_history", "valid_from"), ("network_data", "dt"), ("network_voice", "dt"), ("churn_label", "dt"))}
    # a ticket that enters or leaves the window, or arrived only now
    new["complaints"] = (F.col("sr_classification") == S.TECHNICAL) & (_window(since) != _window(until))
    found = None
    for name, condition in new.items():
        keys = sources[name].where(condition & F.col("msisdn").isNotNull()).select("msisdn")
        found = keys if found is None else found.union(keys)
    return found.distinct()


def group_sums(lines: DataFrame, sign: int = 1) -> DataFrame:
    """What lines add to each group of the mart, or take out of it with ``sign`` -1."""
    one = F.lit(sign).cast("long")
    return lines.groupBy(*S.MART_KEYS).agg(
        F.sum(one).alias("lines"), F.coalesce(F.sum(F.when(F.col("sr_classification").isNotNull(), one)), F.lit(0)).alias("complainants"),
        F.coalesce(F.sum(F.when(F.col("churned"), one)), F.lit(0)).alias("churned"),
        *[F.coalesce(F.sum(F.col(m).cast(EXACT) * sign), F.lit(0)).cast(EXACT).alias(f"sum_{m}") for m in MEASURES],
        *[(F.count(m) * sign).alias(f"known_{m}") for m in MEASURES])


def merged(*sums: DataFrame) -> DataFrame:
    """The groups of several sums added up, without those that no line is left in."""
    rows = sums[0]
    for more in sums[1:]:
        rows = rows.unionByName(more)
    values = [c for c in rows.columns if c not in S.MART_KEYS]
    return rows.groupBy(*S.MART_KEYS).agg(*[F.sum(v).cast(rows.schema[v].dataType).alias(v) for v in values]).where("lines > 0")


def as_mart(sums: DataFrame) -> DataFrame:
    """The mart's 19 columns from its sums; a measure that no line of a group has is null."""
    def total(m: str) -> Column:
        return F.when(F.col(f"known_{m}") > 0, F.col(f"sum_{m}").cast("double"))

    out = {"total_subs": F.col("lines"), "total_technical_complaints": F.col("complainants"), "total_churned_users": F.col("churned")}
    out |= {name: total(m) / F.col(f"known_{m}") for name, m in MEAN_MEASURES.items()}
    out |= {name: kbit_to_gb(total(m)) if in_kbit else total(m) for name, (m, in_kbit) in SUM_MEASURES.items()}
    return sums.select(*S.MART_KEYS, *[e.alias(n) for n, e in out.items()]).select(*S.MART_COLUMNS)
