"""Snapshot alignment: pick each source at its own snapshot date.

Every dated source keeps history (stale deliveries of an earlier run also
arrive).  All snapshot dates derive from one end date, and the filters are
plain date predicates, so they reach the parquet scan (and prune ``dt``
partitions when the sources are stored partitioned by date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S


def calendar(spark: SparkSession, end_date: dt.date = S.END_DATE) -> DataFrame:
    """The snapshot dates of each source for an end date: (source, start_dt, end_dt)."""
    lo, hi = S.complaint_window(end_date)
    rows = [
        ("subscribers", S.base_date(end_date), S.base_date(end_date)),
        ("network_voice", S.network_date(end_date), S.network_date(end_date)),
        ("network_data", S.network_date(end_date), S.network_date(end_date)),
        ("churn_label", S.churn_date(end_date), S.churn_date(end_date)),
        ("complaints", lo, hi),
    ]
    return spark.createDataFrame(rows, "source string, start_dt date, end_dt date")


def on_date(df: DataFrame, day: dt.date, column: str = "dt") -> DataFrame:
    return df.where(F.col(column) == F.lit(day))


def trailing(df: DataFrame, end_date: dt.date = S.END_DATE, days: int = S.COMPLAINT_WINDOW_DAYS,
             column: str = "dt") -> DataFrame:
    """Rows whose date lies from ``end_date - days`` to ``end_date``, both inclusive."""
    lo, hi = S.complaint_window(end_date, days)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def align(sources: dict[str, DataFrame], end_date: dt.date = S.END_DATE) -> dict[str, DataFrame]:
    """Each source at its own snapshot date; the location table has no date and passes through."""
    out = dict(sources)
    out["subscribers"] = on_date(sources["subscribers"], S.base_date(end_date))
    out["network_voice"] = on_date(sources["network_voice"], S.network_date(end_date))
    out["network_data"] = on_date(sources["network_data"], S.network_date(end_date))
    out["churn_label"] = on_date(sources["churn_label"], S.churn_date(end_date))
    out["complaints"] = trailing(sources["complaints"], end_date)
    return out


def one_row_per_key(df: DataFrame, key: str = "msisdn") -> DataFrame:
    """One row per key of a snapshot whose rows equal in (dt, key) are copies.

    After a single-date filter, rows sharing a key are identical, so keeping
    any one of them equals ``distinct()``; deduplicating on the key alone
    hash-partitions the result by the key, which the joins that follow reuse.
    """
    return df.dropDuplicates([key])


def current_subscribers(subscribers: DataFrame, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Distinct subscriber rows of the base snapshot, one per msisdn."""
    return one_row_per_key(on_date(subscribers, S.base_date(end_date)))


def current_network(df: DataFrame, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Distinct network rows of the network snapshot, one per msisdn."""
    return one_row_per_key(on_date(df, S.network_date(end_date)))


def churned_keys(churn_label: DataFrame, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Distinct msisdn labelled churned in the churn run of the end date."""
    return on_date(churn_label, S.churn_date(end_date)).select("msisdn").where(
        F.col("msisdn").isNotNull()).distinct()
