"""Subscriber-base jobs: snapshot inventory, current state, snapshot changes and sampling."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import hash_uniform
from cxlens.operators.snapshots import current_subscribers
from cxlens.operators.upsert import upsert_latest
from cxlens.sources import read_source


def _expected_date_flag(table: str, end_date: dt.date) -> F.Column:
    if table == "complaints":
        lo, hi = S.complaint_window(end_date)
        return F.col("dt").between(F.lit(lo), F.lit(hi))
    day = {"subscribers": S.base_date(end_date), "network_voice": S.network_date(end_date),
           "network_data": S.network_date(end_date), "churn_label": S.churn_date(end_date)}[table]
    return F.col("dt") == F.lit(day)


DATED_SOURCES = ["subscribers", "network_voice", "network_data", "churn_label", "complaints"]


def snapshot_inventory(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Which dates each dated source holds, with rows, distinct keys and whether the date is expected."""
    parts = []
    for t in DATED_SOURCES:
        per_key = read_source(spark, data_dir, t).groupBy("dt", "msisdn").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.groupBy("dt").agg(F.sum("_n").alias("rows"), F.count("msisdn").alias("distinct_keys"))
                     .select(F.lit(t).alias("table_name"), "dt", "rows", "distinct_keys",
                             _expected_date_flag(t, end_date).alias("in_reference")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def subscriber_latest_snapshot(spark: SparkSession, data_dir: str, layer: str = "current",
                               name: str | None = None) -> DataFrame:
    """Upsert all base snapshots of a folder into the stored current-state subscriber table.

    The table stays between runs, so an older snapshot that comes later changes
    nothing.  By default each folder has a table of its own.
    """
    name = name or f"subscribers_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    return upsert_latest(spark, read_source(spark, data_dir, "subscribers"), layer, name)


def subscriber_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes between each key's two most recent base snapshots.

    Rows are deduplicated per (msisdn, dt) first, so a key holds at most one
    row per snapshot date and the per-key window is bounded by the number
    of snapshots.
    """
    subs = read_source(spark, data_dir, "subscribers").dropDuplicates(["msisdn", "dt"])
    w = Window.partitionBy("msisdn").orderBy(F.col("dt").desc())
    cols = ["dt", "line_type", "screen_type", "p_segment", "arpu"]
    s = subs.select("msisdn", *cols, F.row_number().over(w).alias("_rn"),
                    *[F.lead(c).over(w).alias(f"_prev_{c}") for c in cols])
    s = s.where((F.col("_rn") == 1) & F.col("_prev_dt").isNotNull())

    def changed(c):
        return ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))

    return s.select(
        "msisdn", F.col("_prev_dt").alias("prev_dt"), F.col("dt").alias("curr_dt"),
        changed("line_type").alias("line_type_changed"),
        changed("screen_type").alias("screen_type_changed"),
        changed("p_segment").alias("p_segment_changed"),
        changed("arpu").alias("arpu_changed"),
        (F.col("arpu") - F.col("_prev_arpu")).alias("arpu_delta"))


def sample(df: DataFrame, fraction: float, seed: int, key: str = "msisdn") -> DataFrame:
    """Bernoulli sample: keep each key with probability ``fraction``, decided by a hash of (seed, key).

    The decision depends only on the seed and the key, so the sample is the
    same for any partitioning or row order.
    """
    return df.where(hash_uniform(seed, key) < F.lit(fraction))


def subscriber_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of current subscribers."""
    return sample(current_subscribers(read_source(spark, data_dir, "subscribers")), fraction, seed)


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

def _inventory_part(t: str) -> str:
    flag = ("dt between date '2025-05-31' and date '2025-06-30'" if t == "complaints" else
            {"subscribers": "dt = date '2025-05-01'", "network_voice": "dt = date '2025-06-30'",
             "network_data": "dt = date '2025-06-30'", "churn_label": "dt = date '2025-05-31'"}[t])
    return (f"select '{t}' as table_name, dt, count(*) as rows, count(distinct msisdn) as distinct_keys, "
            f"{flag} as in_reference from {t} group by dt")


SNAPSHOT_INVENTORY_SQL = "\nunion all\n".join(_inventory_part(t) for t in DATED_SOURCES)

SUBSCRIBER_LATEST_SNAPSHOT_SQL = """
select * from (select distinct * from subscribers where msisdn is not null)
qualify row_number() over (partition by msisdn order by dt desc) = 1
"""

SUBSCRIBER_SNAPSHOT_CHANGES_SQL = """
with d as (select distinct * from subscribers),
r as (select *, row_number() over (partition by msisdn order by dt desc) as rn from d)
select c.msisdn, p.dt as prev_dt, c.dt as curr_dt,
       c.line_type is distinct from p.line_type as line_type_changed,
       c.screen_type is distinct from p.screen_type as screen_type_changed,
       c.p_segment is distinct from p.p_segment as p_segment_changed,
       c.arpu is distinct from p.arpu as arpu_changed,
       c.arpu - p.arpu as arpu_delta
from r c join r p on c.msisdn = p.msisdn and c.rn = 1 and p.rn = 2
"""
