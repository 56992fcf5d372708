"""The KPI mart over cleansed sources, and how far dirty rows move each KPI."""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions.columns import kbit_to_gb, repaired_key
from cxlens.operators import mart
from cxlens.operators.snapshots import align, current_network, current_subscribers, on_date, one_row_per_key, trailing
from cxlens.operators.upsert import latest_per_key
from cxlens.session import shared_dir
from cxlens.sources import read_source, read_sources
from cxlens.sources.catalog import replace_table

KPIS = [c for c in S.MART_COLUMNS if c not in S.MART_KEYS]


def _nfkc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFKC", t), na_action="ignore")


def folded(c: str) -> Column:
    """Text in Unicode form NFKC without white space, in lower case.  Only texts beyond ASCII go through Python."""
    text = F.coalesce(F.pandas_udf(_nfkc, "string")(F.when(F.col(c).rlike(r"[^\x00-\x7F]"), F.col(c))), F.col(c))
    return F.lower(F.regexp_replace(text, r"(?U)\s", ""))


def declared(c: str, values: list[str]) -> Column:
    """The declared value that a text is a variant of, else null."""
    names = F.create_map(*[F.lit(x) for v in values for x in ("".join(v.split()).lower(), v)])
    return F.try_element_at(names, folded(c))


def clean_site(c: str) -> Column:
    """The site id (SITE_ and four digits) that a text is a variant of, else null."""
    site = F.upper(F.replace(folded(c), F.lit("-"), F.lit("_")))
    return F.when(site.rlike(r"\ASITE_[0-9]{4}\z"), site)


def clean_sources(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> dict[str, DataFrame]:
    """The mart's sources at their snapshot dates: one row per subscriber, clean categories, sites and ticket keys.

    Sites come from the location history, as of the end date.
    """
    read = lambda name: read_source(spark, data_dir, name)
    subscribers = current_subscribers(read("subscribers"), end_date)
    places = latest_per_key(read("location_history").where(F.col("valid_from") <= F.lit(end_date)), version="valid_from")
    tickets = (trailing(read("complaints"), end_date).select("msisdn", "sr_classification").distinct()
               .withColumn("sr_classification", declared("sr_classification", S.COMPLAINT_CLASSES)))
    # a key typed with blanks or '+' counts for the subscriber it then equals, unless it is itself a subscriber's
    mistyped = (tickets.where(repaired_key("msisdn") != F.col("msisdn")).join(subscribers.select("msisdn"), "msisdn", "left_anti")
                .withColumn("msisdn", repaired_key("msisdn")))
    return {
        "subscribers": subscribers.withColumns({"screen_type": declared("screen_type", S.SCREEN_TYPES),
                                                "p_segment": declared("p_segment", S.SEGMENTS)}),
        "device_location": places.withColumns({c: clean_site(c) for c in S.SITE_COLUMNS}),
        "network_voice": current_network(read("network_voice"), end_date),
        "network_data": current_network(read("network_data"), end_date),
        "complaints": tickets.unionByName(mistyped),
        "churn_label": one_row_per_key(on_date(read("churn_label"), S.churn_date(end_date))),
    }


def cx_kpi_rollup_clean(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """The KPI mart without the dirt: every subscriber counts once, in one group with declared values."""
    return mart.kpi_rollup(clean_sources(spark, data_dir, end_date))


def public_groups(keyed: DataFrame, dims: list[str], least: int) -> DataFrame:
    """The mart's measures for groups of at least ``least`` subscribers, grouped by as many of ``dims`` as that allows.

    ``keyed`` has one row for each subscriber (:func:`cxlens.operators.mart.keyed_groups`).
    Groups that are too small are added up without the last dimension, then without the
    last two, and so on; what is too small even then is left out.  An average or a total of
    fewer than ``least`` known values is null.
    """
    measures = [c[3:] for c in keyed.columns if c.startswith("_s_")]
    totals = {"total_subs": F.count("msisdn"), "total_technical_complaints": F.sum("_cmp"), "total_churned_users": F.sum("_chn")}
    sums = [f"_{x}_{m}" for m in measures for x in "sc"]
    left = keyed.groupBy(*dims).agg(*[e.alias(n) for n, e in totals.items()], *[F.sum(c).alias(c) for c in sums]).checkpoint()
    levels = []
    for n in range(len(dims), -1, -1):
        if n < len(dims):
            left = left.groupBy(*dims[:n]).agg(*[F.sum(c).alias(c) for c in [*totals, *sums]])
        levels.append(left.where(F.col("total_subs") >= least).select(
            F.lit(n).alias("grouping_level"), *[F.col(d) if d in dims[:n] else F.lit(None).cast("string").alias(d) for d in dims], *totals, *sums))
        left = left.where(F.col("total_subs") < least)
    published = reduce(DataFrame.unionByName, levels)
    known = lambda m, value: F.when(F.col(f"_c_{m}") >= least, value)
    kpis = {k: F.col(k) for k in totals} | {k: known(m, F.col(f"_s_{m}") / F.col(f"_c_{m}")) for k, m in mart.MEAN_MEASURES.items()}
    kpis |= {k: known(m, kbit_to_gb(f"_s_{m}") if in_kbit else F.col(f"_s_{m}")) for k, (m, in_kbit) in mart.SUM_MEASURES.items()}
    return published.select("grouping_level", *dims, *[kpis[k].alias(k) for k in KPIS])


def kpi_mart_public(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE, min_subs: int = 10) -> DataFrame:
    """The clean mart for readers outside the company, stored apart: no row stands for fewer than ``min_subs`` subscribers."""
    keyed = mart.keyed_groups(clean_sources(spark, data_dir, end_date))
    return replace_table(spark, public_groups(keyed, mart.SUBTOTAL_DIMS, min_subs), "public", "kpi_mart")


def _by_kpi(row: DataFrame, name: str) -> DataFrame:
    """(kpi, name) from one row that holds every KPI."""
    return row.select(F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias(name)) for k in KPIS])))


def cx_kpi_dirt_impact(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """Each KPI over the sources as given and cleansed, and the number of mart groups in which it differs."""
    shared_dir(spark)
    # each side's joins run once, for its groups and its totals
    raw = mart.keyed_groups(align(read_sources(spark, data_dir), end_date)).checkpoint()
    clean = mart.keyed_groups(clean_sources(spark, data_dir, end_date)).checkpoint()
    sides = mart.rollup_from_groups(raw).withColumn("_raw", F.lit(True)).unionByName(
        mart.rollup_from_groups(clean).withColumn("_raw", F.lit(False)))
    groups = sides.groupBy(*S.MART_KEYS).agg(F.count(F.lit(1)).alias("_sides"), *[
        F.max(F.when(F.col("_raw") == side, F.col(k))).cast("double").alias(f"{k}_{side}") for k in KPIS for side in (True, False)])

    def differs(k: str) -> Column:
        a, b = F.col(f"{k}_True"), F.col(f"{k}_False")
        far = F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return (F.col("_sides") < 2) | (a.isNull() != b.isNull()) | F.coalesce(far, F.lit(False))

    changed = groups.agg(*[F.count_if(differs(k)).alias(k) for k in KPIS])
    return (_by_kpi(mart.totals_from_groups(raw), "raw_value").join(_by_kpi(mart.totals_from_groups(clean), "clean_value"), "kpi")
            .join(_by_kpi(changed, "groups_changed"), "kpi").withColumn("groups_changed", F.col("groups_changed").cast("long")))
