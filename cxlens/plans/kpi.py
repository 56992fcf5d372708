"""KPI mart jobs: the mart, its aligned variant, subtotals, preview and its building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import site_id, site_source, tenure_bucket, tenure_days
from cxlens.operators import mart
from cxlens.operators.snapshots import align
from cxlens.operators.staging import stage_all
from cxlens.sources import read_source, read_sources
from cxlens.sources.catalog import read_table, replace_table

MART_LAYER = "marts"
MART_TABLE = "mart_cx_kpi_rollup"


def _staged_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    staged = stage_all(read_sources(spark, data_dir))
    return {
        "subscribers": staged["stg_subscribers"],
        "device_location": staged["stg_device_location"],
        "network_voice": staged["stg_network_voice"],
        "network_data": staged["stg_network_data"],
        "complaints": staged["stg_complaints"],
        "churn_label": staged["stg_churn"],
    }


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI mart over all rows as given (no date filter), not stored."""
    return mart.kpi_rollup(_staged_sources(spark, data_dir))


def cx_kpi_rollup(spark: SparkSession, data_dir: str, layer: str = MART_LAYER) -> DataFrame:
    """Build the KPI mart and replace the stored mart table in the marts layer."""
    return replace_table(spark, build_mart(spark, data_dir), layer, MART_TABLE)


def stored_mart(spark: SparkSession, layer: str = MART_LAYER) -> DataFrame:
    """The mart as the latest refresh stored it, whichever process did; nothing is computed again."""
    return read_table(spark, layer, MART_TABLE)


def cx_kpi_rollup_aligned(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE) -> DataFrame:
    """The KPI mart after aligning each source to its own snapshot date."""
    return mart.kpi_rollup(align(_staged_sources(spark, data_dir), end_date))


def subscriber_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined profile rows, one per subscriber row and match, before grouping."""
    return mart.subscriber_wide(_staged_sources(spark, data_dir))


def kpi_rollup_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart measures at every leading prefix of site, device, segment and tenure."""
    return mart.kpi_rollup_subtotals(_staged_sources(spark, data_dir))


def mart_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten mart rows ordered by the five keys, nulls last."""
    return mart.preview(build_mart(spark, data_dir), n)


def technical_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key with a technical ticket: ticket rows and distinct tickets.

    Distinct tickets are counted in two levels (per key and ticket, then per
    key) so a hot key is combined map-side instead of sending all of its
    ticket ids to one task.
    """
    tickets = mart.of_class(read_source(spark, data_dir, "complaints"))
    per_ticket = tickets.groupBy("msisdn", "ticket_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_ticket.groupBy("msisdn").agg(
        F.lit(S.TECHNICAL).alias("sr_classification"),
        F.sum("_rows").alias("tickets"),
        F.count("ticket_id").alias("distinct_tickets"))


def subscriber_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving site of every location row and the period that supplied it."""
    loc = read_source(spark, data_dir, "device_location")
    return loc.select("msisdn", site_id().alias("site_id"), site_source().alias("site_source"))


def subscriber_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure in days and tenure bucket of every subscriber snapshot row."""
    sub = read_source(spark, data_dir, "subscribers")
    days = tenure_days("line_subscription_date", "dt")
    return sub.select("msisdn", "dt", days.alias("tenure_days"), tenure_bucket(days).alias("tenure_bucket"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

TECHNICAL_COMPLAINANTS_SQL = """
select msisdn, 'Technical' as sr_classification, count(*) as tickets,
       count(distinct ticket_id) as distinct_tickets
from complaints where sr_classification = 'Technical'
group by msisdn
"""

SUBSCRIBER_SITE_SQL = """
select msisdn,
       coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id,
       case when h09toh16_site is not null then 'day'
            when h17toh00_site is not null then 'evening'
            when h01toh08_site is not null then 'night' end as site_source
from device_location
"""
