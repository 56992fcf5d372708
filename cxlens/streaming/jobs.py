"""The streams run over the tables of a data folder up to their present end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cxlens.session import new_work_dir
from cxlens.sources import read_source
from cxlens.sources.tables import table_path
from cxlens.streaming import alerts
from cxlens.streaming import complaints as cs
from cxlens.streaming import sites as ss

FILES_PER_TRIGGER = 1_000


def _arriving(data_dir: str, name: str) -> str:
    """A pattern for one table: a stream takes a table of one file by pattern only."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.ticket_feed(spark, _arriving(data_dir, "complaints"), FILES_PER_TRIGGER)


def complaint_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arriving ticket once."""
    out = new_work_dir(spark, "ticket-stream")
    cs.ingest_tickets(_tickets(spark, data_dir), f"{out}/tickets", f"{out}/progress").awaitTermination()
    return cs.read_tickets(spark, f"{out}/tickets")


def complaint_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical tickets and complainants per date, without late tickets."""
    out = new_work_dir(spark, "daily-stream")
    cs.daily_technical_counts(_tickets(spark, data_dir), out, f"{out}/progress").awaitTermination()
    return cs.read_daily(spark, out)


def complaint_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and complainants per hour of opening and class, without late tickets."""
    out = new_work_dir(spark, "hourly-stream")
    cs.hourly_class_windows(_tickets(spark, data_dir), out, f"{out}/progress").awaitTermination()
    return cs.read_hourly(spark, out)


def repeat_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with three or more technical tickets within a week, one alert a week at most.

    The table's files come in no order of arrival, so all are taken in one micro-batch.
    """
    out = new_work_dir(spark, "fault-alerts")
    alerts.repeat_alerts(cs.ticket_feed(spark, _arriving(data_dir, "complaints")), out, f"{out}/progress").awaitTermination()
    return alerts.all_alerts(spark, out)


def site_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data usage per serving site."""
    out = new_work_dir(spark, "usage-stream")
    feed = ss.network_feed(spark, _arriving(data_dir, "network_data"), FILES_PER_TRIGGER)
    ss.usage_sums(feed, f"{out}/sums", f"{out}/progress").awaitTermination()
    return ss.site_usage(spark, f"{out}/sums", read_source(spark, data_dir, "device_location"))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

COMPLAINT_STREAM_INGEST_SQL = """
select ticket_id, msisdn, dt, sr_classification, opened_at, ingested_at, note
from complaints qualify row_number() over (partition by ticket_id) = 1
"""

_ON_TIME = "epoch_us(ingested_at) - epoch_us(opened_at) <= 48 * 3600000000"

COMPLAINT_STREAM_DAILY_SQL = f"""
select dt, count(distinct ticket_id) as technical_tickets, count(distinct msisdn) as technical_complainants
from complaints where sr_classification = 'Technical' and {_ON_TIME}
group by dt
"""

COMPLAINT_HOURLY_STREAM_SQL = f"""
select date_trunc('hour', opened_at) as window_start, sr_classification,
       count(distinct ticket_id) as tickets, count(distinct msisdn) as complainants
from complaints where {_ON_TIME}
group by 1, 2
"""

SITE_KPI_STREAM_SQL = """
select coalesce(l.h09toh16_site, l.h17toh00_site, l.h01toh08_site) as site_id, count(*) as rows,
       count(distinct d.msisdn) as subscribers, sum(d.data_traffic) / 8388608.0 as total_data_gb,
       avg(d.dl_throughput_4g) as avg_dl_throughput_4g
from network_data d left join device_location l on d.msisdn = l.msisdn
where d.dt = date '2025-06-30'
group by 1
"""
