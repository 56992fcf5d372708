"""Alerts for lines that report technical faults again and again, as tickets stream in.

A ticket raises an alert if it is at least the third one of its line within a
week, and the line has had no alert for a week.  Whether it does can change only
while a ticket opened before it may still arrive on time.  So each micro-batch
judges the tickets that have just become final and writes their alerts once.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cxlens.operators.complaints import micros_between
from cxlens.schemas import TECHNICAL
from cxlens.sources.catalog import path_exists
from cxlens.streaming.complaints import append_new, arrived, on_time, start, write_once

WEEK = dt.timedelta(hours=168)
LEAST = 3
_TICKETS = "ticket_id long, msisdn string, opened_at timestamp_ntz, opened_on date"
_ALERTS = "ticket_id long, msisdn string, opened_at timestamp_ntz, recent_tickets long"


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Alerts among tickets sorted by line and time; holds one line's tickets of a week."""
    week = WEEK // dt.timedelta(microseconds=1)
    line, recent, last = None, deque(), None
    for batch in batches:
        rows, counts = [], []
        for i, (key, at, judged, alerted) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("msisdn", "at", "judged", "alerted")))):
            if key != line:
                line, recent, last = key, deque(), None
            recent.append(at)
            while recent[0] < at - week:
                recent.popleft()
            if alerted:
                last = at
            elif not judged and len(recent) >= LEAST and (last is None or at - last > week):
                last = at
                rows.append(i)
                counts.append(len(recent))
        found = batch.select(["ticket_id", "msisdn", "opened_at"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(counts, pa.int64())], ["ticket_id", "msisdn", "opened_at", "recent_tickets"])


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _raised(spark: SparkSession, root: str, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Alerts of tickets opened after ``since`` and up to ``until``, given those written for earlier tickets."""
    tickets, alerts = _stored(spark, f"{root}/tickets", _TICKETS), _stored(spark, f"{root}/alerts", _ALERTS)

    def moment(t: dt.datetime) -> Column:
        return F.lit(t).cast("timestamp_ntz")

    if until is not None:
        tickets = tickets.where(F.col("opened_at") <= moment(until))
    if since is None:
        alerts = alerts.limit(0)
    else:
        # a week earlier for the tickets that count; the date prunes the table's folders
        tickets = tickets.where((F.col("opened_on") >= F.lit((since - WEEK).date())) & (F.col("opened_at") >= moment(since - WEEK)))
        alerts = alerts.where((F.col("opened_at") <= moment(since)) & (F.col("opened_at") >= moment(since - WEEK)))
    known = alerts.select("ticket_id", F.lit(True).alias("alerted"))
    judged = F.lit(False) if since is None else F.col("opened_at") <= moment(since)
    rows = tickets.join(known, "ticket_id", "left").select(
        "ticket_id", "msisdn", "opened_at", judged.alias("judged"), micros_between(F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("opened_at")).alias("at"),
        F.coalesce("alerted", F.lit(False)).alias("alerted"))
    return rows.repartition("msisdn").sortWithinPartitions("msisdn", "opened_at", "ticket_id").mapInArrow(_judge, _ALERTS)


def repeat_alerts(feed: DataFrame, root: str, checkpoint: str, lateness_hours: float = 48.0, value: str = TECHNICAL,
                  available_now: bool = True) -> StreamingQuery:
    """Write alerts to ``root/alerts`` as soon as they are final.

    Tickets must come in the order of their ingestion from one micro-batch to the
    next; within one, any order will do.  Late tickets, other classes and tickets
    without msisdn don't count.
    """
    late = dt.timedelta(hours=lateness_hours)

    def write(batch: DataFrame, batch_id: int) -> None:
        tickets = on_time(batch, lateness_hours).where((F.col("sr_classification") == value) & F.col("msisdn").isNotNull())
        append_new(tickets.select("ticket_id", "msisdn", "opened_at", F.to_date("opened_at").alias("opened_on")), f"{root}/tickets", "opened_on")
        before, now = arrived(batch, batch_id, root)
        if now is not None:
            write_once(_raised(batch.sparkSession, root, before and before - late, now - late), f"{root}/alerts", batch_id)
    return start(feed, write, checkpoint, available_now)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts written so far: ticket_id, msisdn, opened_at, recent_tickets."""
    return _stored(spark, f"{root}/alerts", _ALERTS).select("ticket_id", "msisdn", "opened_at", "recent_tickets")


def all_alerts(spark: SparkSession, root: str, lateness_hours: float = 48.0) -> DataFrame:
    """The alerts written so far, and those that follow if no more tickets come."""
    latest = _stored(spark, f"{root}/arrived", "latest timestamp_ntz").agg(F.max("latest")).first()[0]
    rest = _raised(spark, root, latest and latest - dt.timedelta(hours=lateness_hours), None)
    return read_alerts(spark, root).union(rest)
