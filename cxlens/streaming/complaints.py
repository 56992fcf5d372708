"""Streaming jobs over the complaint ticket feed.

The feed is a folder of parquet files that grows as tickets arrive.  Every job
keeps its progress in a checkpoint folder and can be stopped and restarted at
any point:

* ``ingest_tickets`` appends each ticket once to a ticket table.  Each
  micro-batch is deduplicated and anti-joined with the table's rows of the
  same dates (copies of a ticket are identical, so they share a date), so a
  replayed batch after a failure writes nothing twice, and no per-ticket
  state grows in the checkpoint.
* ``daily_technical_counts`` and ``hourly_class_windows`` keep a table of
  counted tickets the same way and count again the days that a micro-batch
  touches.  A file that arrives out of order, however late, so corrects its
  hours; nothing depends on how arrivals are split into batches.
* ``hourly_class_windows`` also writes each window once, as soon as no ticket
  on time can reach it any more, for readers that can't take corrections.

A ticket is late when it is ingested more than ``lateness_hours`` after it
was opened (exactly the limit is on time); late tickets are left out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cxlens.operators.complaints import MICROS_PER_HOUR, micros_between
from cxlens.schemas import COMPLAINTS, TECHNICAL
from cxlens.sources.catalog import path_exists

TICKET_COLUMNS = ["ticket_id", "msisdn", "dt", "sr_classification", "opened_at", "ingested_at", "note"]


def ticket_feed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The arriving tickets as a stream (declared schema; files are picked up oldest first)."""
    r = spark.readStream.schema(COMPLAINTS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing)


def on_time(df: DataFrame, lateness_hours: float = 48.0) -> DataFrame:
    return df.where(micros_between("opened_at", "ingested_at") <= F.lit(int(lateness_hours * MICROS_PER_HOUR)))


def start(feed: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool) -> StreamingQuery:
    """Run ``write`` on every micro-batch: until the feed's present end, or on and on."""
    w = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def append_new(tickets: DataFrame, target: str, day: str = "dt") -> list[dt.date]:
    """Append tickets that the table at ``target``, partitioned by ``day``, lacks; returns the days of all."""
    # the days of a micro-batch prune the table to the partitions that a copy could be in
    days = [r[0] for r in tickets.select(day).distinct().collect()]
    if days:
        new = tickets.dropDuplicates(["ticket_id"])
        if path_exists(tickets.sparkSession, target):
            stored = tickets.sparkSession.read.schema(tickets.schema).parquet(target).where(F.col(day).isin(days))
            new = new.join(stored.select("ticket_id", day), ["ticket_id", day], "left_anti")
        new.write.mode("append").partitionBy(day).parquet(target)
    return days


def ingest_tickets(feed: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every ticket once to the dt-partitioned ticket table at ``target``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.select(*TICKET_COLUMNS), target)
    return start(feed, write, checkpoint, available_now)


def read_tickets(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], COMPLAINTS).select(*TICKET_COLUMNS)
    return spark.read.schema(COMPLAINTS).parquet(target).select(*TICKET_COLUMNS)


def arrived(batch: DataFrame, batch_id: int, root: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """When the latest ticket was ingested, up to the batches before this one and with it; kept in ``root/arrived``."""
    spark, path = batch.sparkSession, f"{root}/arrived"
    schema = "batch_id long, latest timestamp_ntz"
    now = batch.agg(F.lit(batch_id).cast("long").alias("batch_id"), F.max("ingested_at").alias("latest"))
    now.write.mode("append").parquet(path)
    latest = spark.read.schema(schema).parquet(path).agg(
        F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max(F.when(F.col("batch_id") <= batch_id, F.col("latest")))).first()
    return latest[0], latest[1]


def write_once(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's rows to the table at ``path``, unless an earlier attempt has done so."""
    folder = f"{path}/batch_id={batch_id}"
    if not path_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        rows.write.mode("append").parquet(folder)


def _keep_counts(feed: DataFrame, chosen: Callable[[DataFrame], DataFrame], day: str, groups: list[str],
                 root: str, checkpoint: str, available_now: bool,
                 then: Callable[[DataFrame, int], None] = lambda batch, batch_id: None) -> StreamingQuery:
    """Keep tickets and complainants per ``groups`` up to date, and call ``then`` after each micro-batch.

    ``root/counted`` holds the counted tickets.  Each micro-batch adds its own,
    counts the days that they fall on again and appends the rows to
    ``root/counts`` under its number.  A replayed batch gives the same rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tickets = chosen(batch)
        # all days of the batch, not only of new tickets: a replay after a
        # failure between the two writes still refreshes them
        days = append_new(tickets, f"{root}/counted", day)
        if not days:
            return then(batch, batch_id)
        counted = batch.sparkSession.read.schema(tickets.schema).parquet(f"{root}/counted")
        per_key = (counted.where(F.col(day).isin(days)).groupBy(*groups, "msisdn")
                   .agg(F.count(F.lit(1)).alias("_n")))
        rows = per_key.groupBy(*groups).agg(F.sum("_n").alias("tickets"), F.count("msisdn").alias("complainants"))
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/counts")
        then(batch, batch_id)
    return start(feed, write, checkpoint, available_now)


def _latest_counts(spark: SparkSession, root: str, groups: str) -> DataFrame:
    """Per group, the row of the latest batch that counted it; no rows before the first ticket."""
    schema = f"{groups}, tickets long, complainants long, batch_id long"
    path = f"{root}/counts"
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    names = rows.columns[:-3]
    last = rows.groupBy(*names).agg(F.max(F.struct("batch_id", "tickets", "complainants")).alias("_r"))
    return last.select(*names, "_r.tickets", "_r.complainants")


def daily_technical_counts(feed: DataFrame, root: str, checkpoint: str, lateness_hours: float = 48.0,
                           value: str = TECHNICAL, available_now: bool = True) -> StreamingQuery:
    """Keep daily technical ticket and complainant counts up to date as tickets arrive."""
    def chosen(batch: DataFrame) -> DataFrame:
        return on_time(batch, lateness_hours).where(F.col("sr_classification") == value).select("ticket_id", "dt", "msisdn")
    return _keep_counts(feed, chosen, "dt", ["dt"], root, checkpoint, available_now)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """Current daily rows: dt, technical_tickets, technical_complainants."""
    return _latest_counts(spark, root, "dt date").toDF("dt", "technical_tickets", "technical_complainants")


def hourly_class_windows(feed: DataFrame, root: str, checkpoint: str, lateness_hours: float = 48.0,
                         available_now: bool = True) -> StreamingQuery:
    """Keep tickets and complainants per clock hour of opening and class up to date as tickets arrive.

    A window is closed once a ticket arrives that was ingested more than ``lateness_hours``
    after its end.  It is then written to ``root/closed`` and not again (:func:`read_closed`).
    """
    def close(batch: DataFrame, batch_id: int) -> None:
        before, now = arrived(batch, batch_id, root)
        if now is not None:
            closed = read_hourly(batch.sparkSession, root, now, lateness_hours)
            if before is not None:
                closed = closed.where(F.col("window_start") > F.lit(_last_closed(before, lateness_hours)).cast("timestamp_ntz"))
            write_once(closed, f"{root}/closed", batch_id)

    def chosen(batch: DataFrame) -> DataFrame:
        opened_on = F.to_date("opened_at")
        hour = F.make_dt_interval(hours=F.hour("opened_at"))
        return on_time(batch, lateness_hours).select(
            "ticket_id", "msisdn", "sr_classification", opened_on.alias("opened_on"),
            (opened_on.cast("timestamp_ntz") + hour).alias("window_start"))
    return _keep_counts(feed, chosen, "opened_on", ["window_start", "sr_classification"], root, checkpoint, available_now, close)


def _last_closed(now: dt.datetime, lateness_hours: float) -> dt.datetime:
    """The latest start of an hour that no ticket arriving on time from now on can fall into."""
    return now - dt.timedelta(hours=1 + lateness_hours)


def read_closed(spark: SparkSession, root: str) -> DataFrame:
    """The closed hourly windows, as they were when they closed."""
    schema = "window_start timestamp_ntz, sr_classification string, tickets long, complainants long"
    path = f"{root}/closed"
    return (spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)).select(
        "window_start", "sr_classification", "tickets", "complainants")


def read_hourly(spark: SparkSession, root: str, now: dt.datetime | None = None,
                lateness_hours: float = 48.0) -> DataFrame:
    """Hourly rows: window_start, sr_classification, tickets, complainants.

    With ``now``, only windows that no ticket arriving on time can reach any more.
    """
    rows = _latest_counts(spark, root, "window_start timestamp_ntz, sr_classification string")
    if now is None:
        return rows
    return rows.where(F.col("window_start") <= F.lit(_last_closed(now, lateness_hours)).cast("timestamp_ntz"))
