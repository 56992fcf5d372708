"""Streaming per-site data usage: network data rows joined to the location table.

Each micro-batch reduces its rows to sums per msisdn and appends them under the
batch's number.  Reading adds the sums up and joins the location table once,
reduced to (msisdn, site, matching rows); scaling the sums by the matching rows
equals summing every joined row.  A batch that is replayed after a failure
appends its sums again, and only its latest attempt is read.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cxlens import schemas as S
from cxlens.functions import kbit_to_gb, site_id
from cxlens.sources.catalog import path_exists
from cxlens.streaming.complaints import start

_SUMS = "msisdn string, rows long, traffic double, tput_sum double, tput_n long, batch_id long, attempt long"


def network_feed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(S.NETWORK_DATA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing)


def usage_sums(feed: DataFrame, sums: str, checkpoint: str, snapshot: dt.date = S.END_DATE,
               available_now: bool = True) -> StreamingQuery:
    """Stream network rows of the snapshot date into sums per batch and msisdn."""
    def write(batch: DataFrame, batch_id: int) -> None:
        per_key = batch.groupBy("msisdn").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("data_traffic").alias("traffic"),
            F.sum("dl_throughput_4g").alias("tput_sum"), F.count("dl_throughput_4g").alias("tput_n"))
        (per_key.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .withColumn("attempt", F.lit(time.time_ns())).write.mode("append").parquet(sums))
    return start(feed.where(F.col("dt") == F.lit(snapshot)), write, checkpoint, available_now)


def site_usage(spark: SparkSession, sums: str, location: DataFrame) -> DataFrame:
    """Per-site rows, distinct subscribers, data GB and mean 4G throughput of all rows streamed so far."""
    parts = spark.read.schema(_SUMS).parquet(sums) if path_exists(spark, sums) else spark.createDataFrame([], _SUMS)
    # one row per micro-batch: dealt out by batch, all sums of a large batch would meet in one task
    last = F.broadcast(parts.groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    per_key = parts.join(last, ["batch_id", "attempt"]).groupBy("msisdn").agg(
        *[F.sum(c).alias(c) for c in ("rows", "traffic", "tput_sum", "tput_n")])
    places = location.where(F.col("msisdn").isNotNull()).groupBy("msisdn", site_id().alias("site_id")).agg(
        F.count(F.lit(1)).alias("_places"))
    times = F.coalesce("_places", F.lit(1))  # a key without location counts once, at a null site
    g = per_key.join(places, "msisdn", "left").groupBy("site_id").agg(
        F.sum(F.col("rows") * times).alias("rows"), F.count("msisdn").alias("subscribers"),
        kbit_to_gb(F.sum(F.col("traffic") * times)).alias("total_data_gb"),
        F.sum(F.col("tput_sum") * times).alias("_s"), F.sum(F.col("tput_n") * times).alias("_n"))
    return g.select("site_id", "rows", "subscribers", "total_data_gb",
                    F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_dl_throughput_4g"))
