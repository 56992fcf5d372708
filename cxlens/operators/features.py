"""Subscriber feature table: profile, tenure, network quality and complaint counts, one row per subscriber."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions import tenure_days
from cxlens.operators.snapshots import current_network, current_subscribers, trailing

NUMERIC = ["arpu", "voice_traffic", "volte_success_ratio", "volte_drop_ratio", "tenure_days",
           "call_success_ratio_2g", "call_drop_ratio_2g", "data_traffic", "dl_traffic_4g", "dl_traffic_5g",
           "dl_throughput_4g", "dl_throughput_5g", "technical_tickets", "billing_tickets", "other_tickets"]
CATEGORICAL = ["line_type", "screen_type", "p_segment"]


def subscriber_features(sources: dict[str, DataFrame], end_date: dt.date = S.END_DATE) -> DataFrame:
    """Current subscribers with features from their own row, network snapshots and window tickets.

    Complaint counts are distinct tickets per class in the complaint
    window, reduced to one row per key before the join (a hot key joins as
    one row).
    """
    subs = current_subscribers(sources["subscribers"], end_date).withColumn(
        "tenure_days", tenure_days("line_subscription_date", "dt"))
    voice = current_network(sources["network_voice"], end_date).select(
        F.col("msisdn").alias("_v"), "call_success_ratio_2g", "call_drop_ratio_2g")
    data = current_network(sources["network_data"], end_date).select(
        F.col("msisdn").alias("_d"), "data_traffic", "dl_traffic_4g", "dl_traffic_5g",
        "dl_throughput_4g", "dl_throughput_5g")
    tickets = trailing(sources["complaints"], end_date).where(F.col("msisdn").isNotNull()).dropDuplicates(
        ["ticket_id"])
    cls = F.col("sr_classification")
    per_key = tickets.groupBy(F.col("msisdn").alias("_c")).agg(
        F.count_if(cls == "Technical").alias("technical_tickets"),
        F.count_if(cls == "Billing").alias("billing_tickets"),
        F.count_if(cls.isNull() | ~cls.isin("Technical", "Billing")).alias("other_tickets"))
    j = (subs.join(voice, F.col("msisdn") == F.col("_v"), "left")
         .join(data, F.col("msisdn") == F.col("_d"), "left")
         .join(per_key, F.col("msisdn") == F.col("_c"), "left"))
    return j.select(
        "msisdn", *CATEGORICAL,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c.endswith("_tickets") else F.col(c).cast("double").alias(c)
          for c in NUMERIC])
