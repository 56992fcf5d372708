"""Small made-up sources for tests: one row per subscriber, valid in every declared check."""

from pyspark.sql import functions as F

from cxlens import schemas as S


def clean_sources(spark, n):
    """The six sources for ``n`` subscribers, all on the dates that the reports expect."""
    def pick(values, step):
        return F.element_at(F.array(*map(F.lit, values)), (F.floor(F.col("id") / step) % len(values) + 1).cast("int"))

    def day(d):
        return F.lit(d).cast("date")

    ids = spark.range(n).withColumn("msisdn", F.format_string("9665%08d", "id"))
    k = F.col("id").cast("double")
    site = F.format_string("SITE_%04d", F.col("id") % 7)
    opened = day(S.END_DATE).cast("timestamp_ntz")
    return {
        "subscribers": ids.select(
            "msisdn", day(S.base_date(S.END_DATE)).alias("dt"), pick(S.LINE_TYPES, 1).alias("line_type"),
            F.date_sub(day(S.base_date(S.END_DATE)), (F.col("id") % 300).cast("int")).alias("line_subscription_date"),
            pick(S.SCREEN_TYPES, 2).alias("screen_type"), pick(S.SEGMENTS, 3).alias("p_segment"), (k % 90).alias("arpu"),
            (k % 50).alias("voice_traffic"), (1 - k % 8 / 64).alias("volte_success_ratio"),
            (k % 8 / 64).alias("volte_drop_ratio")),
        "device_location": ids.select("msisdn", *[F.when(F.col("id") % m > 0, site).alias(c)
                                                  for m, c in zip((2, 3, 5), S.SITE_COLUMNS)]),
        "network_voice": ids.where("id % 10 > 0").select(
            "msisdn", day(S.network_date(S.END_DATE)).alias("dt"), (1 - k % 4 / 32).alias("call_success_ratio_2g"),
            (k % 4 / 32).alias("call_drop_ratio_2g")),
        "network_data": ids.where("id % 11 > 0").select(
            "msisdn", day(S.network_date(S.END_DATE)).alias("dt"), *[(k * m).alias(c) for m, c in (
                (1024, "data_traffic"), (512, "dl_traffic_4g"), (256, "dl_traffic_5g"), (1, "dl_throughput_4g"),
                (2, "dl_throughput_5g"))]),
        "complaints": ids.where("id % 6 = 0").select(
            "msisdn", day(S.END_DATE).alias("dt"), pick(S.COMPLAINT_CLASSES, 6).alias("sr_classification"),
            F.col("id").alias("ticket_id"), opened.alias("opened_at"), opened.alias("ingested_at"),
            F.lit(None).cast("string").alias("note")),
        "churn_label": ids.where("id % 13 = 0").select("msisdn", day(S.churn_date(S.END_DATE)).alias("dt")),
    }
