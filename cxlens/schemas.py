"""Declared schemas, category lists and snapshot dates of the sources."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

SUBSCRIBERS = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("line_type", T.StringType()),
    T.StructField("line_subscription_date", T.DateType()),
    T.StructField("screen_type", T.StringType()),
    T.StructField("p_segment", T.StringType()),
    T.StructField("arpu", T.DoubleType()),
    T.StructField("voice_traffic", T.DoubleType()),
    T.StructField("volte_success_ratio", T.DoubleType()),
    T.StructField("volte_drop_ratio", T.DoubleType()),
])

DEVICE_LOCATION = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("h09toh16_site", T.StringType()),
    T.StructField("h17toh00_site", T.StringType()),
    T.StructField("h01toh08_site", T.StringType()),
])

NETWORK_VOICE = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("call_success_ratio_2g", T.DoubleType()),
    T.StructField("call_drop_ratio_2g", T.DoubleType()),
])

NETWORK_DATA = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("data_traffic", T.DoubleType()),
    T.StructField("dl_traffic_4g", T.DoubleType()),
    T.StructField("dl_traffic_5g", T.DoubleType()),
    T.StructField("dl_throughput_4g", T.DoubleType()),
    T.StructField("dl_throughput_5g", T.DoubleType()),
])

COMPLAINTS = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("sr_classification", T.StringType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

CHURN_LABEL = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("dt", T.DateType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "subscribers": SUBSCRIBERS,
    "device_location": DEVICE_LOCATION,
    "network_voice": NETWORK_VOICE,
    "network_data": NETWORK_DATA,
    "complaints": COMPLAINTS,
    "churn_label": CHURN_LABEL,
}
SOURCES = tuple(SOURCE_SCHEMAS)

# Declared category lists of the domain checks.
LINE_TYPES = ["PP", "PT"]
SCREEN_TYPES = ["Smartphone", "Feature Phone", "Tablet", "IoT Device"]
SEGMENTS = ["Mass", "High Value", "Youth", "SOHO"]
COMPLAINT_CLASSES = ["Technical", "Billing", "Other"]

ACCEPTED_VALUES = [
    ("subscribers", "line_type", LINE_TYPES),
    ("subscribers", "screen_type", SCREEN_TYPES),
    ("subscribers", "p_segment", SEGMENTS),
    ("complaints", "sr_classification", COMPLAINT_CLASSES),
]

TECHNICAL = "Technical"
SITE_COLUMNS = ("h09toh16_site", "h17toh00_site", "h01toh08_site")

# Kbit per GB: 8 bits x 1024^2.
KBIT_PER_GB = 8388608.0

# Snapshot calendar: everything derives from one end date.
END_DATE = _dt.date(2025, 6, 30)
BASE_OFFSET_DAYS = 60       # subscriber base snapshot = end - 60
CHURN_OFFSET_DAYS = 30      # churn label run = end - 30
COMPLAINT_WINDOW_DAYS = 30  # complaints from end - 30 to end, inclusive


def base_date(end_date: _dt.date = END_DATE) -> _dt.date:
    return end_date - _dt.timedelta(days=BASE_OFFSET_DAYS)


def network_date(end_date: _dt.date = END_DATE) -> _dt.date:
    return end_date


def churn_date(end_date: _dt.date = END_DATE) -> _dt.date:
    return end_date - _dt.timedelta(days=CHURN_OFFSET_DAYS)


def complaint_window(end_date: _dt.date = END_DATE, days: int = COMPLAINT_WINDOW_DAYS) -> tuple[_dt.date, _dt.date]:
    return end_date - _dt.timedelta(days=days), end_date


MART_COLUMNS = [
    "site_id", "screen_type", "p_segment", "sr_classification", "tenure_bucket",
    "total_subs", "total_technical_complaints", "total_churned_users",
    "avg_arpu", "total_voice_traffic", "avg_call_success_2g", "avg_volte_success",
    "avg_call_drop_2g", "avg_volte_drop", "total_data_gb", "total_dl_4g_gb",
    "total_dl_5g_gb", "avg_dl_throughput_4g", "avg_dl_throughput_5g",
]
MART_KEYS = MART_COLUMNS[:5]
