"""Staging projections: each staged view keeps its source's project columns.

Staging neither renames, casts, filters nor deduplicates; it fixes the
column set and order so extra raw columns are dropped and a missing one is
an error at analysis time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

STAGED_COLUMNS: dict[str, tuple[str, list[str]]] = {
    # view name: (source table, columns)
    "stg_subscribers": ("subscribers", [
        "msisdn", "dt", "line_type", "line_subscription_date", "screen_type", "p_segment",
        "arpu", "voice_traffic", "volte_success_ratio", "volte_drop_ratio"]),
    "stg_device_location": ("device_location", [
        "msisdn", "h09toh16_site", "h17toh00_site", "h01toh08_site"]),
    "stg_network_voice": ("network_voice", [
        "msisdn", "dt", "call_success_ratio_2g", "call_drop_ratio_2g"]),
    "stg_network_data": ("network_data", [
        "msisdn", "dt", "data_traffic", "dl_traffic_4g", "dl_traffic_5g",
        "dl_throughput_4g", "dl_throughput_5g"]),
    "stg_complaints": ("complaints", ["msisdn", "dt", "sr_classification"]),
    "stg_churn": ("churn_label", ["msisdn", "dt"]),
}


def stage(name: str, raw: DataFrame) -> DataFrame:
    """Project a raw table to the columns of staged view ``name``."""
    _, cols = STAGED_COLUMNS[name]
    return raw.select(*cols)


def stage_all(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six staged views from the raw sources, keyed by view name."""
    return {view: stage(view, sources[src]) for view, (src, _) in STAGED_COLUMNS.items()}
