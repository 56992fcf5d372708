"""The project's 18 declared checks: 11 key tests and 7 domain checks."""

from __future__ import annotations

from cxlens.operators.quality import Check
from cxlens.schemas import COMPLAINT_CLASSES, LINE_TYPES, SCREEN_TYPES, SEGMENTS

KEYED_VIEWS = ["stg_subscribers", "stg_device_location", "stg_network_voice", "stg_network_data", "stg_churn"]
MART = "mart_cx_kpi_rollup"

# view name -> source table
VIEW_SOURCES = {
    "stg_subscribers": "subscribers",
    "stg_device_location": "device_location",
    "stg_network_voice": "network_voice",
    "stg_network_data": "network_data",
    "stg_complaints": "complaints",
    "stg_churn": "churn_label",
}


def key_tests() -> list[Check]:
    out = []
    for v in KEYED_VIEWS:
        out.append(Check(f"unique_{v}_msisdn", "unique", v, "msisdn", suite="key_tests"))
        out.append(Check(f"not_null_{v}_msisdn", "not_null", v, "msisdn", suite="key_tests"))
    out.append(Check(f"not_null_{MART}_total_subs", "not_null", MART, "total_subs", suite="key_tests"))
    return out


def domain_checks() -> list[Check]:
    out = [
        Check("accepted_values_stg_subscribers_line_type", "accepted_values", "stg_subscribers",
              "line_type", tuple(LINE_TYPES), suite="domain_checks"),
        Check("accepted_values_stg_subscribers_screen_type", "accepted_values", "stg_subscribers",
              "screen_type", tuple(SCREEN_TYPES), suite="domain_checks"),
        Check("accepted_values_stg_subscribers_p_segment", "accepted_values", "stg_subscribers",
              "p_segment", tuple(SEGMENTS), suite="domain_checks"),
        Check("accepted_values_stg_complaints_sr_classification", "accepted_values", "stg_complaints",
              "sr_classification", tuple(COMPLAINT_CLASSES), suite="domain_checks"),
        Check("churn_msisdn_exists_in_subscribers", "relationships", "stg_churn", "msisdn",
              parent_table="stg_subscribers", parent_column="msisdn", suite="domain_checks"),
        Check("complaint_msisdn_exists_in_subscribers", "relationships", "stg_complaints", "msisdn",
              parent_table="stg_subscribers", parent_column="msisdn", suite="domain_checks"),
        Check(f"not_null_{MART}_total_subs", "not_null", MART, "total_subs", suite="domain_checks"),
    ]
    return out


def all_checks() -> list[Check]:
    return key_tests() + domain_checks()
