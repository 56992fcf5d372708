"""Hand-built edge cases for the KPI mart and the checks (all rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators import mart
from cxlens.operators.checks import VIEW_SOURCES
from cxlens.operators.staging import stage_all
from cxlens.plans.quality import check_report

BASE = dt.date(2025, 5, 1)
NET = dt.date(2025, 6, 30)
CHURN = dt.date(2025, 5, 31)

# key: (tenure days or None, arpu, voice, sites or None, voice kpis, data kpis, tickets, churned)
FIXTURE = {
    "A": (30, 10, 100, ("S1", "S2", "S3"), (0.75, 0.25), (8388608, 4194304, 2097152, 10, 100),
          [("Technical", NET), ("Technical", CHURN), ("Billing", NET)], True),
    "B": (1, 20, 200, (None, "S1", "S3"), None, None, [("Technical", dt.date(2025, 5, 30))], False),
    "C": (31, 30, 300, (None, None, "S1"), (1.0, 0.0), (16777216, 8388608, 0, 20, 200), [("Billing", NET)], False),
    "D": (60, 40, 400, ("S1", None, None), (0.5, 0.5), (8388608, 0, 0, 40, 100), [], False),
    "E": (61, 50, 500, ("S1", None, None), None, None, [], False),
    "F": (90, 60, 600, ("S1", None, None), None, None, [], False),
    "G": (91, 70, 700, ("S1", None, None), None, None, [], False),
    "H": (180, 80, 800, ("S1", None, None), None, None, [], False),
    "I": (181, 90, 900, ("S1", None, None), None, None, [], True),
    "J": (None, 100, 1000, (None, None, None), None, None, [], False),
    "K": (-5, 110, 1100, None, None, None, [], False),
}


def fixture_sources(spark, repeat_a_location=False):
    subs, loc, voice, data, tickets, churn = [], [], [], [], [], []
    tid = 0
    for k, (ten, arpu, vt, sites, v, d, tk, ch) in FIXTURE.items():
        start = None if ten is None else BASE - dt.timedelta(days=ten)
        subs.append((k, BASE, "PP", start, "Smartphone", "Mass", float(arpu), float(vt), 0.875, 0.03125))
        if sites is not None:
            loc.append((k, *sites))
            if repeat_a_location and k == "A":
                loc.append((k, *sites))
        if v is not None:
            voice.append((k, NET, *v))
        if d is not None:
            data.append((k, NET, *[float(x) for x in d]))
        for cls, day in tk:
            tid += 1
            tickets.append((k, day, cls, tid, dt.datetime.combine(day, dt.time(9)),
                            dt.datetime.combine(day, dt.time(10)), None))
        if ch:
            churn.append((k, CHURN))
    tickets.append(("Z", NET, "Technical", 999, dt.datetime(2025, 6, 30, 9), dt.datetime(2025, 6, 30, 9, 5), None))
    churn.append(("Z", CHURN))
    mk = spark.createDataFrame
    return {
        "subscribers": mk(subs, S.SUBSCRIBERS), "device_location": mk(loc, S.DEVICE_LOCATION),
        "network_voice": mk(voice, S.NETWORK_VOICE), "network_data": mk(data, S.NETWORK_DATA),
        "complaints": mk(tickets, S.COMPLAINTS), "churn_label": mk(churn, S.CHURN_LABEL),
    }


EXPECTED = {
    ("S1", "Technical", "Less than 1 Month"): (2, 2, 1, 15.0, 300.0, 0.75, 0.25, 1.0, 0.5, 0.25, 10.0, 100.0),
    ("S1", None, "Less than 2 Months"): (2, 0, 0, 35.0, 700.0, 0.75, 0.25, 3.0, 1.0, 0.0, 30.0, 150.0),
    ("S1", None, "Less than 3 Months"): (2, 0, 0, 55.0, 1100.0, None, None, None, None, None, None, None),
    ("S1", None, "Less than 6 Months"): (2, 0, 0, 75.0, 1500.0, None, None, None, None, None, None, None),
    ("S1", None, "Greater than 6 Months"): (1, 0, 1, 90.0, 900.0, None, None, None, None, None, None, None),
    (None, None, "Greater than 6 Months"): (1, 0, 0, 100.0, 1000.0, None, None, None, None, None, None, None),
    (None, None, "Less than 1 Month"): (1, 0, 0, 110.0, 1100.0, None, None, None, None, None, None, None),
}
MEASURES = ["total_subs", "total_technical_complaints", "total_churned_users", "avg_arpu", "total_voice_traffic",
            "avg_call_success_2g", "avg_call_drop_2g", "total_data_gb", "total_dl_4g_gb", "total_dl_5g_gb",
            "avg_dl_throughput_4g", "avg_dl_throughput_5g"]


def _mart(sources):
    staged = stage_all(sources)
    return staged, mart.kpi_rollup({s: staged[v] for v, s in VIEW_SOURCES.items()})


def test_golden_mart(spark):
    _, m = _mart(fixture_sources(spark))
    rows = m.collect()
    assert len(rows) == 7
    got = {(r["site_id"], r["sr_classification"], r["tenure_bucket"]): tuple(r[c] for c in MEASURES) for r in rows}
    assert got == EXPECTED
    assert all(r["screen_type"] == "Smartphone" and r["p_segment"] == "Mass" and r["avg_volte_success"] == 0.875
               and r["avg_volte_drop"] == 0.03125 for r in rows)


def test_golden_checks(spark):
    staged, m = _mart(fixture_sources(spark))
    report = {r["check_name"]: r["failures"] for r in check_report(staged, m).collect()}
    assert report.pop("churn_msisdn_exists_in_subscribers") == 1
    assert report.pop("complaint_msisdn_exists_in_subscribers") == 1
    assert all(v == 0 for v in report.values())


def test_fan_out_variant(spark):
    staged, m = _mart(fixture_sources(spark, repeat_a_location=True))
    row = m.where((F.col("sr_classification") == "Technical")).first()
    assert (row["total_subs"], row["total_technical_complaints"], row["total_churned_users"]) == (2, 2, 1)
    assert row["avg_arpu"] == pytest.approx(40 / 3)
    assert row["total_voice_traffic"] == 400.0
    assert (row["total_data_gb"], row["total_dl_4g_gb"], row["total_dl_5g_gb"]) == (2.0, 1.0, 0.5)
    report = {r["check_name"]: r["failures"] for r in check_report(staged, m).collect()}
    assert report["unique_stg_device_location_msisdn"] == 1


def test_many_copies_of_one_key(spark):
    # made-up input: one subscriber row copied 5,000 times and its location row 40 times
    src = fixture_sources(spark)
    a = src["subscribers"].where(F.col("msisdn") == "A")
    copies = a.withColumn("_r", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_r")
    loc_a = src["device_location"].where(F.col("msisdn") == "A").withColumn(
        "_r", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("_r")
    dirty = dict(src, subscribers=src["subscribers"].where(F.col("msisdn") != "A").unionByName(copies),
                 device_location=src["device_location"].where(F.col("msisdn") != "A").unionByName(loc_a))
    _, m = _mart(dirty)
    row = m.where(F.col("sr_classification") == "Technical").first()
    # A's 5,000 x 40 joined rows are summed without being built; B joins once
    assert (row["total_subs"], row["total_technical_complaints"], row["total_churned_users"]) == (2, 2, 1)
    n_a = 5000 * 40
    assert row["total_voice_traffic"] == pytest.approx(100.0 * n_a + 200.0)
    assert row["avg_arpu"] == pytest.approx((10.0 * n_a + 20.0) / (n_a + 1))
    assert row["total_data_gb"] == pytest.approx(1.0 * n_a)
