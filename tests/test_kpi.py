import datetime as dt
import math
import os
from collections import defaultdict
from itertools import product

import pytest

from cxlens.plans import churn, kpi
from tests.compare import compare

CASES = [
    ("technical_complainants", kpi.technical_complainants, kpi.TECHNICAL_COMPLAINANTS_SQL),
    ("subscriber_site", kpi.subscriber_site, kpi.SUBSCRIBER_SITE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_equivalent_sql(spark, name, job, sql, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(job(spark, path), sql, path)
    assert ok, msg


BOUNDS = {30: "Less than 1 Month", 60: "Less than 2 Months", 90: "Less than 3 Months", 180: "Less than 6 Months"}


def bucket(start, day):
    """The tenure bucket of a line, found by looking up its bound."""
    days = (day - start).days if start else math.inf
    return next((name for bound, name in BOUNDS.items() if days <= bound), "Greater than 6 Months")


def joined_rows(spark, path, dates=None):
    """Every combination of a subscriber row with its rows in the other sources, one loop at a time."""
    def read(name):
        rows = [r.asDict() for r in spark.read.parquet(f"{path}/{name}.parquet").collect()]
        keep = (dates or {}).get(name)
        return [r for r in rows if keep is None or keep[0] <= r["dt"] <= keep[1]]

    def by_key(rows):
        out = defaultdict(list)
        for r in rows:
            if r["msisdn"] is not None:
                out[r["msisdn"]].append(r)
        return out
    technical = {r["msisdn"] for r in read("complaints") if r["sr_classification"] == "Technical"}
    others = [by_key(read(n)) for n in ("device_location", "network_voice", "network_data", "churn_label")]
    for s in read("subscribers"):
        for loc, voice, data, gone in product(*[o.get(s["msisdn"], [{}]) for o in others]):
            sites = [loc.get(c) for c in ("h09toh16_site", "h17toh00_site", "h01toh08_site")]
            yield {**voice, **data, **s, "site_id": next((x for x in sites if x is not None), None),
                   "technical": s["msisdn"] in technical, "churned": bool(gone),
                   "tenure_bucket": bucket(s["line_subscription_date"], s["dt"])}


SUMS = {"total_voice_traffic": ("voice_traffic", 1), "total_data_gb": ("data_traffic", 8 << 20),
        "total_dl_4g_gb": ("dl_traffic_4g", 8 << 20), "total_dl_5g_gb": ("dl_traffic_5g", 8 << 20)}
MEANS = {"avg_arpu": "arpu", "avg_call_success_2g": "call_success_ratio_2g", "avg_volte_success": "volte_success_ratio",
         "avg_call_drop_2g": "call_drop_ratio_2g", "avg_volte_drop": "volte_drop_ratio",
         "avg_dl_throughput_4g": "dl_throughput_4g", "avg_dl_throughput_5g": "dl_throughput_5g"}


def measures(rows):
    keys = lambda flag: len({r["msisdn"] for r in rows if r["msisdn"] is not None and (flag is None or r[flag])})
    out = {"total_subs": keys(None), "total_technical_complaints": keys("technical"), "total_churned_users": keys("churned")}
    known = lambda c: [r[c] for r in rows if r.get(c) is not None]
    out |= {name: math.fsum(known(c)) / unit if known(c) else None for name, (c, unit) in SUMS.items()}
    return out | {name: math.fsum(known(c)) / len(known(c)) if known(c) else None for name, c in MEANS.items()}


def assert_groups(got, rows, columns):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[c] for c in columns)].append(r)
    found = {tuple(r[c] for c in columns): r for r in got}
    assert found.keys() == groups.keys() and len(got) == len(groups)
    for key, members in groups.items():
        for name, want in measures(members).items():
            if name in found[key]:
                have = found[key][name]
                assert have == want or math.isclose(have, want, rel_tol=1e-9), (key, name, have, want)


GROUPS = ["site_id", "screen_type", "p_segment", "class", "tenure_bucket"]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("aligned", [False, True])
def test_mart_equals_brute_force(spark, which, aligned):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    day = lambda m, d: dt.date(2025, m, d)
    dates = {"subscribers": (day(5, 1),) * 2, "network_voice": (day(6, 30),) * 2, "network_data": (day(6, 30),) * 2,
             "complaints": (day(5, 31), day(6, 30)), "churn_label": (day(5, 31),) * 2} if aligned else None
    mart = (kpi.cx_kpi_rollup_aligned if aligned else kpi.cx_kpi_rollup)(spark, path)
    got = [r.asDict() | {"class": r.sr_classification} for r in mart.collect()]
    rows = [r | {"class": "Technical" if r["technical"] else None} for r in joined_rows(spark, path, dates)]
    assert_groups(got, rows, GROUPS)


def test_subtotals_and_wide_rows_equal_brute_force(spark, sf001):
    rows = list(joined_rows(spark, sf001))
    assert kpi.subscriber_wide(spark, sf001).count() == len(rows)
    got = [r.asDict() for r in kpi.kpi_rollup_subtotals(spark, sf001).collect()]
    levels = ["site_id", "screen_type", "p_segment", "tenure_bucket"]
    for n in range(5):
        assert_groups([r for r in got if r["grouping_level"] == n], rows, levels[:n])


def test_churn_rate_by_tenure_equals_brute_force(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet").distinct().collect()
    gone = {r.msisdn for r in read("churn_label") if r.dt == dt.date(2025, 5, 31)}
    want = defaultdict(lambda: [0, 0])
    for r in read("subscribers"):
        if r.dt == dt.date(2025, 5, 1):
            group = want[r.p_segment, bucket(r.line_subscription_date, r.dt)]
            group[0] += 1
            group[1] += r.msisdn in gone
    got = {(r.p_segment, r.tenure_bucket): [r.subscribers, r.churned] for r in churn.churn_rate_by_segment_tenure(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_factorized_mart_equals_row_by_row_grouping(spark, which):
    from cxlens.operators import mart
    from cxlens.operators.staging import stage_all
    from cxlens.sources import read_sources
    staged = stage_all(read_sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], which)))
    src = {"subscribers": staged["stg_subscribers"], "device_location": staged["stg_device_location"],
           "network_voice": staged["stg_network_voice"], "network_data": staged["stg_network_data"],
           "complaints": staged["stg_complaints"], "churn_label": staged["stg_churn"]}
    a = {tuple(r[:5]): r[5:] for r in mart.kpi_rollup(src).collect()}
    b = {tuple(r[:5]): r[5:] for r in mart.rollup_from_wide(mart.subscriber_wide(src)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (k, x, y)
