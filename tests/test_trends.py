import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from cxlens.operators.ranking import running_totals
from cxlens.plans import trends
from tests.compare import compare

BOTH = pytest.mark.parametrize("which", ["sf0.001", "odd"])


def rows_of(spark, which, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], which, f"{name}.parquet")).distinct().collect()


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@pytest.mark.parametrize("job,sql", [(trends.site_kpi_trend, trends.SITE_KPI_TREND_SQL),
                                     (trends.site_complaint_surges, trends.SITE_COMPLAINT_SURGES_SQL)],
                         ids=["site_kpi_trend", "site_complaint_surges"])
@BOTH
def test_matches_equivalent_sql(spark, job, sql, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(job(spark, path), sql, path)
    assert ok, msg


def test_running_totals_over_many_ranges(spark):
    rows = [(g, v, (v * 7 + len(g)) % 5) for g in ("a", "bb") for v in range(500)]
    got = running_totals(spark.createDataFrame(rows, "g string, v int, n int"), ["g"], "v", ["n"]).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_below == sum(n for g, v, n in rows if g == r.g and v < r.v)
        assert r.n_all == sum(n for g, _, n in rows if g == r.g)


@BOTH
def test_drift_equals_brute_force(spark, which):
    by_date = defaultdict(list)
    for r in rows_of(spark, which, "network_history"):
        by_date[r.dt].append(r)
    days = sorted(by_date)
    got = {(r.dt, r.measure): r for r in trends.snapshot_drift(spark, os.path.join(os.environ["TEST_DATA_DIR"], which)).collect()}
    assert got.keys() == {(d, m) for d in days[1:] for m in trends.HISTORY_MEASURES}
    for before, now in zip(days, days[1:]):
        for m in trends.HISTORY_MEASURES:
            r = got[now, m]
            a, b = (np.sort([x[m] for x in by_date[d] if x[m] is not None]) for d in (now, before))
            at = np.union1d(a, b)
            distance = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            assert (r.prev_dt, r.lines, r.prev_lines) == (before, len(by_date[now]), len(by_date[before]))
            assert same(r.null_share, 1 - len(a) / r.lines) and same(r.prev_null_share, 1 - len(b) / r.prev_lines)
            assert same(r.max_distance, distance)


@BOTH
def test_drivers_equal_brute_force(spark, which):
    def on(name, day):
        return {r.msisdn: r.asDict() for r in rows_of(spark, which, name) if r.dt == day}
    people, end = on("subscribers", dt.date(2025, 5, 1)), dt.date(2025, 6, 30)
    voice, data = on("network_voice", end), on("network_data", end)
    having = {"churned": set(on("churn_label", dt.date(2025, 5, 31))),
              "technical_complaint": {r.msisdn for r in rows_of(spark, which, "complaints")
                                      if r.sr_classification == "Technical" and dt.date(2025, 5, 31) <= r.dt <= end}}
    got = trends.experience_drivers(spark, os.path.join(os.environ["TEST_DATA_DIR"], which)).collect()
    assert len({(r.outcome, r.measure) for r in got}) == len(got) == 22
    for r in got:
        groups = {True: [], False: []}
        for key, row in people.items():
            value = {**voice.get(key, {}), **data.get(key, {}), **row}.get(r.measure)
            if value is not None:
                groups[key in having[r.outcome]].append(value)
        a, b = np.array(groups[True]), np.sort(groups[False])
        assert (r.subscribers_with, r.subscribers_without) == (len(a), len(b))
        assert same(r.mean_with, a.mean() if len(a) else None) and same(r.mean_without, b.mean() if len(b) else None)
        wins = (np.searchsorted(b, a, "left") + np.searchsorted(b, a, "right")).sum() / 2
        assert same(r.separation, wins / (len(a) * len(b)) if len(a) and len(b) else None)
