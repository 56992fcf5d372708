"""Jobs on churn, complainants and site planning, against SQL over the same tables or brute force."""

import itertools
import math

import numpy as np
import pytest

from cxlens.plans import complainants, retention, site_planning
from tests.compare import compare, duck

JOBS = [(complainants.complainant_cube, complainants.COMPLAINANT_CUBE_SQL),
        (complainants.returning_complainants, complainants.RETURNING_COMPLAINANTS_SQL),
        (retention.churn_survival, retention.CHURN_SURVIVAL_SQL),
        (retention.churn_ticket_paths, retention.CHURN_TICKET_PATHS_SQL),
        (retention.churn_profiles, retention.CHURN_PROFILES_SQL),
        (site_planning.site_peak_lines, site_planning.SITE_PEAK_LINES_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_sql(spark, request, job, sql, folder):
    data = request.getfixturevalue(folder)
    ok, message = compare(job(spark, data), sql, data)
    assert ok, message


def test_summaries_of_many_complainants(spark, monkeypatch):
    monkeypatch.setattr(complainants, "SKETCH_SIZE", 12)  # so that the sketches estimate
    people = spark.range(60_000).selectExpr("concat('k', id) as msisdn", "id", "'Technical' as sr_classification")
    tickets = people.where("id < 40000").selectExpr("*", "date'2025-06-02' as dt").union(
        people.where("id >= 30000").selectExpr("*", "date'2025-06-09' as dt"))
    days = complainants.daily_summaries(tickets).withColumnRenamed("dt", "period")
    pairs = spark.sql("select date'2025-06-02' as period, date'2025-06-09' as later")
    got = complainants.shared_complainants(days, pairs).first()
    # the standard error with 4,096 keys is 1.6 % of all
    assert abs(got.estimated_complainants - 60_000) < 3_000 and abs(got.estimated_returning - 10_000) < 3_000


def _cheapest(counts, penalty):
    """The best of all divisions, by trying each."""
    def cost(cuts):
        edges = [0, *cuts, len(counts)]
        parts = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
        return sum(-2 * s * math.log(s / n) if s else 0 for s, n in parts) + penalty * len(cuts)
    options = [(cost(c), len(c), c) for k in range(len(counts)) for c in itertools.combinations(range(1, len(counts)), k)]
    least = min(options)[0]
    return [0, *min(o[1:] for o in options if o[0] <= least + 1e-9)[1]]


def test_divisions_equal_brute_force():
    rng = np.random.default_rng(8)
    for _ in range(60):
        counts = rng.poisson(rng.choice([0, 1, 9], size=3).repeat(3))
        assert site_planning.stretches(counts, 1.5) == _cheapest(counts.tolist(), 1.5), counts
    assert site_planning.stretches(np.full(90, 4), 3 * math.log(90)) == [0]
    assert site_planning.stretches(np.repeat([2, 9, 2], 30), 3 * math.log(90)) == [0, 30, 60]


def test_shifts_of_sites(spark, odd):
    daily = """
        select site_id, (dt - (select min(dt) from complaints))::int as day, count(distinct c.msisdn) as n
        from complaints c join (select msisdn, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) as site_id from device_location) l
          on c.msisdn = l.msisdn
        where sr_classification = 'Technical' and site_id is not null group by 1, 2"""
    con = duck(odd)
    first, n = con.execute("select min(dt), (max(dt) - min(dt) + 1)::int from complaints").fetchone()
    sites = {}
    for site, day, count in con.execute(daily).fetchall():
        sites.setdefault(site, [0] * n)[day] = count
    want = {}
    for site, counts in sites.items():
        cuts = site_planning.stretches(np.array(counts), 3 * math.log(n)) + [n]
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(cuts, cuts[1:])]
        want |= {(site, cut): (a, b) for cut, a, b in zip(cuts[1:], means, means[1:])}
    got = {(r.site_id, (r.dt - first).days): (r.level_before, r.level_after) for r in site_planning.site_complaint_shifts(spark, odd).collect()}
    assert want and got == want
