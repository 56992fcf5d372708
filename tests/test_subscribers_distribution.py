import math
import os

import pytest
from pyspark.sql import functions as F

from cxlens.plans import distribution as dist
from cxlens.plans import subscribers as sb
from tests.compare import compare, duck

CASES = [
    ("snapshot_inventory", sb.snapshot_inventory, sb.SNAPSHOT_INVENTORY_SQL),
    ("subscriber_latest_snapshot", sb.subscriber_latest_snapshot, sb.SUBSCRIBER_LATEST_SNAPSHOT_SQL),
    ("subscriber_snapshot_changes", sb.subscriber_snapshot_changes, sb.SUBSCRIBER_SNAPSHOT_CHANGES_SQL),
    ("data_traffic_quantiles", dist.data_traffic_quantiles, dist.DATA_TRAFFIC_QUANTILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_equivalent_sql(spark, name, job, sql, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(job(spark, path), sql, path)
    assert ok, msg


def _exact(path, sql):
    con = duck(path)
    try:
        return {r[0]: r[1:] for r in con.execute(sql).fetchall()}
    finally:
        con.close()


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_by_site_within_bound(spark, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    from cxlens.plans import sites
    got = {r["site_id"]: r["estimated_subscribers"]
           for r in sites.approx_distinct_subscribers_by_site(spark, path).collect()}
    exact = _exact(path, "select coalesce(h09toh16_site, h17toh00_site, h01toh08_site), count(distinct msisdn) "
                         "from device_location group by 1")
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k][0]) for k in exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_daily_complainants_within_bound(spark, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r["dt"]: r["estimated_complainants"] for r in dist.approx_daily_complainants(spark, path).collect()}
    exact = _exact(path, "select dt, count(distinct msisdn) from complaints "
                         "where sr_classification = 'Technical' and msisdn is not null group by dt")
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k][0]) for k in exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bound(spark, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    con = duck(path)
    vals = {}
    for st, v in con.execute(f"select * from {dist._TRAFFIC} t").fetchall():
        vals.setdefault(st, []).append(v)
    con.close()
    rows = dist.data_traffic_quantiles_approx(spark, path).collect()
    assert {r["screen_type"] for r in rows} == set(vals)
    for r in rows:
        xs = sorted(vals[r["screen_type"]])
        n = len(xs)
        assert r["n"] == n
        for name, q in dist.QUANTILES.items():
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_sample_is_reproducible_and_sized(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = sb.subscriber_sample(spark, path, fraction=0.1, seed=7)
    b = sb.subscriber_sample(spark, path, fraction=0.1, seed=7)
    c = sb.subscriber_sample(spark, path, fraction=0.1, seed=8)
    ka = {r["msisdn"] for r in a.select("msisdn").collect()}
    assert ka == {r["msisdn"] for r in b.repartition(3).select("msisdn").collect()}
    assert ka != {r["msisdn"] for r in c.select("msisdn").collect()}
    n = a.sparkSession.read.parquet(os.path.join(path, "subscribers.parquet")).where(
        F.col("dt") == "2025-05-01").select("msisdn").distinct().count()
    assert a.count() == len(ka)
    assert abs(len(ka) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_latest_snapshot_upsert_is_idempotent(spark):
    from cxlens.operators.upsert import upsert_latest
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    subs = spark.read.parquet(os.path.join(path, "subscribers.parquet"))
    spark.sql("DROP TABLE IF EXISTS `t_current`.`subs`")
    once = upsert_latest(spark, subs, "t_current", "subs")
    rows1 = sorted(map(tuple, once.collect()), key=repr)
    # re-applying a snapshot, and applying the older one after the newer, change nothing
    again = upsert_latest(spark, subs.where(F.col("dt") == "2025-04-01"), "t_current", "subs")
    rows2 = sorted(map(tuple, again.collect()), key=repr)
    assert rows1 == rows2
