"""Invariants of the KPI mart on generated sources with unique keys."""

import pytest
from pyspark.sql import functions as F

from cxlens.operators import mart
from cxlens.operators.snapshots import align
from tests.made_up import clean_sources


@pytest.fixture(scope="module")
def sources(spark):
    return clean_sources(spark, 4000)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_totals_are_conserved(sources):
    m = mart.kpi_rollup(sources)
    t = m.agg(F.sum("total_subs").alias("subs"), F.sum("total_churned_users").alias("churned"),
              F.sum("total_data_gb").alias("gb"), F.sum("total_voice_traffic").alias("voice")).first()
    assert t["subs"] == 4000
    assert t["churned"] == sources["churn_label"].count()
    gb = sources["network_data"].agg(F.sum("data_traffic")).first()[0] / 8388608
    voice = sources["subscribers"].agg(F.sum("voice_traffic")).first()[0]
    assert t["gb"] == pytest.approx(gb, rel=1e-12)
    assert t["voice"] == pytest.approx(voice, rel=1e-12)
    tech = sources["complaints"].where(F.col("sr_classification") == "Technical").select("msisdn").distinct().count()
    assert m.agg(F.sum("total_technical_complaints")).first()[0] == tech


def test_repeated_tickets_change_nothing(sources):
    again = dict(sources, complaints=sources["complaints"].unionByName(sources["complaints"]))
    assert _rows(mart.kpi_rollup(again)) == _rows(mart.kpi_rollup(sources))


def test_aligned_equals_plain_on_snapshot_dates(sources):
    assert _rows(mart.kpi_rollup(align(sources))) == _rows(mart.kpi_rollup(sources))


def test_stale_rows_drop_out_after_alignment(sources):
    stale = sources["subscribers"].limit(50).withColumn("dt", F.lit("2025-04-01").cast("date")).withColumn(
        "arpu", F.lit(99999.0))
    dirty = dict(sources, subscribers=sources["subscribers"].unionByName(stale))
    assert _rows(mart.kpi_rollup(align(dirty))) == _rows(mart.kpi_rollup(sources))


def test_fast_path_equals_default_on_unique_keys(sources):
    import math
    a = {tuple(r[:5]): r[5:] for r in mart.kpi_rollup(sources).collect()}
    b = {tuple(r[:5]): r[5:] for r in mart.kpi_rollup(sources, assume_unique_keys=True).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert all((x is None and y is None) or math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a[k], b[k]))
