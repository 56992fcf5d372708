"""Physical-plan properties that matter at scale."""

import re

import pytest

from cxlens.operators import mart
from cxlens.plans import churn, complainants, complaints, kpi, quality, refresh, sites, trends
from cxlens.sources import read_sources
from cxlens.streaming import sites as usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_mart_joins_share_one_partitioning(spark, sf001, no_broadcast):
    plan = _plan(kpi.build_mart(spark, sf001))
    assert "Expand" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    # each input is combined per key before its shuffle (subscriber groups and
    # sites once more by msisdn), five joins share that partitioning, one final exchange
    assert plan.count("Exchange hashpartitioning") == 9
    assert plan.count("SortMergeJoin") == 5


def test_aligned_mart_pushes_dates_to_the_scan(spark, sf001):
    plan = _plan(kpi.cx_kpi_rollup_aligned(spark, sf001))
    assert "EqualTo(dt,2025-05-01)" in plan
    assert "EqualTo(dt,2025-06-30)" in plan
    assert "GreaterThanOrEqual(dt,2025-05-31)" in plan


def test_mart_scan_prunes_columns(spark, sf001):
    plan = _plan(kpi.build_mart(spark, sf001))
    assert "line_type" not in plan


def test_ticket_sequences_are_windowed_per_key_and_hour(spark, sf001, no_broadcast):
    plan = _plan(complaints.ticket_gaps(spark, sf001))
    assert "hashpartitioning(msisdn" in plan and "_bucket" in plan
    assert "SinglePartition" not in plan


def test_top_users_limit_before_shuffle(spark, sf001):
    plan = _plan(sites.top_data_users_per_site(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_python_in_hot_queries(spark, sf001):
    for fn in (kpi.build_mart, complaints.complaint_episodes, complaints.tickets_by_segment,
               complaints.note_term_frequency, sites.kpi_by_site, churn.churn_by_complaint_status):
        assert "EvalPython" not in _plan(fn(spark, sf001)), fn.__name__


def test_totals_use_scalar_subqueries_not_cross_joins(spark, sf001, no_broadcast):
    for fn in (complaints.top_complainants, complaints.approx_heavy_complainants, sites.site_drop_outliers):
        plan = _plan(fn(spark, sf001))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, fn.__name__


def test_checks_build_no_kpis(spark, sf001, odd, no_broadcast):
    plan = _plan(quality.check_suite(spark, sf001))
    assert "arpu" not in plan and "data_traffic" not in plan
    for folder in (sf001, odd):
        sources = read_sources(spark, folder)
        counts, whole = mart.subscriber_counts(sources), mart.kpi_rollup(sources)
        whole = whole.select(*counts.columns)
        assert counts.exceptAll(whole).count() == whole.exceptAll(counts).count() == 0


def test_subtotals_do_not_shuffle_lines_for_each_level(spark, sf001, no_broadcast):
    exchanges = [x for x in _plan(kpi.kpi_rollup_subtotals(spark, sf001)).split("\n") if "Exchange " in x]
    assert len(exchanges) == 5 and not any("msisdn" in x for x in exchanges)


def test_ticket_log_is_deduplicated_once_for_shares(spark, sf001, no_broadcast):
    for fn in (complaints.top_complainants, complaints.approx_heavy_complainants):
        assert "ReusedExchange" in _plan(fn(spark, sf001)), fn.__name__


def test_network_rows_meet_one_place(spark, sf001, no_broadcast):
    joins = [x for x in _plan(trends.site_kpi_trend(spark, sf001)).split("\n") if "SortMergeJoin" in x]
    assert any("_until" in x for x in joins)


def test_lines_are_merged_before_copies_for_subsets(spark, sf001, no_broadcast):
    copies = [x for x in _plan(complainants.complainant_cube(spark, sf001)).splitlines() if "Generate explode(" in x]
    assert len(copies) == 1 and "msisdn" not in copies[0]


def test_sums_of_one_batch_stay_spread(spark, sf001, tmp_path, no_broadcast):
    spark.createDataFrame([("a", 1, 1.0, 1.0, 1, 0, 7)], usage._SUMS).write.parquet(f"{tmp_path}/sums")
    plan = _plan(usage.site_usage(spark, f"{tmp_path}/sums", read_sources(spark, sf001)["device_location"]))
    assert not re.search(r"hashpartitioning\(batch_id#\d+L?, attempt", plan)


def test_export_deals_out_each_row_once(spark, sf001, tmp_path, no_broadcast):
    churned = {"churn_label": read_sources(spark, sf001)["churn_label"]}
    plan = _plan(refresh.export_csv(spark, churned, str(tmp_path / "csv")))
    assert len(re.findall(r"Exchange hashpartitioning\((?:msisdn|dt)#", plan)) == 1
