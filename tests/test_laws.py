"""Laws that tie the reports to each other, on the odd-rows data."""

import os

import pytest
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators.complaints import deduplicate
from cxlens.plans import complaints, quality


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def suite(spark, odd_dir):
    return {r["check_name"]: r["failures"] for r in quality.check_suite(spark, odd_dir).collect()}


def test_quarantine_splits_every_row_once(spark, odd_dir):
    quality.source_quarantine(spark, odd_dir).collect()
    for t in S.SOURCES:
        total = spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).count()
        clean = spark.table(f"clean.{t}").count()
        held = spark.table(f"quarantine.{t}")
        assert clean + held.count() == total
        assert held.where(F.size("_reasons") == 0).count() == 0


def test_unique_key_report_matches_key_tests(spark, odd_dir, suite):
    per_table = {r["table_name"]: r["count"] for r in
                 quality.check_unique_keys(spark, odd_dir).groupBy("table_name").count().collect()}
    views = {"subscribers": "stg_subscribers", "device_location": "stg_device_location",
             "network_voice": "stg_network_voice", "network_data": "stg_network_data", "churn_label": "stg_churn"}
    for t, v in views.items():
        assert per_table.get(t, 0) == suite[f"unique_{v}_msisdn"]


def test_value_and_orphan_reports_sum_to_failures(spark, odd_dir, suite):
    values = {(r["table_name"], r["column_name"]): r["s"] for r in
              quality.check_accepted_values(spark, odd_dir).groupBy("table_name", "column_name")
              .agg(F.sum("rows").alias("s")).collect()}
    for t, c, _ in S.ACCEPTED_VALUES:
        view = "stg_subscribers" if t == "subscribers" else "stg_complaints"
        assert values.get((t, c), 0) == suite[f"accepted_values_{view}_{c}"]
    orphans = {r["check_name"]: r["s"] for r in quality.check_relationships(spark, odd_dir)
               .groupBy("check_name").agg(F.sum("rows").alias("s")).collect()}
    for name in ("churn_msisdn_exists_in_subscribers", "complaint_msisdn_exists_in_subscribers"):
        assert orphans.get(name, 0) == suite[name]


def test_gate_raises_with_exactly_the_failing_checks(spark, odd_dir, suite):
    with pytest.raises(quality.QualityGateError) as failed:
        quality.quality_gate(spark, odd_dir)
    assert {r["check_name"] for r in failed.value.recorded.collect()} == {k for k, v in suite.items() if v > 0}


def test_deduplication_is_idempotent(spark, odd_dir):
    once = complaints.complaints_deduplicated(spark, odd_dir)
    twice = deduplicate(once)
    assert once.count() == twice.count() == once.select("ticket_id").distinct().count()


def test_upsert_order_does_not_matter(spark, odd_dir):
    from cxlens.operators.upsert import upsert_latest
    subs = spark.read.parquet(os.path.join(odd_dir, "subscribers.parquet"))
    dates = [r["dt"] for r in subs.select("dt").distinct().orderBy("dt").collect()]
    results = []
    for run, order in enumerate((dates, list(reversed(dates)), None)):
        name = f"subs_{run}"
        if order is None:
            state = upsert_latest(spark, subs, "t_upsert", name)
        else:
            for d in order:
                state = upsert_latest(spark, subs.where(F.col("dt") == F.lit(d)), "t_upsert", name)
        state = upsert_latest(spark, subs.where(F.col("dt") == F.lit(dates[0])), "t_upsert", name)
        results.append(sorted(map(tuple, state.collect()), key=repr))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == subs.select("msisdn").distinct().count()
