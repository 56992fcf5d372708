import os

import pytest

from cxlens.plans import quality as q
from cxlens.plans.refresh import cx_refresh
from cxlens.schemas import SOURCE_SCHEMAS
from tests.compare import compare

CASES = [
    ("check_unique_keys", q.check_unique_keys, q.CHECK_UNIQUE_KEYS_SQL),
    ("null_profile", q.null_profile, q.NULL_PROFILE_SQL),
    ("check_accepted_values", q.check_accepted_values, q.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", q.check_relationships, q.CHECK_RELATIONSHIPS_SQL),
    ("orphan_keys", q.orphan_keys, q.ORPHAN_KEYS_SQL),
    ("check_suite", q.check_suite, q.CHECK_SUITE_SQL),
    ("key_tests", q.key_tests, q.KEY_TESTS_SQL),
    ("domain_checks", q.domain_checks, q.DOMAIN_CHECKS_SQL),
    ("quality_gate", q.quality_gate, q.QUALITY_GATE_SQL),
    ("source_quarantine", q.source_quarantine, q.SOURCE_QUARANTINE_SQL),
]


def recorded(job, spark, path):
    """What a job returns, or has stored before it failed."""
    try:
        return job(spark, path)
    except q.QualityGateError as e:
        return e.recorded


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_equivalent_sql(spark, name, job, sql, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(recorded(job, spark, path), sql, path)
    assert ok, msg


@pytest.mark.parametrize("job", [q.key_tests, q.domain_checks, q.quality_gate, cx_refresh])
def test_failing_checks_end_the_job(spark, odd, tmp_path, job):
    with pytest.raises(q.QualityGateError) as e:
        job(spark, odd)
    assert e.value.recorded.where("not passed").count() == len(e.value.failing_rows) > 0
    # one made-up clean subscriber with a row in every source
    values = {"msisdn": "'966510000000'", "line_type": "'PP'", "screen_type": "'Tablet'", "p_segment": "'Mass'",
              "sr_classification": "'Other'"}
    for name, schema in SOURCE_SCHEMAS.items():
        row = [f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in schema]
        spark.sql("select " + ", ".join(row)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).where("not passed").count() == 0
