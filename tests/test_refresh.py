import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.plans import quality
from cxlens.plans import refresh as rf
from cxlens.sources import read_source, read_sources
from cxlens.sources.catalog import read_table, replace_table, superseded_versions, warehouse_root
from cxlens.sources.csv import read_csv, write_csv
from tests.compare import compare
from tests.made_up import clean_sources


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # made-up rows for the test: blanks, quotes, line breaks, empty text and nulls
    rows = [("  a ", "x, \"q\"\r\nline2 ", 1.0000000000000002), ("", None, None), (None, "", -0.0),
            (" ال\U0001F600", "back\\slash\"", 1e-300)]
    df = spark.createDataFrame(rows, "s string, t string, d double")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_read_fails_on_bad_value(spark, tmp_path):
    path = str(tmp_path / "bad")
    write_csv(spark.createDataFrame([("1.5",)], "x string"), path)
    with pytest.raises(Exception):
        read_csv(spark, path, __import__("pyspark.sql.types", fromlist=["StructType"]).StructType.fromJson(
            {"type": "struct", "fields": [{"name": "x", "type": "long", "nullable": True, "metadata": {}}]})).collect()


def test_csv_export_identical(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = {r["table_name"]: r for r in rf.csv_export(spark, path).collect()}
    assert set(rows) == {"subscribers", "device_location", "network_voice", "network_data",
                         "complaints", "churn_label"}
    assert all(r["identical"] and r["rows_written"] == r["rows_read"] for r in rows.values())


def test_csv_export_counts_copies(spark, tmp_path, monkeypatch):
    # made-up keys: as many rows and the same distinct ones, but the wrong one comes twice
    def keys(*names):
        return spark.createDataFrame([(n, S.END_DATE) for n in names], S.CHURN_LABEL).select("msisdn", "dt")

    for k, (found, same) in enumerate([(("a", "b", "b"), False), (("a", "b"), False), (("b", "a", "a"), True)]):
        monkeypatch.setattr(rf, "read_csv", lambda *_: keys(*found))
        row = rf.export_csv(spark, {"churn_label": keys("a", "a", "b")}, f"{tmp_path}/{k}").first()
        assert (row["rows_written"], row["rows_read"], row["identical"]) == (3, len(found), same)


def test_raw_load_counts_and_rerun(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sql = "\nunion all\n".join(f"select '{t}' as table_name, count(*) as row_count from {t}"
                               for t in ["subscribers", "device_location", "network_voice", "network_data",
                                         "complaints", "churn_label"])
    ok, msg = compare(rf.raw_load(spark, path), sql, path)
    assert ok, msg
    ok, msg = compare(rf.raw_load(spark, path), sql, path)
    assert ok, msg


def test_refresh_report_equals_check_suite_and_is_idempotent(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sorted(map(tuple, rf.refresh(spark, rf.read_declared(spark, path)).report.collect()))
    again = sorted(map(tuple, rf.refresh(spark, rf.read_declared(spark, path)).report.collect()))
    assert first == again
    ok, msg = compare(rf.refresh(spark, rf.read_declared(spark, path)).report, quality.CHECK_SUITE_SQL, path)
    assert ok, msg
    assert spark.table("marts.mart_cx_kpi_rollup").count() > 0
    assert spark.table("staging.stg_complaints").columns == ["msisdn", "dt", "sr_classification"]


def test_refresh_signals_failure(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = rf.refresh(spark, read_sources(spark, path))
    assert result.failed
    with pytest.raises(quality.QualityGateError):
        result.raise_for_status()
    assert result.report.where(~F.col("passed")).count() > 0


def test_gated_refresh_keeps_previous_mart_on_failure(spark):
    bad = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    first = rf.refresh(spark, clean_sources(spark, 3000), gate_before_publish=True)
    assert not first.failed
    before = sorted(map(tuple, spark.table("marts.mart_cx_kpi_rollup").collect()), key=repr)
    assert before
    result = rf.refresh(spark, read_sources(spark, bad), gate_before_publish=True)
    assert result.failed
    after = sorted(map(tuple, spark.table("marts.mart_cx_kpi_rollup").collect()), key=repr)
    assert after == before


def test_sources_with_other_columns_fail_by_name(spark, sf001, tmp_path):
    churn = read_source(spark, sf001, "churn_label")
    for k, (df, fault) in enumerate([(churn.withColumnRenamed("dt", "day"), "dt"),
                                     (churn.withColumn("dt", F.col("dt").cast("string")), "dt is string")]):
        df.write.parquet(f"{tmp_path}/{k}/churn_label.parquet")
        with pytest.raises(ValueError, match=fault):
            read_source(spark, f"{tmp_path}/{k}", "churn_label")
    write_csv(churn.withColumnRenamed("dt", "day"), f"{tmp_path}/csv")
    with pytest.raises(ValueError, match="dt missing"):
        read_csv(spark, f"{tmp_path}/csv", churn.schema)
    write_csv(churn.withColumn("dt", F.lit("May")), f"{tmp_path}/typed")
    with pytest.raises(Exception, match="column dt is no date"):
        read_csv(spark, f"{tmp_path}/typed", churn.schema).collect()


def test_another_process_reads_the_stored_table(spark, tmp_path):
    first = replace_table(spark, spark.range(3), "shared", "numbers")
    replace_table(spark, spark.range(5).withColumn("more", F.lit("x")), "shared", "numbers")
    assert first.count() == 3 and read_table(spark, "shared", "numbers").count() == 5
    assert len(superseded_versions(spark, "shared", "numbers")) == 1
    code = ("import sys; from cxlens.session import builder; from cxlens.sources.catalog import read_table; "
            "s = builder('local[1]', **{'spark.ui.enabled': 'false', 'spark.sql.warehouse.dir': sys.argv[2]}).getOrCreate(); "
            "print(read_table(s, 'shared', 'numbers', sys.argv[1]).count(), s.table('shared.numbers').columns)")
    out = subprocess.run([sys.executable, "-c", code, warehouse_root(spark), str(tmp_path)], capture_output=True,
                         text=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}, timeout=120)
    assert out.stdout.split(maxsplit=1) == ["5", "['id', 'more']\n"], out.stderr
