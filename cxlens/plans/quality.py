"""Data-quality jobs: key and domain checks, profiles, orphan reports, quarantine and the gate."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators import checks as declared
from cxlens.operators import mart
from cxlens.operators.quality import keys_of, orphans, run_checks
from cxlens.operators.staging import stage_all
from cxlens.sources import read_source, read_sources
from cxlens.sources.catalog import replace_table
from cxlens.sources.tables import table_path

KEYED_SOURCES = ["subscribers", "device_location", "network_voice", "network_data", "churn_label"]
CHILD_SOURCES = ["device_location", "network_voice", "network_data", "complaints", "churn_label"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def checked_tables(staged: dict[str, DataFrame], mart_df: DataFrame) -> dict[str, DataFrame]:
    return {**staged, declared.MART: mart_df}


def check_report(staged: dict[str, DataFrame], mart_df: DataFrame, checks=None) -> DataFrame:
    """The 18-row check report over staged views and the mart."""
    return run_checks(checked_tables(staged, mart_df), checks or declared.all_checks())


def _staged_and_mart(spark: SparkSession, data_dir: str):
    staged = stage_all(read_sources(spark, data_dir))
    # the checks look at the mart's total_subs alone, so nothing else of it is built
    m = mart.subscriber_counts({src: staged[v] for v, src in declared.VIEW_SOURCES.items()})
    return staged, m


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's 18 declared checks, one report row per check."""
    staged, m = _staged_and_mart(spark, data_dir)
    return check_report(staged, m)


class QualityGateError(RuntimeError):
    """Raised when a declared check fails; ``recorded`` is the stored report of the step."""

    def __init__(self, recorded: DataFrame, failing_rows: list):
        self.recorded = recorded
        self.failing_rows = failing_rows
        names = ", ".join(f"{r['check_name']}={r['failures']}" for r in failing_rows)
        super().__init__(f"{len(failing_rows)} data-quality check(s) failed: {names}")


def record(spark: SparkSession, report: DataFrame, name: str, layer: str = "quality") -> DataFrame:
    """Store a check report, then raise :class:`QualityGateError` if any of its checks failed."""
    stored = replace_table(spark, report, layer, name)
    failing = stored.where(~F.col("passed")).collect()  # one row per declared check at most
    if failing:
        raise QualityGateError(stored, failing)
    return stored


def key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 key tests: msisdn unique and present in five staged views, total_subs present.

    The report is stored; the step raises when a test fails.
    """
    staged, m = _staged_and_mart(spark, data_dir)
    return record(spark, check_report(staged, m, declared.key_tests()).drop("suite"), "key_tests")


def domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 7 domain checks: accepted values, key relationships, total_subs present.

    The report is stored; the step raises when a check fails.
    """
    staged, m = _staged_and_mart(spark, data_dir)
    return record(spark, check_report(staged, m, declared.domain_checks()).drop("suite"), "domain_checks")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the failing checks of the suite, and raise when there are any.

    Run it before anything downstream is published.
    """
    return record(spark, check_suite(spark, data_dir).where(~F.col("passed")), "failed_checks")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key held by more than one row of a one-row-per-key source.

    ``distinct_rows`` counts different rows (all columns, nulls equal).  Two
    aggregations, both map-side combined: by all columns, then by key.
    """
    parts = []
    for t in KEYED_SOURCES:
        df = read_source(spark, data_dir, t)
        per_row = df.where(F.col("msisdn").isNotNull()).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy("msisdn").agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.where(F.col("rows") > 1).select(
            F.lit(t).alias("table_name"), "msisdn", "rows", "distinct_rows"))
    return _union(parts)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of every source, one scan per source."""
    parts = []
    for t in S.SOURCES:
        df = spark.read.parquet(table_path(data_dir, t))  # undeclared columns count too
        one = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)]))
        parts.append(one.select(F.lit(t).alias("table_name"), F.col("_rows").alias("row_count"),
                                rows.alias("r"))
                     .select("table_name", "r.column_name", "row_count", "r.null_count"))
    return _union(parts)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category value outside its declared list, with the rows holding it."""
    parts = []
    for t, c, values in S.ACCEPTED_VALUES:
        df = read_source(spark, data_dir, t)
        bad = df.where(F.col(c).isNotNull() & ~F.col(c).isin(values))
        parts.append(bad.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows"))
    return _union(parts)


RELATIONSHIP_CHECKS = [
    ("churn_msisdn_exists_in_subscribers", "churn_label"),
    ("complaint_msisdn_exists_in_subscribers", "complaints"),
]


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint and churn keys with no subscriber row, per declared relationship check."""
    parent = read_source(spark, data_dir, "subscribers")
    parts = []
    for name, child in RELATIONSHIP_CHECKS:
        o = orphans(read_source(spark, data_dir, child), "msisdn", parent)
        parts.append(o.select(F.lit(name).alias("check_name"), F.col("value").alias("msisdn"), "rows"))
    return _union(parts)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan and null keys of every child source against the subscriber base."""
    parent_keys = keys_of(read_source(spark, data_dir, "subscribers")).withColumn("_has_parent", F.lit(True))
    parts = []
    for t in CHILD_SOURCES:
        per_key = read_source(spark, data_dir, t).groupBy("msisdn").agg(F.count(F.lit(1)).alias("_n"))
        flagged = per_key.join(parent_keys, F.col("msisdn") == F.col("_parent_key"), "left")
        orphan = F.col("msisdn").isNotNull() & F.col("_has_parent").isNull()
        parts.append(flagged.agg(
            F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
            F.sum(F.when(F.col("msisdn").isNull(), F.col("_n")).otherwise(0)).alias("null_key_rows"),
            F.sum("_n").alias("row_count")).select(
            F.lit(t).alias("table_name"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("orphan_rows", "orphan_keys", "null_key_rows", "row_count")]))
    return _union(parts)


_DECLARED_LISTS = {
    "subscribers": [("line_type", S.LINE_TYPES), ("screen_type", S.SCREEN_TYPES), ("p_segment", S.SEGMENTS)],
    "complaints": [("sr_classification", S.COMPLAINT_CLASSES)],
}


def flag_rows(df: DataFrame, table: str, parent: DataFrame) -> DataFrame:
    """Source rows with ``_reasons``: the rules each row breaks (empty when clean).

    Per-key facts (how many rows share the key, whether the subscriber base
    has it) are computed on one row per key and joined back once; adaptive
    execution splits the rows of a key that holds many.
    """
    key = F.col("msisdn")
    check_orphans = table != "subscribers"
    check_repeats = table != "complaints"
    per_key = df.where(key.isNotNull()).groupBy("msisdn").agg(F.count(F.lit(1)).alias("_key_rows"))
    if check_orphans:
        per_key = per_key.join(keys_of(parent).withColumn("_has_parent", F.lit(True)),
                               F.col("msisdn") == F.col("_parent_key"), "left").drop("_parent_key")
    else:
        per_key = per_key.withColumn("_has_parent", F.lit(True))
    info = per_key.select(F.col("msisdn").alias("_k"), "_key_rows", "_has_parent")
    rows = df.join(info, F.col("msisdn") == F.col("_k"), "left")
    unexpected = None
    for c, values in _DECLARED_LISTS.get(table, []):
        cond = F.col(c).isNotNull() & ~F.col(c).isin(values)
        unexpected = cond if unexpected is None else (unexpected | cond)
    reasons = [F.when(key.isNull(), F.lit("null_key"))]
    if check_orphans:
        reasons.append(F.when(key.isNotNull() & F.col("_has_parent").isNull(), F.lit("orphan_key")))
    if unexpected is not None:
        reasons.append(F.when(unexpected, F.lit("unexpected_value")))
    if check_repeats:
        reasons.append(F.when(F.col("_key_rows") > 1, F.lit("repeated_key")))
    return rows.select(*df.columns, F.filter(F.array(*reasons), lambda r: r.isNotNull()).alias("_reasons"))


def quarantine(spark: SparkSession, sources: dict[str, DataFrame], layer: str = "quality") -> DataFrame:
    """Split every source into clean rows and quarantined rows with reasons; count per reason.

    Each source is flagged in one pass and stored once as ``layer.<table>_checked``,
    partitioned by ``_status``.  Views ``clean.<table>`` (rows breaking no
    rule) and ``quarantine.<table>`` (rows with their reasons) select one
    partition each; the counts are read back from the stored quarantined
    partition.
    """
    parent = sources["subscribers"]
    counts = []
    for t in S.SOURCES:
        flagged = flag_rows(sources[t], t, parent).withColumn(
            "_status", F.when(F.size("_reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean")))
        stored = replace_table(spark, flagged, layer, f"{t}_checked", partition_by=["_status"])
        cols = ", ".join(f"`{c}`" for c in sources[t].columns)
        for view_layer, status, extra in (("clean", "clean", ""), ("quarantine", "quarantined", ", `_reasons`")):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{view_layer}`")
            spark.sql(f"CREATE OR REPLACE VIEW `{view_layer}`.`{t}` AS SELECT {cols}{extra} "
                      f"FROM `{layer}`.`{t}_checked` WHERE `_status` = '{status}'")
        q = stored.where(F.col("_status") == "quarantined")
        counts.append(q.select(F.explode("_reasons").alias("reason"))
                      .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(t).alias("table_name"), "reason", "rows"))
    return _union(counts)


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every source row, set failing rows aside with reasons, count per table and reason."""
    return quarantine(spark, read_sources(spark, data_dir))


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

def _unique_sql(t: str) -> str:
    return f"""
select '{t}' as table_name, a.msisdn, a.rows, b.distinct_rows
from (select msisdn, count(*) as rows from {t} where msisdn is not null
      group by msisdn having count(*) > 1) a
join (select msisdn, count(*) as distinct_rows
      from (select distinct * from {t} where msisdn is not null) d group by msisdn) b
  on a.msisdn = b.msisdn"""


CHECK_UNIQUE_KEYS_SQL = "\nunion all\n".join(_unique_sql(t) for t in KEYED_SOURCES)

NULL_PROFILE_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) as row_count, "
    f"count(*) - count({c}) as null_count from {t}"
    for t, schema in S.SOURCE_SCHEMAS.items() for c in schema.fieldNames())


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


CHECK_ACCEPTED_VALUES_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {c} as value, count(*) as rows "
    f"from {t} where {c} is not null and {c} not in ({_in_list(v)}) group by {c}"
    for t, c, v in S.ACCEPTED_VALUES)

CHECK_RELATIONSHIPS_SQL = "\nunion all\n".join(
    f"select '{name}' as check_name, msisdn, count(*) as rows from {child} c "
    f"where msisdn is not null and not exists (select 1 from subscribers s where s.msisdn = c.msisdn) "
    f"group by msisdn"
    for name, child in RELATIONSHIP_CHECKS)

ORPHAN_KEYS_SQL = "\nunion all\n".join(f"""
select '{t}' as table_name,
       count(*) filter (where msisdn is not null and not exists
           (select 1 from subscribers s where s.msisdn = c.msisdn)) as orphan_rows,
       count(distinct msisdn) filter (where msisdn is not null and not exists
           (select 1 from subscribers s where s.msisdn = c.msisdn)) as orphan_keys,
       count(*) filter (where msisdn is null) as null_key_rows,
       count(*) as row_count
from {t} c""" for t in CHILD_SOURCES)


def _suite_sql() -> str:
    parts = []
    views = [("stg_subscribers", "subscribers"), ("stg_device_location", "device_location"),
             ("stg_network_voice", "network_voice"), ("stg_network_data", "network_data"),
             ("stg_churn", "churn_label")]
    for v, t in views:
        parts.append(f"select 'key_tests' as suite, 'unique_{v}_msisdn' as check_name, 'unique' as check_type, "
                     f"'{v}' as table_name, 'msisdn' as column_name, "
                     f"(select count(*) from (select msisdn from {t} where msisdn is not null "
                     f"group by msisdn having count(*) > 1)) as failures")
        parts.append(f"select 'key_tests', 'not_null_{v}_msisdn', 'not_null', '{v}', 'msisdn', "
                     f"(select count(*) from {t} where msisdn is null)")
    mart_nulls = "0"  # total_subs is a count
    parts.append(f"select 'key_tests', 'not_null_mart_cx_kpi_rollup_total_subs', 'not_null', "
                 f"'mart_cx_kpi_rollup', 'total_subs', {mart_nulls}")
    for t, c, v in S.ACCEPTED_VALUES:
        view = "stg_subscribers" if t == "subscribers" else "stg_complaints"
        parts.append(f"select 'domain_checks', 'accepted_values_{view}_{c}', 'accepted_values', '{view}', '{c}', "
                     f"(select count(*) from {t} where {c} is not null and {c} not in ({_in_list(v)}))")
    for name, child, view in (("churn_msisdn_exists_in_subscribers", "churn_label", "stg_churn"),
                              ("complaint_msisdn_exists_in_subscribers", "complaints", "stg_complaints")):
        parts.append(f"select 'domain_checks', '{name}', 'relationships', '{view}', 'msisdn', "
                     f"(select count(*) from {child} c where msisdn is not null and not exists "
                     f"(select 1 from subscribers s where s.msisdn = c.msisdn))")
    parts.append(f"select 'domain_checks', 'not_null_mart_cx_kpi_rollup_total_subs', 'not_null', "
                 f"'mart_cx_kpi_rollup', 'total_subs', {mart_nulls}")
    body = "\nunion all\n".join(parts)
    return (f"select suite, check_name, check_type, table_name, column_name, cast(failures as bigint) as failures, "
            f"failures = 0 as passed from ({body}) r")


CHECK_SUITE_SQL = _suite_sql()
KEY_TESTS_SQL = (f"select check_name, check_type, table_name, column_name, failures, passed "
                 f"from ({CHECK_SUITE_SQL}) s where suite = 'key_tests'")
DOMAIN_CHECKS_SQL = (f"select check_name, check_type, table_name, column_name, failures, passed "
                     f"from ({CHECK_SUITE_SQL}) s where suite = 'domain_checks'")
QUALITY_GATE_SQL = f"select * from ({CHECK_SUITE_SQL}) s where not passed"


def _quarantine_sql(t: str) -> str:
    checks = ["case when msisdn is null then 'null_key' end"]
    if t != "subscribers":
        checks.append("case when msisdn is not null and not exists (select 1 from subscribers s "
                      "where s.msisdn = r.msisdn) then 'orphan_key' end")
    lists = _DECLARED_LISTS.get(t, [])
    if lists:
        cond = " or ".join(f"({c} is not null and {c} not in ({_in_list(v)}))" for c, v in lists)
        checks.append(f"case when {cond} then 'unexpected_value' end")
    if t != "complaints":
        checks.append(f"case when msisdn is not null and (select count(*) from {t} x "
                      f"where x.msisdn = r.msisdn) > 1 then 'repeated_key' end")
    reasons = " union all ".join(f"select {c} as reason" for c in checks)
    return (f"select '{t}' as table_name, reason, count(*) as rows from {t} r, "
            f"lateral ({reasons}) x where reason is not null group by reason")


SOURCE_QUARANTINE_SQL = "\nunion all\n".join(_quarantine_sql(t) for t in S.SOURCES)


def main(argv: list[str]) -> int:
    """Run one step (key_tests, domain_checks or quality_gate) over a data folder; 1 when it fails."""
    from cxlens.session import builder
    step = {"key_tests": key_tests, "domain_checks": domain_checks, "quality_gate": quality_gate}[argv[1]]
    try:
        step(builder(app_name=f"cxlens-{argv[1]}").getOrCreate(), argv[2]).show(truncate=False)
    except QualityGateError as e:
        print(e, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
