"""The daily refresh and its load and export steps.

``refresh`` loads the six sources into the raw layer, publishes the staging
views over them, rebuilds and stores the KPI mart, evaluates the 18 declared
checks and writes the report.  By default the mart is published first and
tested afterwards; the run then ends as failed when a check failed (see
:meth:`RefreshResult.raise_for_status`).  Pass ``gate_before_publish=True``
to publish the mart only after every check passed.

Run from the command line::

    python -m cxlens.plans.refresh <data_dir>

which exits with status 1 when a check fails.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators import mart
from cxlens.operators.checks import MART, VIEW_SOURCES
from cxlens.operators.staging import STAGED_COLUMNS
from cxlens.plans.quality import QualityGateError, check_report
from cxlens.sources import read_source
from cxlens.sources.catalog import publish_version, publish_view, replace_table, warehouse_root, write_version
from cxlens.sources.csv import read_csv, write_csv

RAW, STAGING, MARTS, QUALITY = "raw", "staging", "marts", "quality"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_raw(spark: SparkSession, sources: dict[str, DataFrame], layer: str = RAW) -> DataFrame:
    """Replace each raw table with its source and report (table_name, row_count) from the stored tables.

    The stored tables are written in full before they are counted, so every
    value is parsed (a bare count of a CSV source would skip unparsed columns).
    """
    counts = []
    for name, df in sources.items():
        stored = replace_table(spark, df.select(*S.SOURCE_SCHEMAS[name].fieldNames()), layer, name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    return _union(counts)


def read_declared(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The six sources read with their declared schemas, from parquet files or CSV folders."""
    if fmt == "csv":
        return {n: read_csv(spark, f"{data_dir.rstrip('/')}/{n}", s) for n, s in S.SOURCE_SCHEMAS.items()}
    return {n: read_source(spark, data_dir, n) for n in S.SOURCES}


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six sources with declared schemas into the raw layer and report row counts."""
    return load_raw(spark, read_declared(spark, data_dir))


def publish_staging(spark: SparkSession, raw_layer: str = RAW, layer: str = STAGING) -> dict[str, DataFrame]:
    """Create or replace the six staging views over the raw tables."""
    return {view: publish_view(spark, layer, view, f"`{raw_layer}`.`{src}`", cols)
            for view, (src, cols) in STAGED_COLUMNS.items()}


@dataclass
class RefreshResult:
    report: DataFrame
    failed: bool

    def raise_for_status(self) -> None:
        if self.failed:
            raise QualityGateError(self.report, self.report.where(~F.col("passed")).collect())


def refresh(spark: SparkSession, sources: dict[str, DataFrame], gate_before_publish: bool = False) -> RefreshResult:
    """Full refresh: raw tables, staging views, stored mart, then the 18 checks and their report.

    By default the mart is replaced before the checks run (publish, then
    test), so a failing check leaves the new mart published and the run
    ends as failed.  With ``gate_before_publish`` the
    new mart is stored and checked first, and replaces the current one only
    when every check passed.
    """
    load_raw(spark, sources).collect()
    staged = publish_staging(spark)
    built = mart.kpi_rollup({src: staged[v] for v, src in VIEW_SOURCES.items()})
    if gate_before_publish:
        version = write_version(built, MARTS, MART)
        report = replace_table(spark, check_report(staged, spark.read.parquet(version)), QUALITY, "check_report")
        failed = report.where(~F.col("passed")).limit(1).count() > 0
        if not failed:
            publish_version(spark, version, MARTS, MART)
        return RefreshResult(report, failed)
    stored_mart = replace_table(spark, built, MARTS, MART)
    report = replace_table(spark, check_report(staged, stored_mart), QUALITY, "check_report")
    failed = report.where(~F.col("passed")).limit(1).count() > 0
    return RefreshResult(report, failed)


def cx_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh over a data folder and return the stored check report.

    Raises :class:`QualityGateError`, which holds the report, when a check fails.
    """
    result = refresh(spark, read_declared(spark, data_dir))
    result.raise_for_status()
    return result.report


def export_csv(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each source as a header CSV folder below the new folder ``root``, read it back and compare.

    ``identical`` is multiset equality of all columns (nulls equal).  Written and
    read-back rows are dealt out once, together, and every distinct row must
    have come as often from either side.
    """
    rows = []
    for name, df in sources.items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, S.SOURCE_SCHEMAS[name])
        both = df.withColumns({"_written": F.lit(1), "_read": F.lit(0)}).unionByName(back.withColumns({"_written": F.lit(0), "_read": F.lit(1)}))
        times = both.groupBy(*df.columns).agg(F.sum("_written").alias("_written"), F.sum("_read").alias("_read"))
        rows.append(times.agg(
            F.coalesce(F.sum("_written"), F.lit(0)).alias("rows_written"), F.coalesce(F.sum("_read"), F.lit(0)).alias("rows_read"),
            (F.count_if(F.col("_written") != F.col("_read")) == 0).alias("identical")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows_written", "rows_read", "identical"))
    return _union(rows)


def csv_export(spark: SparkSession, data_dir: str, layer: str = "export") -> DataFrame:
    """Export the six sources as CSV and prove the round trip.

    Each run writes a new export folder; the stored table ``export.csv_exports``
    (table, folder, counts, identical) is replaced so it always names the
    current export, which supersedes the earlier ones.
    """
    root = f"{warehouse_root(spark)}/export/csv/run-{uuid.uuid4().hex[:16]}"
    report = replace_table(spark, export_csv(spark, read_declared(spark, data_dir), root), layer, "csv_exports")
    return report.select("table_name", "rows_written", "rows_read", "identical")


def main(argv: list[str]) -> int:
    from cxlens.session import builder
    spark = builder(app_name="cxlens-refresh").getOrCreate()
    result = refresh(spark, read_declared(spark, argv[1], argv[2] if len(argv) > 2 else "parquet"))
    result.report.show(truncate=False)
    try:
        result.raise_for_status()
    except QualityGateError as e:
        print(e, file=sys.stderr)
        return 1
    return 0


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the jobs above against it.

RAW_LOAD_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, count(*) as row_count from {t}" for t in S.SOURCES)

CSV_EXPORT_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, count(*) as rows_written, count(*) as rows_read, true as identical from {t}"
    for t in S.SOURCES)


if __name__ == "__main__":
    sys.exit(main(sys.argv))
