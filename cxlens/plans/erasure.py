"""Erasing the data of lines that left, from every stored table and from the mart built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.functions.columns import repaired_key
from cxlens.operators import mart
from cxlens.plans.kpi import MART_TABLE
from cxlens.schemas import SOURCES
from cxlens.session import new_work_dir
from cxlens.sources import read_source
from cxlens.sources.catalog import publish_version, read_table, remove_version, replace_table, write_version

TABLES = (*SOURCES, "location_history", "network_history")
LAYER = "kept"


def lines_that_left(churn_label: DataFrame, left_by: dt.date) -> DataFrame:
    """The keys of lines with a churn label up to a date, without white space and '+'."""
    return churn_label.where(F.col("dt") <= F.lit(left_by)).select(repaired_key("msisdn").alias("_key")).where("_key is not null").distinct()


def without_lines(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows but those of the given lines, also under keys typed with white space or '+'; rows without key stay."""
    return rows.withColumn("_key", repaired_key("msisdn")).join(keys, "_key", "left_anti").select(*rows.columns)


def erase_lines(spark: SparkSession, root: str, left_by: dt.date) -> DataFrame:
    """Replace each stored table below ``root`` by one without the lines that left, and rebuild the mart.

    One row a table: table_name, rows_before, rows_erased, rows_after.  Older
    versions still hold the erased rows until whoever wrote them removes them.
    """
    keys = lines_that_left(read_table(spark, LAYER, "churn_label", root), left_by).checkpoint()
    report = []
    for name in TABLES:
        stored = read_table(spark, LAYER, name, root)
        before = stored.count()
        after = replace_table(spark, without_lines(stored, keys), LAYER, name, root).count()
        report.append((name, before, before - after, after))
    left = {name: read_table(spark, LAYER, name, root) for name in SOURCES}
    replace_table(spark, mart.kpi_rollup(left), LAYER, MART_TABLE, root)
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_after long")


def subscriber_erasure(spark: SparkSession, data_dir: str, left_by: dt.date = dt.date(2025, 4, 30), root: str | None = None) -> DataFrame:
    """Store copies of all tables, erase the lines that left by a date from them, and remove the first copies."""
    root = root or new_work_dir(spark, "erasure")
    copies = []
    for name in TABLES:
        copies.append(write_version(read_source(spark, data_dir, name), LAYER, name, root))
        publish_version(spark, copies[-1], LAYER, name)
    report = erase_lines(spark, root, left_by)
    for path in copies:
        remove_version(spark, path)
    return report


# Equivalent SQL for DuckDB over the same tables (registered under their source
# names); the tests check the job above against it.

_COUNTS = """
select '{0}' as table_name, count(*) as rows_before, count(*) filter (k in (select k from gone)) as rows_erased,
       count(*) filter (k is null or k not in (select k from gone)) as rows_after
from (select regexp_replace(msisdn, '[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}+]', '', 'g') as k from {0})"""

SUBSCRIBER_ERASURE_SQL = """
with gone as (select distinct regexp_replace(msisdn, '[\\s+]', '', 'g') as k from churn_label where dt <= date '2025-04-30')
""" + " union all ".join(_COUNTS.format(name) for name in TABLES)
