"""Data-quality operators: uniqueness, missing values, accepted values, relationships.

A check passes when it finds no failures.  Failures are counted as repeated
key values for ``unique`` and as offending rows for the other kinds; only
``not_null`` treats a null as a failure.

Scale notes: every check is an aggregation.  Uniqueness and not-null share
one ``groupBy(key)`` per table (map-side combined, so a hot key costs one
row per partition); accepted values of all columns of a table share one
scan; relationship checks reduce the child to one row per key before the
anti join, so a key holding a large share of the child rows never lands
whole in one join task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A declared check.  ``table``/``column`` name the checked (child) side."""

    name: str
    type: str  # unique | not_null | accepted_values | relationships
    table: str
    column: str
    values: tuple[str, ...] = ()
    parent_table: str | None = None
    parent_column: str | None = None
    suite: str = ""
    tags: dict = field(default_factory=dict, compare=False, hash=False)


def duplicates(df: DataFrame, column: str = "msisdn") -> DataFrame:
    """Non-null values of ``column`` held by more than one row: (value, n)."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def nulls(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def unexpected(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``values``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def keys_of(parent: DataFrame, column: str = "msisdn") -> DataFrame:
    """Distinct non-null keys of a parent table, as column ``_parent_key``."""
    c = F.col(column)
    return parent.where(c.isNotNull()).select(c.alias("_parent_key")).distinct()


def orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str = "msisdn") -> DataFrame:
    """Child keys with no parent row: (value, rows), one row per orphan key.

    The child is reduced to one row per key before the anti join.
    """
    c = F.col(child_column)
    per_key = child.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.join(keys_of(parent, parent_column),
                        F.col("value") == F.col("_parent_key"), "left_anti")


def _rows(pairs: list[tuple[str, Column]]) -> Column:
    """An array of (check id, failures) structs to explode a one-row result into rows."""
    return F.explode(F.array(*[
        F.struct(F.lit(int(name)).alias("_check_id"), F.coalesce(v, F.lit(0)).cast("long").alias("failures"))
        for name, v in pairs]))


def failure_counts(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """(check_id, failures) for every check, computing shared passes once per table.

    ``check_id`` is the check's position in ``checks`` (names may repeat
    across suites).
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for i, ch in enumerate(checks):
        by_table.setdefault(ch.table, []).append(Check(str(i), ch.type, ch.table, ch.column, ch.values,
                                                       ch.parent_table, ch.parent_column, ch.suite))
    for table, chs in by_table.items():
        df = tables[table]
        # unique and not_null on the same column share one aggregation by that column
        key_cols = sorted({ch.column for ch in chs if ch.type in ("unique", "not_null")})
        for col in key_cols:
            these = [ch for ch in chs if ch.column == col and ch.type in ("unique", "not_null")]
            if all(ch.type == "not_null" for ch in these):
                one = df.agg(F.count_if(F.col(col).isNull()).alias("_nulls"))
                pairs = [(ch.name, F.col("_nulls")) for ch in these]
            else:
                per_value = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
                one = per_value.agg(
                    F.count_if(F.col("_v").isNotNull() & (F.col("_n") > 1)).alias("_dups"),
                    F.sum(F.when(F.col("_v").isNull(), F.col("_n"))).alias("_nulls"))
                pairs = [(ch.name, F.col("_dups") if ch.type == "unique" else F.col("_nulls")) for ch in these]
            parts.append(one.select(_rows(pairs).alias("r")).select("r.*"))
        accepted = [ch for ch in chs if ch.type == "accepted_values"]
        if accepted:
            one = df.agg(*[
                F.count_if(F.col(ch.column).isNotNull() & ~F.col(ch.column).isin(list(ch.values))).alias(f"_a{i}")
                for i, ch in enumerate(accepted)])
            parts.append(one.select(_rows([(ch.name, F.col(f"_a{i}")) for i, ch in enumerate(accepted)])
                                    .alias("r")).select("r.*"))
        for ch in chs:
            if ch.type == "relationships":
                orph = orphans(df, ch.column, tables[ch.parent_table], ch.parent_column or ch.column)
                parts.append(orph.agg(F.sum("rows").alias("_o")).select(
                    _rows([(ch.name, F.col("_o"))]).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One report row per check: suite, check_name, check_type, table_name, column_name, failures, passed."""
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame(
        [(ch.suite, ch.name, ch.type, ch.table, ch.column, i) for i, ch in enumerate(checks)],
        "suite string, check_name string, check_type string, table_name string, column_name string, "
        "_check_id int")
    counts = failure_counts(tables, checks)
    # the metadata frame has one row per declared check: a bounded broadcast
    report = F.broadcast(meta).join(counts, "_check_id", "left")
    return report.select(
        "suite", "check_name", "check_type", "table_name", "column_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
        "_check_id").orderBy("_check_id").drop("_check_id")
