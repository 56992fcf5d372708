"""Exact positions in a sort order without a single-partition window.

``row_number()`` over a window with no (or a coarse) partition key sorts
everything in one task.  Here the rows are sorted once with Spark's
range-partitioned global sort, each row gets its position inside its
partition, and a small table of per-partition counts turns that into a
position within the whole order (or within each group).  The sorted rows
are checkpointed so the counts and the positions come from one
materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.session import shared_dir

_LOCAL_BITS = 33


def with_positions(df: DataFrame, order_by: list[Column | str], group_by: list[str] = ()) -> DataFrame:
    """Add ``_pos`` (1-based position within its group in ``order_by`` order) and ``_group_rows``.

    The order must be total within a group when positions must be
    reproducible (ties may otherwise swap positions, which never changes
    the value found at a position).
    """
    spark = df.sparkSession
    shared_dir(spark)  # a reliable checkpoint needs the shared folder
    group_by = list(group_by)
    ordered = df.orderBy(*[F.col(g) for g in group_by], *order_by)
    marked = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    marked = (marked.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    stats = marked.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_by)
    offsets = stats.select(
        "_pid", *[F.col(g).alias(f"_g_{g}") for g in group_by], "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(whole).alias("_group_rows"))
    cond = marked["_pid"] == offsets["_pid"]
    for g in group_by:
        cond = cond & marked[g].eqNullSafe(offsets[f"_g_{g}"])
    joined = marked.join(offsets, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_local") - F.col("_first") + 1).alias("_pos"),
        F.col("_group_rows"))


def nearest_rank_percentiles(df: DataFrame, value: str, group_by: list[str],
                             quantiles: dict[str, float], tie: str) -> DataFrame:
    """Exact nearest-rank percentiles: the value at position ceil(q * n) of each group's ascending order.

    ``tie`` names a column that orders equal values, so that a value repeated by
    many rows is still spread over several sort partitions.  Output: the group columns, ``n`` and one column per quantile name.
    """
    v = df.where(F.col(value).isNotNull()).select(*group_by, value, tie)
    ranked = with_positions(v, [F.col(value).asc(), F.col(tie).asc()], group_by)

    def target(q: float):
        # exact decimal arithmetic: a double q * n can land just above an integer
        return F.ceil(F.lit(repr(q)).cast("decimal(20,10)") * F.col("_group_rows"))

    picks = [F.max(F.when(F.col("_pos") == target(q), F.col(value))).alias(name)
             for name, q in quantiles.items()]
    wanted = None
    for q in quantiles.values():
        e = F.col("_pos") == target(q)
        wanted = e if wanted is None else wanted | e
    return ranked.where(wanted).groupBy(*group_by).agg(
        F.max("_group_rows").alias("n"), *picks)


def running_totals(df: DataFrame, group_by: list[str], value: str, counts: list[str]) -> DataFrame:
    """Add, for each of ``counts``, its sum over the group's rows with a smaller ``value`` and over the whole group.

    ``df`` holds one row per group and value; nulls come first.  The new columns
    are ``<count>_below`` and ``<count>_all``.  Rows are cut into ranges of values, so no
    task holds a whole group: each range adds up its own rows, and starts from
    the sums of the ranges before it.
    """
    shared_dir(df.sparkSession)
    rows = df.repartitionByRange(*group_by, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = rows.groupBy(*group_by, "_range").agg(*[F.sum(c).alias(c) for c in counts])
    group = Window.partitionBy(*group_by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*group_by, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in counts],
                         *[F.sum(c).over(group).alias(f"{c}_all") for c in counts])
    inside = Window.partitionBy(*group_by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = {f"{c}_below": F.col(f"_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in counts}
    return rows.join(starts, [*group_by, "_range"]).withColumns(below).drop("_range", *[f"_{c}" for c in counts])
