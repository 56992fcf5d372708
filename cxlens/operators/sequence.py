"""Per-key ordered sequences that stay balanced when one key holds many rows.

A window partitioned by key alone sends all rows of a key to one task; a
key holding a third of all tickets would make that task the whole job.
Here rows are windowed per (key, time bucket), and a small table of one row
per (key, bucket) carries each bucket's last row, and the running count of
sequence breaks, into the next bucket of the same key.  The bucket table
has at most one row per key and hour, so its own per-key window is bounded
by the time range, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def bucketed_unique(df: DataFrame, key: str, time_col: str, tie_col: str,
                    bucket: Column | None = None) -> DataFrame:
    """One row per (key, tie) with ``_bucket`` (default: the hour of ``time_col``).

    Rows are hash-partitioned once by (key, bucket); the deduplication and
    the windows that follow reuse that partitioning, so copies never cost a
    second shuffle.  Rows sharing (key, tie) must be identical.
    """
    bucket = bucket if bucket is not None else F.date_trunc("hour", F.col(time_col))
    return (df.withColumn("_bucket", bucket).repartition(key, "_bucket")
            .dropDuplicates([key, "_bucket", tie_col]))


def linked(b: DataFrame, key: str, time_col: str, tie_col: str,
           break_after_micros: int | None = None) -> DataFrame:
    """Add ``_prev_time`` / ``_prev_tie`` (the previous row of the key in (time, tie) order).

    With ``break_after_micros``, also ``_seq``: the 1-based number of the
    run of rows the row belongs to, a new run starting at the key's first
    row and after every gap longer than ``break_after_micros``.  ``b`` comes
    from :func:`bucketed_unique`.
    """
    t = F.col(time_col)
    w = Window.partitionBy(key, "_bucket").orderBy(time_col, tie_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_prev_time_in", F.lag(time_col).over(w)).withColumn("_prev_tie_in", F.lag(tie_col).over(w))
    aggs = [F.max(F.struct(time_col, tie_col)).alias("_last"), F.min(time_col).alias("_first_time")]
    if break_after_micros is not None:
        gap = F.lit(break_after_micros)
        b = b.withColumn("_in_break", (F.col("_prev_time_in").isNotNull()
                                       & (micros_between(F.col("_prev_time_in"), t) > gap)).cast("long"))
        b = b.withColumn("_in_run", F.sum("_in_break").over(running))
        aggs.append(F.sum("_in_break").alias("_in_total"))
    per_bucket = b.groupBy(key, "_bucket").agg(*aggs)
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry = per_bucket.withColumn("_carry", F.lag("_last").over(wb))
    cols = [key, "_bucket", "_carry"]
    if break_after_micros is not None:
        first_break = (F.col("_carry").isNull()
                       | (micros_between(F.col(f"_carry.{time_col}"), F.col("_first_time")) > gap)).cast("long")
        carry = carry.withColumn("_first_break", first_break).withColumn(
            "_before", F.coalesce(F.sum(F.col("_first_break") + F.col("_in_total")).over(
                wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        cols += ["_first_break", "_before"]
    joined = b.join(carry.select(*cols), [key, "_bucket"], "left")
    out = (joined
           .withColumn("_prev_time", F.coalesce(F.col("_prev_time_in"), F.col(f"_carry.{time_col}")))
           .withColumn("_prev_tie", F.coalesce(F.col("_prev_tie_in"), F.col(f"_carry.{tie_col}"))))
    if break_after_micros is not None:
        out = out.withColumn("_seq", F.col("_before") + F.col("_first_break") + F.col("_in_run"))
        out = out.drop("_in_break", "_in_run", "_first_break", "_before")
    return out.drop("_prev_time_in", "_prev_tie_in", "_carry")
