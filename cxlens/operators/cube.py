"""Counts for every combination of dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uses(at: int) -> Column:
    """Whether ``subset`` uses the dimension number ``at``."""
    return F.col("subset").bitwiseAND(1 << at) != 0


def by_subset(rows: DataFrame, dims: list[str]) -> DataFrame:
    """Each row once for every subset of ``dims``, with the others set to null.

    ``subset`` has a bit for each dimension that counts.  The copies stay in their
    row's partition, so rows that were dealt out by a key can be grouped by it
    and the dimensions without another shuffle.
    """
    copies = rows.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dims) - 1))))
    return copies.withColumns({d: F.when(uses(i), F.col(d)) for i, d in enumerate(dims)})


def mark_firsts(rows: DataFrame, key: str, dims: list[str]) -> DataFrame:
    """Add ``firsts``, with a bit for each subset of three ``dims``: whether a row is the first of its key with its values there.

    Numbered as in :func:`by_subset`.  Adding up a subset's bit over any rows counts distinct keys, so
    rows of different keys can be merged before the copies for the subsets are made.
    """
    marked = rows.withColumn("firsts", F.lit(0))
    for start in range(3):  # every subset of three is the beginning of one of these orders
        order = [dims[(start + i) % 3] for i in range(3)]
        window = Window.partitionBy(key).orderBy(*order)
        new = F.row_number().over(window) == 1
        bits = F.when(new, 1).otherwise(0) if start == 0 else F.lit(0)
        for n in range(1, 4 if start == 0 else 3):
            new = new | ~F.col(order[n - 1]).eqNullSafe(F.lag(order[n - 1]).over(window))
            bits = bits + F.when(new, 1 << sum(1 << dims.index(d) for d in order[:n])).otherwise(0)
        marked = marked.withColumn("firsts", F.col("firsts") + bits)
    return marked
