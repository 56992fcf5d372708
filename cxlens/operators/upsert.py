"""Current-state tables maintained by upserting dated snapshots.

The stored table is immutable per version: an upsert reads the current
version and the new snapshot rows, keeps the newest row per key and stores
the result as the table's next version (see
:func:`cxlens.sources.catalog.replace_table`).  A failed run leaves the
previous version in place, and re-applying a snapshot gives the same table
(a row only replaces the stored one when its date is later).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.sources.catalog import read_table, replace_table, table_exists


def latest_per_key(rows: DataFrame, key: str = "msisdn", version: str = "dt") -> DataFrame:
    """One row per key: the row with the greatest ``version`` (rows sharing key and version are identical).

    A map-side combined aggregation of whole rows as structs; no window, so
    a key with many snapshots never lands whole in one task.
    """
    others = [c for c in rows.columns if c not in (key, version)]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])
    best = rows.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(F.col(key), F.col("_best._v").alias(version), *[F.col(f"_best.{c}") for c in others]) \
        .select(*rows.columns)


def upsert_latest(spark: SparkSession, updates: DataFrame, layer: str, name: str,
                  key: str = "msisdn", version: str = "dt") -> DataFrame:
    """Upsert ``updates`` into ``layer.name``: per key the newest ``version`` wins; ties keep the stored row."""
    if table_exists(spark, layer, name):
        current = read_table(spark, layer, name).select(*updates.columns)
        incoming = latest_per_key(updates.where(F.col(key).isNotNull()), key, version)
        # stored rows win ties: they are compared first, an incoming row must be strictly later
        merged = (current.withColumn("_src", F.lit(1))
                  .unionByName(incoming.withColumn("_src", F.lit(0))))
        others = [c for c in updates.columns if c not in (key, version)]
        packed = F.struct(F.col(version).alias("_v"), F.col("_src"), *[F.col(c) for c in others])
        best = merged.groupBy(key).agg(F.max(packed).alias("_best"))
        state = best.select(F.col(key), F.col("_best._v").alias(version),
                            *[F.col(f"_best.{c}") for c in others]).select(*updates.columns)
    else:
        state = latest_per_key(updates.where(F.col(key).isNotNull()), key, version)
    return replace_table(spark, state, layer, name)
