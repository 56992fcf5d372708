"""Layered tables: a ``raw`` layer of stored sources, ``staging`` views and a ``marts`` layer.

A stored table is a folder of versions below a warehouse root.  Writing adds a
version; publishing it creates one small marker file, which replaces the table
in one step: readers see the version before or the one after, in any session
that uses the same root.  Each session also gets a catalog view of the table's
name, for SQL.  Publishing deletes nothing; :func:`superseded_versions` names the
folders that a retention job may remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.cxlens.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the stored layers.

    ``spark.cxlens.warehouse`` when set, else a folder below the session's
    checkpoint folder (which every executor can reach).
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            from cxlens.session import shared_dir
            base = shared_dir(spark)
        root = f"{base.rstrip('/')}/cxlens-warehouse"
    return root.rstrip("/")


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def table_location(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    return f"{root or warehouse_root(spark)}/{layer}/{name}"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _files(spark, path)
    return fs.exists(p)


def _markers(spark: SparkSession, location: str) -> list[str]:
    """Names of the published versions, oldest first, each after its number."""
    fs, log = _files(spark, f"{location}/_published")
    return sorted(s.getPath().getName() for s in fs.listStatus(log)) if fs.exists(log) else []


def _version_path(location: str, marker: str) -> str:
    return f"{location}/{marker.split('-', 1)[1]}"


def write_version(df: DataFrame, layer: str, name: str, root: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Store ``df`` as a version of ``layer.name`` that readers don't see yet; returns its folder."""
    path = f"{table_location(df.sparkSession, layer, name, root)}/v{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
    return path


def publish_version(spark: SparkSession, path: str, layer: str, name: str) -> DataFrame:
    """Make a written version the current one."""
    location, version = path.rsplit("/", 1)
    before = _markers(spark, location)
    number = int(before[-1].split("-")[0]) + 1 if before else 0
    fs, marker = _files(spark, f"{location}/_published/{number:012d}-{version}")
    fs.create(marker, False).close()
    return _named(spark, path, layer, name)


def _named(spark: SparkSession, path: str, layer: str, name: str) -> DataFrame:
    ensure_layer(spark, layer)
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, layer: str, name: str,
                  root: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace ``layer.name`` with ``df`` and return the stored rows."""
    return publish_version(spark, write_version(df, layer, name, root, partition_by), layer, name)


def table_exists(spark: SparkSession, layer: str, name: str, root: str | None = None) -> bool:
    return bool(_markers(spark, table_location(spark, layer, name, root)))


def read_table(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame:
    """The current version of a stored table, whichever session wrote it."""
    location = table_location(spark, layer, name, root)
    published = _markers(spark, location)
    if not published:
        raise LookupError(f"no stored table {layer}.{name} below {location}")
    return _named(spark, _version_path(location, published[-1]), layer, name)


def superseded_versions(spark: SparkSession, layer: str, name: str, keep: int = 1,
                        root: str | None = None) -> list[str]:
    """Folders of all published versions but the latest ``keep``, for a retention job to remove."""
    location = table_location(spark, layer, name, root)
    return [_version_path(location, m) for m in _markers(spark, location)[:-max(keep, 1)]]


def remove_version(spark: SparkSession, path: str) -> None:
    """Delete the files of a version; for jobs that wrote it themselves and have published a later one since."""
    location, version = path.rsplit("/", 1)
    if _markers(spark, location)[-1].endswith(f"-{version}"):
        raise ValueError(f"{path} is the current version")
    fs, folder = _files(spark, path)
    fs.delete(folder, True)


def publish_view(spark: SparkSession, layer: str, name: str, source: str, columns: list[str]) -> DataFrame:
    """Create or replace view ``layer.name`` as a projection of stored table ``source``."""
    ensure_layer(spark, layer)
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT {cols} FROM {source}")
    return spark.table(f"`{layer}`.`{name}`")
