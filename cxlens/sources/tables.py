"""Parquet sources: one file or folder per table below a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cxlens.schemas import SOURCE_SCHEMAS, SOURCES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise a ValueError that names every declared column which is missing or has another type."""
    types = {f.name: f.dataType for f in found}
    faults = [f"{f.name} is missing" if f.name not in types else
              f"{f.name} is {types[f.name].simpleString()}, not {f.dataType.simpleString()}"
              for f in declared if types.get(f.name) != f.dataType]
    if faults:
        raise ValueError(f"{source}: {'; '.join(faults)}")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source, whose columns must be as declared (other tables are read as stored).

    Column pruning and filters reach the parquet scan, so callers should
    select and filter on the returned frame rather than on a cached copy.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    check_columns(df.schema, schema, table_path(data_dir, name))
    return df.select(*schema.fieldNames())


def read_sources(spark: SparkSession, data_dir: str, names: Iterable[str] = SOURCES) -> dict[str, DataFrame]:
    return {n: read_source(spark, data_dir, n) for n in names}
