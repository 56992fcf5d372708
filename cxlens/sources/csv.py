"""CSV with a header row, written and read so that every value survives a round trip.

* Text is neither trimmed nor re-quoted lossily: leading and trailing blanks
  are kept, quotes are doubled (RFC 4180), and values with line breaks are
  quoted and read back with ``multiLine``.
* Null is written as an unquoted empty field and empty text as ``""``.
  Spark's reader would turn both into null, so the reader maps the quoted
  empty field to a sentinel (a Unicode noncharacter, which never occurs in
  interchanged text) and turns it back into empty text.
* Timestamps keep microseconds; doubles are written in round-trip form.
* A declared schema is bound by column name; a missing column, and a value that
  does not fit its type, fail the read with the column's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EMPTY_SENTINEL = "\uffff\uffffempty\uffff\uffff"

_COMMON = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of header CSV parts (the folder must not exist yet)."""
    df.write.mode("errorifexists").options(**_COMMON).csv(path)


def _typed(field: T.StructField) -> Column:
    """A text column in its declared type."""
    c = F.col(f"`{field.name}`")
    value = c.try_cast(field.dataType)
    message = F.concat(F.lit(f"column {field.name} is no {field.dataType.simpleString()}: "), c)
    return F.when(c.isNotNull() & value.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(value)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV folder; with a schema, bind columns by name and fail on values that do not fit."""
    r = spark.read.options(**_COMMON, multiLine="true", emptyValue=_EMPTY_SENTINEL, mode="FAILFAST")
    if schema is None:
        df = r.option("inferSchema", "true").csv(path)
        schema = df.schema
    else:
        df = r.csv(path)  # all columns as text
        missing = [c for c in schema.fieldNames() if c not in df.columns]
        if missing:
            raise ValueError(f"{path}: {', '.join(missing)} missing")
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else _typed(f).alias(f.name) for f in schema])
