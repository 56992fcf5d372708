"""Where lines were over time, as periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens.functions import site_id


def stays(location_history: DataFrame) -> DataFrame:
    """(msisdn, site_id, since, until): each row's site from its first day to the day before ``until``.

    ``until`` is the start of the same line's next row, null for the last one.
    Repeated rows count once; the site may be null.
    """
    rows = location_history.select("msisdn", site_id().alias("site_id"), F.col("valid_from").alias("since")).distinct()
    return rows.withColumn("until", F.lead("since").over(Window.partitionBy("msisdn").orderBy("since")))
