"""Subscriber-to-site resolution shared by the site analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.functions import site_id


def located_sites(device_location: DataFrame) -> DataFrame:
    """Distinct (msisdn, site_id) pairs with a non-null resolved site."""
    return (device_location.select("msisdn", site_id().alias("site_id"))
            .where(F.col("msisdn").isNotNull() & F.col("site_id").isNotNull()).distinct())


def subscriber_sites(subscribers: DataFrame, device_location: DataFrame) -> DataFrame:
    """Each subscriber once per distinct resolved site, or once with a null site when it has none.

    ``subscribers`` holds one row per msisdn; all of its columns are kept.
    """
    sites = located_sites(device_location).withColumnRenamed("msisdn", "_loc_key")
    return subscribers.join(sites, F.col("msisdn") == F.col("_loc_key"), "left").drop("_loc_key")
