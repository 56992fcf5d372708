"""Session helpers: recommended settings and the shared work folder.

Jobs that must cut lineage or store intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``; nothing is written to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs in this library.  AQE coalesces the
# many small shuffle partitions of narrow reports and splits skewed join
# partitions (one complaint key can hold a large share of all tickets).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # checkpoints go from the shared folder once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "cxlens", **conf: str) -> SparkSession.Builder:
    """A session builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the checkpoint folder of the session (set from
    ``spark.checkpoint.dir``).  Raises when the session has none, because a
    cluster job must not fall back to a local temporary folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No checkpoint folder: start the session with spark.checkpoint.dir "
            "set to a folder every executor can reach"
        )
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
