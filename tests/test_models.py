import os

import numpy as np
from pyspark.sql import functions as F

from cxlens.plans import models


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_propensity_held_out_auc(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = models.churn_propensity(spark, path).collect()
    keys = [r["msisdn"] for r in rows]
    assert len(keys) == len(set(keys))
    assert all(k[-1] in "01" for k in keys)
    assert all(0.0 <= r["churn_score"] <= 1.0 for r in rows)
    labels = np.array([1 if r["churned"] else 0 for r in rows])
    assert labels.sum() >= 100
    assert _auc([r["churn_score"] for r in rows], labels) >= 0.65


def test_training_rows_are_spread_by_their_number(spark):
    rows = spark.range(9_000).selectExpr("cast(id as string) as msisdn").coalesce(1)
    sizes = models.spread(rows, 500).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 9_000 and max(r["count"] for r in sizes) < 1_000
    assert models.spread(rows, 9_000).rdd.getNumPartitions() == 1


def test_kmeans_assigns_nearest_centre(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    inputs = models.segment_inputs(spark, path)
    model = models.segment_model(4, 7).fit(inputs)
    centers = np.array(model.stages[-1].clusterCenters())
    got = model.transform(inputs).select("segment", F.col("features")).collect()
    for r in got:
        d = ((centers - np.asarray(r["features"])) ** 2).sum(axis=1)
        assert d[r["segment"]] <= d.min() + 1e-9
    out = models.subscriber_kmeans_segments(spark, path, k=4, seed=7)
    n = spark.read.parquet(os.path.join(path, "subscribers.parquet")).where(
        F.col("dt") == "2025-05-01").select("msisdn").distinct().count()
    assert out.count() == n
    assert out.select("segment").distinct().count() == 4
