"""Model jobs: churn propensity scoring and behavioural segments, trained with Spark ML."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators.features import CATEGORICAL, NUMERIC, subscriber_features
from cxlens.operators.snapshots import churned_keys
from cxlens.sources import read_sources


#: Trees are trained on rows kept in memory, at about 1 KB each.
ROWS_PER_TASK = 100_000


def held_out(msisdn: str = "msisdn") -> F.Column:
    """Subscribers whose key ends in 0 or 1 are held out for scoring."""
    return F.substring(F.col(msisdn), -1, 1).isin("0", "1")


def _prepared(df: DataFrame, numeric: list[str]) -> tuple[DataFrame, list[str]]:
    """Missing-value indicators next to the numeric features (imputed later)."""
    flags = []
    for c in numeric:
        flags.append(f"{c}_missing")
        df = df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
    for c in CATEGORICAL:
        # category labels must be non-empty: empty text and null become their own labels
        df = df.withColumn(c, F.concat(F.lit("="), F.coalesce(F.col(c), F.lit("<null>"))))
    return df, flags


def spread(df: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Deal out rows by msisdn, so that a task holds about ``rows`` of them at most, however many there are."""
    n = df.count()
    if n <= rows:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n // rows)), "msisdn")


def churn_model_pipeline(numeric: list[str], flags: list[str], seed: int = 42) -> Pipeline:
    imputed = [f"{c}_imp" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        *[StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL],
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + flags + [f"{c}_vec" for c in CATEGORICAL], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1,
                      subsamplingRate=0.8, seed=seed),
    ]
    return Pipeline(stages=stages)


def churn_propensity(spark: SparkSession, data_dir: str, end_date: dt.date = S.END_DATE,
                     seed: int = 42) -> DataFrame:
    """Train on subscribers not held out and score the held-out ones: (msisdn, churn_score, churned).

    Labels come only from the churn run of the end date; features never
    read the churn table.  Training and scoring are distributed Spark ML
    stages (gradient-boosted trees over imputed and one-hot features).
    """
    sources = read_sources(spark, data_dir)
    feats = subscriber_features(sources, end_date)
    churn = churned_keys(sources["churn_label"], end_date).select(F.col("msisdn").alias("_k"))
    labelled = feats.join(churn, F.col("msisdn") == F.col("_k"), "left").withColumn(
        "label", F.col("_k").isNotNull().cast("double")).drop("_k")
    labelled, flags = _prepared(labelled, NUMERIC)
    train = labelled.where(~held_out())
    test = labelled.where(held_out())
    model = churn_model_pipeline(NUMERIC, flags, seed).fit(spread(train))
    scored = model.transform(test)
    return scored.select("msisdn", vector_to_array("probability")[1].alias("churn_score"),
                         (F.col("label") == 1.0).alias("churned"))


SEGMENT_FEATURES = ["arpu", "voice_traffic", "data_traffic", "dl_traffic_5g", "volte_success_ratio",
                    "call_drop_ratio_2g", "dl_throughput_4g", "tenure_days"]
# heavy-tailed volumes are clustered on a log scale
LOG_FEATURES = {"arpu", "voice_traffic", "data_traffic", "dl_traffic_5g"}


def segment_model(k: int = 6, seed: int = 42) -> Pipeline:
    cols = [f"{c}_t" for c in SEGMENT_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=[f"{c}_i" for c in cols], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_i" for c in cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])


def segment_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = subscriber_features(read_sources(spark, data_dir))
    out = feats
    for c in SEGMENT_FEATURES:
        v = F.col(c)
        if c in LOG_FEATURES:
            v = F.when(v.isNotNull(), F.log1p(F.greatest(v, F.lit(0.0))))  # unknown usage is not zero usage
        out = out.withColumn(f"{c}_t", v)
    return out


def subscriber_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster current subscribers into ``k`` behavioural segments (distributed k-means).

    Output: msisdn, segment, distance (to its centre in standardised
    space) and the raw measures that describe the segment.
    """
    inputs = segment_inputs(spark, data_dir)
    model = segment_model(k, seed).fit(inputs)
    centers = model.stages[-1].clusterCenters()
    assigned = model.transform(inputs)
    # k centres: a broadcast of proven size
    centre_rows = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                        "segment int, _centre array<double>")
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(feats, F.col("_centre"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return (assigned.withColumn("segment", F.col("segment").cast("int"))
            .join(F.broadcast(centre_rows), "segment")
            .select("msisdn", "segment", dist.alias("distance"), "arpu", "voice_traffic", "data_traffic",
                    "call_drop_ratio_2g"))
