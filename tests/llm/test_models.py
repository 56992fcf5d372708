import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cxlens.llm import jobs, language_id, mixing, quality, toxicity


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_quality(spark, data):
    got = jobs.document_quality(spark, data).where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    rows = got.select("quality", "predicted").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) / len(own) > 0.95


def test_quality_learns_from_every_label(spark, monkeypatch):
    # made-up texts: one poor document for 60 good ones, more groups than poor documents
    monkeypatch.setattr(quality, "GROUP", 20)
    docs = spark.range(610).selectExpr("id as doc_id", "if(id % 61 = 0, repeat('BUY ', 30), concat('line ', id, ' of a plain text')) as text")
    labels = docs.selectExpr("doc_id", "if(doc_id % 61 = 0, 0, 1) as quality")
    rows = quality.labelled_groups(docs, labels)
    assert rows.where("own").count() == 610 and rows.where("label = 0").select("group").distinct().count() == 31
    found = quality.score_quality(docs, quality.fit_quality(docs, labels)).join(labels, "doc_id")
    assert found.where("predicted = quality").count() == 610


def test_pair_sums_equal_single_pairs():
    pick = np.random.default_rng(1)
    good, poor, w = pick.normal(size=(5, 3)), pick.normal(size=(4, 3)), pick.normal(size=3)
    grad, curve = np.zeros(3), np.zeros((3, 3))
    for a in good:
        for b in poor:
            p = 1 / (1 + np.exp(-(a - b) @ w))
            grad += (1 - p) * (a - b)
            curve += p * (1 - p) * np.outer(a - b, a - b)
    assert np.allclose(quality.pair_sums(good, poor, w), [*grad, *curve.ravel(), 20])


def test_threshold_where_errors_meet(spark):
    rows = spark.range(20_000).selectExpr("id % 2 as label", "id / 10000 + if(id % 2 = 1, 1, 0) as s")  # from 0 to 2, and from 1 to 3
    assert abs(quality.meeting_point(rows, 1.0, 2.0) - 1.5) < 0.01


def test_held_out_languages(spark, data):
    got = jobs.document_languages(spark, data).where("held_out").join(spark.read.parquet(f"{data}/documents.parquet"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_held_out_toxicity(spark, data):
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.toxic_documents(docs, labels.where("doc_id % 3 != 0"))
    rows = labels.where("doc_id % 3 = 0").join(found, "doc_id", "left").select("toxic", "severity").collect()
    hits = [r.severity is not None for r in rows if r.toxic == 1]
    false = [r.severity is not None for r in rows if r.toxic == 0]
    assert sum(hits) / len(hits) > 0.8 and sum(false) / len(false) < 0.01


def test_rates_reach_their_targets(spark):
    rows = spark.createDataFrame([(100, [0.9, 0.1]), (300, [0.2, 0.8]), (50, [0.5, 0.5]), (0, [0.5, 0.5])], "n_tokens long, p array<double>")
    got = rows.select("n_tokens", "p", mixing.fit_rates(rows, [0.5, 0.5]).alias("x")).collect()
    assert all(r.x >= 0 for r in got)
    for k in range(2):
        assert abs(sum(r.n_tokens * r.x * r.p[k] for r in got) / 450 - 0.5) < 0.01


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1, 1), (5, 0, 0), (None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    for docs, n in ((odd_docs, 9), (no_docs, 0)):
        assert quality.score_quality(docs, quality.fit_quality(docs, labels)).where("score between 0 and 1").count() == n
        assert toxicity.drop_toxic(docs, labels).columns == docs.columns
        assert toxicity.toxic_documents(docs, labels).where("doc_id < 3").count() == 0
        found = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
        assert len(found) == n and all(r.lang_pred == "und" for r in found if r.doc_id in (0, 1, 2))
    model = mixing.fit_domains(odd_docs, odd_docs.select("doc_id", F.col("lang").alias("domain")))
    assert mixing.mix(odd_docs, model).where("rate >= 0").count() == 9 and mixing.mix(no_docs, model).count() == 0
