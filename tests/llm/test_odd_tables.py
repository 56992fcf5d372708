"""Operators that learn from tables: empty ones, texts without labels or languages, and columns named like their own."""

import pytest

from cxlens.llm import language_id, mixing, quality, toxicity

COLUMNS = "doc_id long, text string, lang string, label string, _id long, words string, rate double, f string"


@pytest.mark.parametrize("rows", [[], [(1, "some text", None, "x", 5, "w", 2.0, "f"), (2, None, None, "x", 5, "w", 2.0, "f")],
                                  [(i, f"word{i % 2} text", "en", "x", 5, "w", 2.0, "f") for i in range(20)]], ids=["empty", "unlabelled", "labelled"])
def test_learning_from_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(20)] if len(rows) > 2 else [], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == len(rows)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert language_id.identify_languages(docs, language_id.fit_languages(docs)).count() == len(rows)
    mixed = mixing.mix(docs, mixing.fit_domains(docs, docs.selectExpr("doc_id", "lang as domain"))).collect()
    assert len(mixed) == len(rows) and all(r.rate >= 0 for r in mixed)
