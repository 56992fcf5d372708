"""The whole way from documents to a weighted corpus.  All texts, insults and credentials are made up for the test."""

import random

import corpus_pipeline

ITEM = ("Which river flows through the old town of the northern harbour before it reaches the open sea near the lighthouse?\n"
        "The long grey river of the north.")
COLUMNS = "doc_id long, text string, lang string, label string, words string"


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(12)
    known = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    insults = ["vilegrub", "mudbrain", "rotsnout"]
    toxic = set(range(0, 800, 5))
    texts = {i: rng.choices(known, k=60) + (rng.choices(insults, k=6) if i in toxic else []) for i in range(800)}
    texts = {i: " ".join(rng.sample(w, len(w))) for i, w in texts.items()}
    texts |= {801: texts[1], 802: texts[2] + " more", 803: " ".join(rng.choices(known, k=30)) + " " + ITEM,
              804: " ".join(rng.choices(known, k=30)) + " password=abcdef123456", 805: None, 806: ""}
    docs = [(i, t, "en" if i % 3 else "fr", "x", "y") for i, t in texts.items()]
    # a quarter of the toxic documents has no label
    write_tables(spark, tmp_path, docs, [(i, 1, int(i in toxic)) for i in range(600)])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # the toxicity model may err on 1 % of the documents, all of them without a label; the other stages are exact
    wrong = got.keys() ^ (texts.keys() - toxic - {801, 802, 803})
    assert len(wrong) <= 8 and all(600 <= i < 800 for i in wrong)
    assert got[804].text.endswith(" [secret]") and all(got[i].text == texts[i] for i in got if i != 804)
    assert all(r.rate >= 0 and r.label == "x" and r.words == "y" for r in got.values())


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
