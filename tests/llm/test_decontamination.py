import random

from cxlens.llm.decontamination import contaminated, drop_contaminated, split_items


def test_leaked_items_are_found(spark, odd_docs, no_docs):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, f"{text(n)}. {text(5)}.") for i, n in enumerate([8, 20, 50, 150, 30])] + [(9, None), (10, ""), (11, "one")]
    docs = [(100 + i, f"{text(333)} {item} {text(70)}") for i, item in items[:5]] + [(200 + i, text(500)) for i in range(40)]
    docs.append((300, text(100) + " " + items[2][1][:120] + text(100)))  # less than half of an item
    bench = split_items(spark.createDataFrame(items, "item_id long, text string"))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(table, bench).collect()} == {(100 + i, i) for i in range(5)}
    assert {r.doc_id for r in drop_contaminated(table, bench).collect()} == {i for i, _ in docs} - set(range(100, 105))
    assert drop_contaminated(odd_docs, bench).count() >= 7 and contaminated(no_docs, bench).count() == 0
    assert drop_contaminated(odd_docs, bench.limit(0)).count() == 9


def test_an_excerpt_does_not_hide_the_whole_item(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(600)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, f"{text(110)}. {text(12)}.") for i in range(20)]
    # made-up documents: the first 64 words of an item, then much other text, then all of the item
    docs = [(i, f"{' '.join(item.split()[:64])} {text(700)} {item} {text(50)}") for i, item in items]
    bench = split_items(spark.createDataFrame(items, "item_id long, text string"))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(20)}
