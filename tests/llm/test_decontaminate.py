"""Containment search against a brute-force comparison.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from kestrel.llm.decontaminate import contaminated_documents, drop_contaminated
from tests.llm.test_near_dedup import shingle_set


def brute_force(docs, items, share=0.8):
    found = []
    for item_id, item in items:
        width = min(5, len((item or "").split()))
        want = shingle_set(item, width) if width else set()
        for doc_id, text in docs:
            shared = len(want & shingle_set(text, width)) if want else 0
            if want and shared >= share * len(want) - 1e-9:
                found.append((doc_id, item_id, shared, len(want)))
    return sorted(found)


def made_up_tables():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 70)))) for i in range(60)] + [(90, None), (91, ""), (92, " ")]
    docs = []
    for i in range(200):
        text = rng.choices(words, k=rng.choice([0, 3, 100, 3000]))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(items)[1]
            passage = (passage or "").split()
            for _ in range(rng.randint(0, 2)):
                if passage:
                    passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = passage
        docs.append((i, " ".join(text).upper() if i % 7 == 0 else "\n".join(text)))
    return docs + [(500, None)], items


def test_equals_brute_force(spark, monkeypatch):
    docs, items = made_up_tables()
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clashing name"))
    b = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert len(want) > 100
    assert sorted(map(tuple, contaminated_documents(d, b).collect())) == want
    monkeypatch.setattr("kestrel.llm.decontaminate.BLOCK_WORDS", 400)
    assert sorted(map(tuple, contaminated_documents(d, b).collect())) == want
    kept = drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - {r[0] for r in want}



def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert contaminated_documents(docs, items.limit(0)).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 1
