"""Source mixing against the targets computed step by step.  All rows are made up for the tests."""

import random
import re

import pytest

from kestrel.llm.mixing import curriculum, mixed_documents, training_places


def targets(sizes, passes=1.5, limit=2, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, left = {}, passes * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > limit * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = limit * sizes[s]
            left -= full[s]


def made_up_documents():
    rng = random.Random(4)
    sources = ["a"] * 400 + ["b", "é", "Z", "c"] * 30 + [None] * 50
    texts = ["w " * rng.randint(0, 60) for _ in sources]
    return [(i, t, s, 1) for i, (s, t) in enumerate(zip(sources, texts))] + [(9000, None, "b", 1), (None, "x y", "a", 1), (None, "x y", "a", 1)]


def test_targets_and_taken_words(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_key int")
    got = curriculum(docs).collect()
    again = curriculum(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.size * len(r.positions) for r in own) - want[source]) <= 60
    assert all(0 <= p <= 1 for r in got for p in r.positions) and max(len(r.positions) for r in got) == 2


def test_weights_change_over_time(spark):
    rows = [(i, "one two", "ab"[i % 2], 1) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int")
    mixed = mixed_documents(docs, schedule=((3.0, 1.0), (1.0, 3.0)), passes=1.0)
    order = [r.source for r in mixed.collect()]
    assert mixed.columns == docs.columns and len(order) == 8000
    assert order[:800].count("a") == pytest.approx(800 * 0.725, abs=60)
    assert order[-800:].count("a") == pytest.approx(800 * 0.275, abs=60)


def test_empty_table_and_blank_source(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, None, "b")], "doc_id long, text string, source string")
    assert [(r.size, r.target) for r in curriculum(docs).collect()] == [(0, 0.0)] * 2
    assert mixed_documents(docs.limit(0)).count() == 0


def test_places_are_the_training_order(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, source string, mix_key int")
    got = training_places(curriculum(docs)).collect()
    assert len(got) == docs.count() and all(len(r.places) == len(r.positions) for r in got)
    readings = sorted((place, position) for r in got for place, position in zip(r.places, r.positions))
    assert [place for place, _ in readings] == list(range(1, len(readings) + 1))
    assert [position for _, position in readings] == sorted(position for _, position in readings)
    assert training_places(curriculum(docs.limit(0))).count() == 0
