"""Near-duplicate groups against a brute-force comparison of all pairs.  All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.near_dedup import drop_near_duplicates, near_duplicate_components


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    parent = {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingle_set(t, width)) for i, t in rows]
    for n, (i, x) in enumerate(sets):
        for j, y in sets[n + 1 :]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def made_up_corpus(seed, groups=12, copies=14):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, shared = [], rng.choices(vocabulary, k=60)
    for _ in range(groups):
        base = shared + rng.choices(vocabulary, k=rng.randint(20, 200))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [None, "", " \n\t ", "one", "ONE", "One two", "one  two", "é È", "É È", "x " * 5000, "x " * 6000]
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def test_components_equal_brute_force(spark):
    for seed, width, percent in ((1, 3, 85), (2, 5, 80)):
        rows = made_up_corpus(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_components(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_hot_key_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("kestrel.llm.near_dedup.BLOCK_ROWS", 5)
    monkeypatch.setattr("kestrel.llm.near_dedup.SET_ROWS", 7)
    rows = made_up_corpus(3, groups=3, copies=40)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_components(docs, 3, 85).collect()}
    assert got == {i: c for i, (_, c, _) in brute_force(rows, 3, 85).items()}


def test_missing_ids_repeated_rows_and_clashing_columns(spark):
    rows = [(None, "a b c d e f", 1, 1), (None, "a b c d e f", 2, 2), (4, "a b c d e f", 3, 3), (4, "a b c d e f", 3, 3), (2, "a b c d e f", 4, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int, component_id int")
    got = sorted(near_duplicate_components(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(None, None, True)] * 2 + [(2, 2, True)] + [(4, 2, False)] * 2
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.node for r in kept.collect()) == [1, 2, 4]
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges.limit(0)).count() == 0


def test_groups_stay_whole_when_each_reading_gives_other_edges(spark):
    """Each reading strings the 12 members of a group in another random order.  Without reuse of exchanges, each use is a reading."""
    def chain(group):
        order = random.SystemRandom().sample(range(12), 12)
        return [(12 * group + i, 12 * group + j) for i, j in zip(order, order[1:])]

    links = F.udf(chain, "array<struct<a: long, b: long>>").asNondeterministic()
    edges = spark.range(50).repartition(4).select(F.explode(links("id")).alias("edge")).select("edge.*")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.node: r.component for r in connected_components(edges).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {i: i - i % 12 for i in range(600) if i % 12}


def test_pairs_at_the_threshold_are_found(spark):
    """Pairs of 50 words in all, 40 of them shared, are links at 80 percent, however much their signatures differ."""
    rows = []
    for pair in range(8000):
        words = [f"p{pair}w{i}" for i in range(50)]
        rows += [(2 * pair, " ".join(words[:45])), (2 * pair + 1, " ".join(words[:40] + words[45:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicate_components(docs, 1, 80).where("kept").count() == 8000
