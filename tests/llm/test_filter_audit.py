"""The filter audit against a plain Python version, and its tries against sets of texts.  All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations
from math import factorial

import numpy as np

from kestrel.llm import filter_audit as audit


def failing(rows):
    """The letters of the filters that each (doc_id, lang, text) fails, by the filters' definitions."""
    out = []
    for doc_id, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, _, t in rows)
        out.append("".join(letter for letter, fails in (
            ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)), ("D", re.search(r"[#$%&*|]", text)), ("E", copy)) if fails))
    return out


def plain_audit(rows, good, toxic):
    out = Counter()
    for (doc_id, lang, _), failed in zip(rows, failing(rows)):
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                at = (lang or "", order, step)
                fails, gone = letter in failed, any(x in failed for x in order[: step - 1])
                out[at, "kept"] += not fails and not gone
                out[at, "removed"] += fails and not gone
                out[at, "redundant"] += fails and gone
                out[at, "unique_fails"] += failed == letter
                out[at, "good_lost"] += fails and not gone and doc_id in good
                out[at, "toxic_lost"] += fails and not gone and doc_id in toxic
                out[at, "shapley"] += factorial(5) // len(failed) if fails else 0
    return out


def made_up_documents():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["é", "ÉCOLE", "Word", "LOUD"]
    bases = [" ".join(rng.choices(words, k=rng.choice((5, 99, 100, 101, 130, 400)))) for _ in range(40)]
    bases += [None, "", " ", "\0", "a|b", " ".join(words[:100]), " ".join(words[:80] + words[:20]), " ".join(words[:80] + words[:21]), "x" * 200_000]
    bases += ["shared beginning " * 30 + str(i) for i in range(40)] + ["shared beginning " * 30]
    rows = [(i, rng.choice(("en", "de", "", None)), rng.choice(bases)) for i in rng.sample(range(1000), 400)]
    return rows + [(None, "en", bases[0])] * 3 + rows[:9] + [(rows[0][0], "xx", rows[0][2]), (rows[1][0], "en", "another text of this id")]


def test_audit_equals_plain_version(spark):
    rows = made_up_documents()
    good, toxic = {r[0] for r in rows[::3]} - {None}, {r[0] for r in rows[::5]} - {None}
    marks = [(i, int(i in good), int(i in toxic)) for i in good | toxic] + [(min(good), None, 0), (None, 1, 1), (5000, 1, 1)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, n int, failed string").repartition(7)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = audit.filter_audit(docs, labels)
    want = plain_audit(rows, good, toxic)
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert got.columns == ["part", "filter_order", "step", *measures]
    found = {((r.part, r.filter_order, r.step), m): r[m] for r in got.collect() for m in measures}
    assert found == {k: int(v) for k, v in want.items()}
    assert audit.filter_audit(docs.limit(0), labels).count() == 0


def test_failures_keep_every_row(spark):
    rows = made_up_documents()
    got = Counter()
    for r in audit.failures(spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)).collect():
        got[r.doc_id, r.lang, r.failed] += r.n
    assert got == Counter((i, lang, f) for (i, lang, _), f in zip(rows, failing(rows)))


def test_trie_ends_equal_texts_at_one_node():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(2000)]
    root = audit.Node(b"")
    nodes = {}
    for text in texts:
        assert nodes.setdefault(text, audit.terminal(root, text)) is audit.terminal(root, text)
    assert len({id(n) for n in nodes.values()}) == len(set(texts))


def test_bounds_are_short_and_split_common_beginnings():
    keys = np.unique(audit._sort_keys([b"licence text " * 9 + b"%d" % i for i in range(500)] + [b"%c" % c for c in range(97, 123)], list(range(526))))
    bounds = audit.range_bounds(keys, 10)
    sizes = np.bincount(np.searchsorted(bounds, keys, side="right"))
    assert len(sizes) == 10 and sizes.max() <= 2 * len(keys) / 10
    few = audit.range_bounds(np.unique(audit._sort_keys([b"aaaa", b"aabb", b"b", b"caa"], [0] * 4)), 4)
    assert [bytes(b) for b in few] == [b"aab", b"b", b"c"]
