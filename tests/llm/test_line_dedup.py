"""Repeated runs of lines against a brute-force search.  All texts are made up for the tests."""

import random

from kestrel.llm.line_dedup import remove_repeated_lines


def brute_force(rows, min_words):
    """Delete each line that lies in a run of enough words that also stands at an earlier place."""
    docs = []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        docs.append((doc_id, lines, [i for i, line in enumerate(lines) if line.split()]))
    seen, gone = {}, {d: set() for d, _, _ in docs}
    for doc_id, lines, filled in docs:
        for start in range(len(filled)):
            for stop in range(start + 1, len(filled) + 1):
                run = tuple(lines[i] for i in filled[start:stop])
                if sum(len(x.split()) for x in run) >= min_words and seen.setdefault(run, (doc_id, start)) != (doc_id, start):
                    gone[doc_id].update(filled[start:stop])
    return {d: ("\n".join(x for i, x in enumerate(lines) if i not in gone[d]), len(lines), len(gone[d])) for d, lines, _ in docs}


def test_equals_brute_force(spark):
    for seed, min_words in ((1, 12), (2, 5), (3, 1)):
        rng = random.Random(seed)
        pool = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 3, 9]))) for _ in range(25)] + ["", " "]
        rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 25)))) for i in range(50)]
        passage = "\n".join(rng.choices(pool, k=12))
        rows += [(100 + i, f"own line {i}\n{passage}\nlast {i}") for i in range(20)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = {r.doc_id: (r.text, r.lines, r.lines_removed) for r in remove_repeated_lines(docs, min_words).collect()}
        assert got == brute_force(rows, min_words)


def test_odd_rows(spark):
    long = "\n".join(f"line number {i}" for i in range(3000))
    rows = [(1, None, 1), (2, "", 1), (3, "a b c\nx", 1), (3, "a b c\nx", 1), (None, "a b c\ny", 1), (None, "a b c\nz", 1), (4, long, 1), (5, long + "\nnew", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content int")
    got = [(r.doc_id, r.text, r.lines_removed) for r in remove_repeated_lines(docs, 3).collect()]
    want = [(1, None, 0), (2, "", 0), (3, "a b c\nx", 0), (3, "a b c\nx", 0), (None, "y", 1), (None, "z", 1), (4, long, 0), (5, "new", 3000)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert remove_repeated_lines(docs.limit(0), 3).count() == 0
