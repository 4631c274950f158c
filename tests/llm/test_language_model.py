"""The language model: exact counts, proper probabilities, and better than word frequencies on held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm.language_model import CLASSES, run_text_probabilities, seat, spelling_model, text_probabilities


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_base_score(spark):
    texts = ["The cat, the DOG.", "the cat", "", None, " é É x1 ", "dog " * 3000, "unseen words here", "the dog"]
    rows = [(i, t, i >= 6, 0) for i, t in enumerate(texts)] + [(0, texts[0], False, 0), (None, "the", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, word int")
    train = Counter(w for _, t, held, _ in rows if held is False for w in tokens(t))
    n, v = sum(train.values()), len(train)
    want = sorted((i or -1, len(tokens(t)), sum(w in train for w in tokens(t)), n,
                   round(sum(math.log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 6)) for i, t, _, _ in rows)
    got = text_probabilities(docs).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score <= 0 for r in got)
    assert text_probabilities(docs.limit(0)).count() == 0
    assert text_probabilities(docs.where("held_out")).where("score <= 0 AND train_tokens = 0").count() == 2


def test_predictions_are_distributions():
    counts = np.random.default_rng(1).poisson(0.1, (CLASSES,) * 4)
    assert np.allclose((10 ** spelling_model(counts)).sum(axis=-1), 1)


def test_number_of_tables():
    """The mean number of tables for one dish, against the seating of one customer after another."""
    rng = np.random.default_rng(2)
    drawn = seat(rng, np.full(4000, 300), np.full(4000, 5.0), 0.5)
    one_by_one = np.ones(4000)
    for seated in range(1, 300):
        one_by_one += rng.random(4000) < 5.0 / (5.0 + seated - 0.5 * one_by_one)
    assert drawn.mean() == pytest.approx(one_by_one.mean(), rel=0.03)


def test_held_out_texts_are_likelier_than_by_word_frequencies(spark, sf_dir):
    total = run_text_probabilities(spark, sf_dir).where("held_out").groupBy().sum("score", "base_score", "n_tokens").first()
    assert total["sum(score)"] > 0.95 * total["sum(base_score)"]


def test_order_of_words_counts(spark):
    rows = [(i, "the cat sat on a mat", False) for i in range(30)] + [(100, "the cat sat on a mat", True), (101, "mat on the a sat cat", True)]
    got = {r.doc_id: r for r in text_probabilities(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 3
