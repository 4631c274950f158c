"""Held-out accuracy of the text classifiers, and odd rows.  Disguised words are made up for the tests."""

from collections import Counter

import pytest

from kestrel.llm.quality import drop_low_quality, quality_scores, run_quality_scores
from kestrel.llm.toxicity import character_model, restore, run_toxicity_scores, toxicity_scores
from kestrel.sources.tables import read_table
from tests.conftest import scale_dir


def held_out_accuracy(spark, root, scores, label):
    rows = scores.where("held_out").join(read_table(spark, root, "labels"), "doc_id").select("predicted", label).collect()
    ones = [r for r in rows if r[label] == 1]
    zeros = [r for r in rows if r[label] == 0]
    return sum(r.predicted == 1 for r in ones) / len(ones), sum(r.predicted == 0 for r in zeros) / len(zeros)


def test_quality_on_held_out_documents(spark):
    sf_dir = scale_dir("sf0.1")
    scores = run_quality_scores(spark, sf_dir)
    assert scores.count() == read_table(spark, sf_dir, "documents").count()
    kept, dropped = held_out_accuracy(spark, sf_dir, scores, "quality")
    assert kept >= 0.97 and dropped >= 0.9


def test_toxicity_on_held_out_documents(spark):
    sf_dir = scale_dir("sf0.1")
    caught, clean = held_out_accuracy(spark, sf_dir, run_toxicity_scores(spark, sf_dir), "toxic")
    assert caught >= 0.75 and clean >= 0.98  # a tenth of the toxic texts there hold no telling word


@pytest.mark.parametrize("written, word", [
    ("1d10t", "idiot"), ("s t u p i d", "stupid"), ("m.o.r.o.n", "moron"), ("looooser", "loser"), ("c00l", "cool"), ("$tup!d", "stupid"),
    ("i s s t u p i d", "is stupid"), ("m o r o n i d i o t", "moron idiot")])
def test_restore(written, word):
    text = "idiot stupid moron loser cool the and of stopping in to some is it on".split()
    assert restore(written, character_model(Counter(text))) == word


def labelled_rows(spark):
    rows = [(i, f"you are {'awful' if i % 3 else 'Awful,'} dear person {i}", 1) for i in range(30)] + [(100 + i, f"you are a fine dear person {i}", 0) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_disguised_words_and_odd_rows(spark):
    texts = ["an AWFUL thing", "so @wfu1 !", "a w f u l", "awfuuuul", "awfully", None, "", "fine 10 4 2", "x " * 40_000 + "awful"]
    docs = spark.createDataFrame([(None if t == "" else i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = [r.score >= 0.7 for r in sorted(toxicity_scores(docs, labelled_rows(spark)).collect(), key=lambda r: 6 if r.doc_id is None else r.doc_id)]
    assert got == [True, True, True, True, False, False, False, False, True]
    assert toxicity_scores(docs, labelled_rows(spark).limit(0)).where("score < 0.5").count() == len(texts)
    assert toxicity_scores(docs.limit(0), labelled_rows(spark)).count() == 0


def test_quality_of_odd_rows(spark, sf_dir):
    docs = spark.createDataFrame([(1, None, 1.0), (1, "", 1.0), (None, "A!! B!! " * 30_000, 1.0)], "doc_id long, text string, score double")
    got = quality_scores(docs, labelled_rows(spark)).collect()
    assert len(got) == 3 and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality_scores(docs, labelled_rows(spark).limit(0)).collect()} == {0.5}
    kept = drop_low_quality(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    assert kept.columns == docs.columns and all(r.doc_id for r in kept.collect())


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.toxic_words for r in sorted(toxicity_scores(docs, labelled_rows(spark)).collect(), key=lambda r: r.doc_id)]


def test_spaced_word_beside_other_letters(spark):
    assert found(spark, ["you are a a w f u l", "I a w f u l", "a w f u l a w f u l"]) == [["awful"]] * 3


def test_look_alikes_at_the_edge_of_a_word(spark):
    assert found(spark, ["so awfu1", '"@wful" it is', "awfu| thing"]) == [["awful"]] * 3


def test_long_repetitions(spark):
    assert found(spark, [f"aw{'f' * 60}ul", f"a{'W' * 5000}ful"]) == [["awful"]] * 2


def test_rare_toxic_word_among_many_labelled_texts(spark):
    """Five texts of eighteen thousand hold the word; the model learns from each of them."""
    rows = [(i, "a dear person" if i % 3 else "an awful person", int(i % 3 == 0)) for i in range(18000)] + [(18000 + i, "a dreadful person", 1) for i in range(5)]
    docs = spark.createDataFrame([(1, "how dreadful"), (2, "how awful"), (3, "how dear")], "doc_id long, text string")
    got = toxicity_scores(docs, spark.createDataFrame(rows, "doc_id long, text string, label int")).orderBy("doc_id").collect()
    assert [r.toxic_words for r in got] == [["dreadful"], ["awful"], []]
