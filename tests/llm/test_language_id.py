"""Language identification against a plain Python version, and its accuracy on held-out documents."""

import os
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kestrel.llm import language_id

# Made up for the test.
TEXTS = [("the cat and the dog", "en"), ("the house, THE end", "en"), ("der hund und die katze", "de"), ("das haus und der größte hund", "de"),
         ("le chat et le chien", "fr"), ("l'été et la maison", "fr"), ("nobody knows", None), (None, "en")]


def pieces(word, order):
    if order == 0:
        return [word]
    padded = f" {word} "
    return [p for i in range(len(padded) - order + 1) if (p := padded[i : i + order]).strip() or order > 1]


def plain_votes(word):
    """By the definition: a known word's shares, else the mean over its longest known runs."""
    for order in (0, 4, 3, 2, 1):
        counts = defaultdict(Counter)
        for text, lang in TEXTS:
            for w in "".join(c.lower() if c.isalpha() else " " for c in text or "").split() if lang else []:
                counts[lang].update(pieces(w, order))
        known = set().union(*counts.values())
        found = [p for p in pieces(word, order) if p in known]
        if found:
            share = {p: [(counts[lang][p] + 0.5) / (counts[lang].total() + 0.5 * len(known)) for lang in ("de", "en", "fr")] for p in found}
            return [sum(log(share[p][i] / sum(share[p])) for p in found) / len(found) for i in range(3)]
    return [0.0, 0.0, 0.0]


def test_words_fall_back_to_shorter_runs(spark):
    model = language_id.fit(spark.createDataFrame(TEXTS, "text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    words = ["the", "hund", "größte", "hunde", "xthex", "kah", "zqe", "qqq", "été", "日本"]
    assert np.allclose(language_id.word_votes(model, pa.array(words)), [plain_votes(w) for w in words], atol=1e-5)


def test_odd_texts(spark):
    model = language_id.fit(spark.createDataFrame(TEXTS, "text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15!"), (4, "THE DOG"), (5, "Größte"), (None, "le chien"), (4, "THE DOG"), (7, "́ 😀"), (8, "日本"), (9, "und " * 100_000)]
    docs = spark.createDataFrame([(*r, "xx", 0.5) for r in rows], "doc_id long, text string, lang_pred string, score double")
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify_languages(docs, model).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (None, "fr"), (4, "en"), (7, "und"), (8, "de"), (9, "de")]
    assert language_id.identify_languages(docs.limit(0), model).count() == 0
    nothing = language_id.fit(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_held_out_documents(spark, sf_dir):
    found = language_id.run_identify_languages(spark, sf_dir)
    truth = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
