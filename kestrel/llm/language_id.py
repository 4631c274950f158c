"""The language of texts: by their words where these are known, else by ever shorter pieces of them.

A model holds how frequent words and runs of one to four characters are in each language.  A known word
speaks for the languages by the logarithm of its frequencies.  An unseen word is looked up by its runs of four
characters, spaces around it included; if none of them is known, by its runs of three, two and at last one.
A text's language is the one for which its words speak most together.

Words and runs are 64-bit hashes, so whole batches are looked up at once, each different word only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.texts import byte_table, cut_out, map_texts, mix, slices, text_buffer, word_spans
from kestrel.sources.tables import read_table

UNKNOWN = "und"
#: Documents of each language that the model is fitted on, about; with fewer, all of them.
SAMPLE_PER_LANGUAGE = 3000
#: Words, and runs of each length, that the model keeps over all languages: 6 MB of hashes and 4 bytes a language and term.
TERMS = 150_000
#: Orders of terms, from the most telling: whole words, then runs of so many characters.
WORD, RUNS = 0, (4, 3, 2, 1)
#: Bytes between words: what is no letter in ASCII.  Other signs are taken out of the different words.
GAPS = ~byte_table(*range(65, 91), *range(97, 123), *range(128, 256))


class Model(NamedTuple):
    """`terms` has for each order its sorted hashes, and for each of them the log share of every language."""

    languages: list[str]
    terms: dict[int, tuple[np.ndarray, np.ndarray]]


def words_of(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of a batch in small letters, and for all words their text's index and their place among these."""
    data, offsets = text_buffer(column)
    start, end, first = word_spans(data, offsets, GAPS)
    coded = cut_out(data, start, end).dictionary_encode()
    clean = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\pL\pM]+", "")
    spelled = clean.dictionary_encode()
    words, place = spelled.dictionary, spelled.indices.to_numpy()[coded.indices.to_numpy()]
    letters = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)[place]
    return words, np.repeat(np.arange(len(column)), np.diff(first))[letters], place[letters]


def word_terms(words: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each order, the hashes of the words' terms and the words' indices that they belong to."""
    letters = np.frombuffer("".join(f" {w} " for w in words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    word = np.repeat(np.arange(len(words)), size)
    out = {}
    for run in RUNS:
        at = np.flatnonzero(word[run - 1 :] == word[: max(0, len(word) - run + 1)])
        if run == 1:
            at = at[letters[at] != 32]
        key = np.full(len(at), run, np.uint64)
        for step in range(run):
            key = mix(key + letters[at + step], step)
        out[run] = key, word[at]
    # A whole word is the sum of its characters, each scrambled with its place in the word.
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    scrambled = mix(letters + (place.astype(np.uint64) << np.uint64(32)), 9)
    out[WORD] = (mix(np.add.reduceat(scrambled, np.cumsum(size) - size)) if len(words) else np.zeros(0, np.uint64)), np.arange(len(words))
    return out


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, text, place = words_of(batch.column("text"))
        lang = batch.column("lang").dictionary_encode()
        spoken, terms = lang.indices.to_numpy()[text], word_terms(words)
        for i, name in enumerate(lang.dictionary.to_pylist()):
            times = np.bincount(place[spoken == i], minlength=len(words))
            for order, (keys, word) in terms.items():
                keys, which = np.unique(keys[times[word] > 0], return_inverse=True)
                n = np.bincount(which, times[word][times[word] > 0]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys), pa.string()), pa.array(np.full(len(keys), order, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                    ["lang", "order", "key", "n"])


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, terms: int = TERMS) -> Model:
    """Learn from `labelled` (text, lang); rows without a text or a language teach nothing.

    The sample takes each text with the chance that gives `per_language` documents a language, chosen by its hash.  Terms are
    counted by Spark; only the most frequent ones of each language, `terms` of each order in all, come to the driver.
    """
    known = labelled.where("lang IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return Model([], {})
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    counts = map_texts(known.where(draw <= per_language << 20), _count_terms, "lang string, order int, key long, n long")
    frequent = Window.partitionBy("order", "lang").orderBy(F.desc("n"), "key")
    found = (
        counts.groupBy("order", "lang", "key").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= max(1, terms // len(sizes))).toArrow()
    )
    languages = list(sizes)
    lang = pc.index_in(found.column("lang"), pa.array(languages)).to_numpy()
    order, key, n = (found.column(c).to_numpy() for c in ("order", "key", "n"))
    model = {}
    for kind in (WORD, *RUNS):
        keys, at = np.unique(key[order == kind].view(np.uint64), return_inverse=True)
        times = np.zeros((len(keys), len(languages)))
        times[at, lang[order == kind]] = n[order == kind]
        share = (times + 0.5) / (times.sum(axis=0) + 0.5 * max(1, len(keys)))
        model[kind] = keys, np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)
    return Model(languages, model)


def word_votes(model: Model, words: pa.Array) -> np.ndarray:
    """For each word, the log share of each language: its own if it is known, else the mean over its longest known runs."""
    votes = np.zeros((len(words), len(model.languages)))
    open_ = np.ones(len(words), bool)
    for order, (keys, word) in sorted(word_terms(words).items(), key=lambda item: [WORD, *RUNS].index(item[0])):
        known, shares = model.terms[order]
        keys, word = keys[open_[word]], word[open_[word]]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
        at, word = at[hit], word[hit]
        times = np.bincount(word, minlength=len(words))
        for i in range(len(model.languages)):
            votes[:, i] += np.bincount(word, shares[at, i], minlength=len(words)) / np.maximum(times, 1)
        open_ &= times == 0
    return votes


def _identify(model: Model):
    """Arrow function: replaces the text by its language and the share of belief in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, text, place = words_of(batch.column("text"))
            lettered = np.bincount(text, minlength=batch.num_rows) > 0
            if not model.languages:
                lettered[:] = False
            votes = word_votes(model, words)[place] if model.languages else np.zeros((len(place), 1))
            total = np.stack([np.bincount(text, column, minlength=batch.num_rows) for column in votes.T], axis=1)
            belief = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            score = np.where(lettered, 1 / belief.sum(axis=1), 0.0)
            names = pa.array([*model.languages, UNKNOWN]).take(pa.array(np.where(lettered, best, len(model.languages))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each row of `docs` (doc_id, text): doc_id, lang_pred and score, the model's belief in it from 0 to 1.

    A text that is null or has no letter gets `und` and the score 0, as does every text if the model knows no language.  If no word
    of a text says anything, its language is the first of the model's.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(rows, _identify(model), "doc_id long, lang_pred string, score double")


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, with a quarter of them held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
