"""Text quality by nearest-neighbour voting among labelled documents.

A document's terms are pairs of adjacent character shapes (small letter, capital,
digit, space, each punctuation mark) and repetitions of words.  Latent-semantic
analysis of a labelled sample, a singular value decomposition of its
term-document matrix, gives every document a short vector.  The labelled vectors
are sent to all tasks, which compute the cosines of all documents with all of
them in blocks and let the nearest ones vote, weighted by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import hash_words, map_texts, slices, text_buffer, word_spans
from kestrel.sources.tables import read_table

#: Labelled documents per class that the classifier is fitted on; its vectors then take at most 1 MB.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 512
SHAPES = 64


def _terms(column: pa.Array) -> np.ndarray:
    """Term weights per text, as unit vectors: log counts of shape pairs and of repeated words."""
    data, offsets = text_buffer(column)
    shape = np.full(256, 5, np.int64)
    shape[128:] = 1
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    shape[marks] = 6 + np.arange(len(marks))
    shape[[*range(97, 123)]], shape[[*range(65, 91)]], shape[[*range(48, 58)]] = 1, 2, 3
    shape[32], shape[10] = 4, 0
    codes = shape[data]
    start, end, first = word_spans(data, offsets)
    words = hash_words(data, start, end)
    repeats = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, bool)
    out = np.zeros((len(column), SHAPES * SHAPES + 2), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b - a > 1:
            out[i, : SHAPES * SHAPES] = np.bincount(codes[a : b - 1] * SHAPES + codes[a + 1 : b], minlength=SHAPES * SHAPES) / (b - a)
        if first[i + 1] > first[i] + 1:
            share = repeats[first[i] + 1 : first[i + 1]].mean()
            out[i, -2:] = share, 1 - share
    out = np.log1p(1000 * out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Latent-semantic analysis of a bounded sample of `labelled` (doc_id, text, label 0 or 1).

    The sample takes the `per_class` documents of each label with the smallest hashes.  Returns the mean term vector, the
    projection, the labelled unit vectors and their labels with each label's weight of one vote.
    """
    order = F.xxhash64("doc_id", "text")
    classes = [labelled.where(F.col("label") == label).orderBy(order).limit(per_class) for label in (0, 1)]
    sample = classes[0].unionByName(classes[1]).select("text", "label").toArrow()
    if not sample.num_rows:
        return np.zeros(SHAPES * SHAPES + 2, np.float32), np.zeros((SHAPES * SHAPES + 2, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5])
    centred = np.empty((sample.num_rows, SHAPES * SHAPES + 2), np.float32)
    at = 0
    for part in slices(sample.to_batches(BLOCK)):
        centred[at : at + part.num_rows] = _terms(part.column("text"))
        at += part.num_rows
    mean = centred.mean(axis=0)
    centred -= mean
    # The leading right singular vectors, by power iteration from a fixed start.
    basis = np.random.default_rng(0).standard_normal((centred.shape[1], min(DIMENSIONS, len(centred)))).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(centred.T @ (centred @ basis))
    return mean, basis, _unit(centred @ basis), sample.column("label").to_numpy().astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vote(model: tuple[np.ndarray, ...]):
    """Arrow function: replaces the column text by the texts' scores."""
    mean, basis, known, labels = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = np.empty(batch.num_rows)
            for at in range(0, batch.num_rows, BLOCK):
                vectors = _unit((_terms(batch.column("text").slice(at, BLOCK)) - mean) @ basis)
                cosine = vectors @ known.T
                k = min(NEIGHBOURS, len(known))
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 4 + 1e-6
                score[at : at + BLOCK] = (weight * labels[near]).sum(axis=1) / weight.sum(axis=1)
            yield batch.drop_columns("text").append_column("score", pa.array(score))

    return run


def quality_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each doc_id of `docs` (doc_id, text) with a score from 0 to 1, higher where label 1 is likelier.

    `labelled` has doc_id, text and label.  Null and blank texts get the score of their nearest neighbours like others.
    Labels other than 0 and 1 are not used; without any labelled row all scores are 0.5.
    """
    model = fit(labelled)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(rows, _vote(model), "doc_id long, score double")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """A sample of labelled documents outside the held-out fold: those whose crc32(doc_id) mod `folds` is another number.

    It takes the `per_class` ids of each label with the smallest hashes, so only these few meet the documents.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    marked = labels.where(fold != held_out).select("doc_id", F.col(label).alias("label")).distinct()
    zeros, ones = (marked.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1))
    return documents.select("doc_id", "text").join(F.broadcast(zeros.unionByName(ones)), "doc_id").checkpoint()


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, with a fifth of them held out from learning."""
    documents = read_table(spark, root, "documents")
    labelled = training_rows(documents, read_table(spark, root, "labels"), "quality", 5, 0)
    return quality_scores(documents, labelled).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"),
        "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """`docs` without the rows that score below `least`; learns from the labelled ones among `documents`."""
    model = fit(training_rows(documents, labels, "quality", 5, 0))
    schema = docs.schema.simpleString()
    whole = docs.select(F.struct(*docs.columns).alias("whole"), F.col("text").cast("string").alias("text"))
    scored = map_texts(whole, _vote(model), f"whole {schema}, score double")
    return scored.where(F.col("score") >= least).select("whole.*")
