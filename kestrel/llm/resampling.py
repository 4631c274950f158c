"""Draws the documents that look most like a target collection, by importance weights of their words.

A feature is a run of consecutive words.  Its bucket is a checksum of its bytes, so all counts
fit in one small array, however many different features there are.  A bucket's gain says how much more
common it is in the target texts than in the documents; a document's weight is the mean gain of its features.
Random Gumbel noise on the weights turns the highest scores into a weighted draw without replacement.

Checksums are computed for many features at once: the distinct features of a batch are grouped by their
length, each group is a matrix of bytes, and all its checksums advance together, one column of bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.texts import byte_table, cut_out, map_texts, slices, text_buffer, word_spans
from kestrel.sources.tables import read_table

BUCKETS = 10_000
#: Bytes between words: all but digits, letters and what is outside ASCII.
GAPS = ~byte_table(*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256))
#: Longer features are rare and would each need a matrix of their own, so their checksums are taken one by one.
MATRIX_BYTES = 64


def _byte_steps() -> np.ndarray:
    """For each byte, what it does to a reflected 32-bit cyclic redundancy check: eight divisions by its polynomial."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


def checksums(features: pa.Array) -> np.ndarray:
    """The unsigned CRC-32 of each text's UTF-8 bytes."""
    data, offsets = text_buffer(features)
    size, steps = np.diff(offsets), _byte_steps()
    out = np.zeros(len(features), np.uint32)
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        if length > MATRIX_BYTES:
            out[at] = [crc32(data[offsets[i] : offsets[i + 1]]) for i in at]
            continue
        matrix = data[offsets[at][:, None] + np.arange(length)]
        state = np.full(len(at), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            state = steps[(state ^ column) & 0xFF] ^ (state >> 8)
        out[at] = ~state
    return out


def feature_buckets(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and all features of runs of 1 to `longest` words: their text's index and their bucket."""
    data, offsets = text_buffer(column)
    start, end, first = word_spans(data, offsets, GAPS)
    small = np.arange(256, dtype=np.uint8)
    small[65:91] += 32
    # The words alone, with one space after each.
    size = end - start
    new_end = np.cumsum(size + 1) - 1
    new_start = new_end - size
    spaced = np.full(size.sum() + len(size), 32, np.uint8)
    spaced[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = small[data[~GAPS[data]]]
    text = np.repeat(np.arange(len(column)), np.diff(first))
    texts, found = [], []
    for run in range(1, longest + 1):
        at = np.flatnonzero(text[run - 1 :] == text[: len(text) - run + 1])
        coded = cut_out(spaced, new_start[at], new_end[at + run - 1]).dictionary_encode()
        texts.append(text[at])
        found.append((checksums(coded.dictionary) % buckets).astype(np.int64)[coded.indices.to_numpy()])
    return np.diff(first), np.concatenate(texts), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all `texts` (text) fall in each bucket.  Each task sends at most one number per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            counts += np.bincount(feature_buckets(batch.column("text"), longest, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = map_texts(texts.select(F.col("text").cast("string").alias("text")), run, "bucket long, n long")
    sums = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, both smoothed by one."""
    t_all, s_all = float(target.sum() + len(target)), float(source.sum() + len(source))
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    """Arrow function: replaces the text by its numbers of words and features and its mean gain, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, text, bucket = feature_buckets(batch.column("text"), longest, len(gains))
            features = np.bincount(text, minlength=batch.num_rows)
            total = np.rint(np.bincount(text, gains[bucket], minlength=batch.num_rows)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, least_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw `percent` of the documents of at least `least_words` words, rounded down, by their likeness to `target`.

    Returns for each row of `docs` (doc_id, text) its doc_id, n_features, weight, score and rank: 1 for the highest score drawn, ties
    to the smaller doc_id, and null where it isn't drawn.  A null text has no words.  The draw depends only on the ids, the texts and the seed.
    Rows without a doc_id share one random number and come last among ties; repeated rows take part each on its own.
    """
    gains = bucket_gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = (
        map_texts(rows, _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise).withColumn("fit", F.col("n_words") >= least_words).checkpoint()
    )
    # Scores are whole numbers in a range of some ten thousand, whatever the number of documents, and the noise spreads equal
    # weights over it.  So ranks are a count of the documents in higher levels plus a place within the level.
    size = scored.where("fit").groupBy("score").agg(F.count("*").alias("size"))
    above = F.sum("size").over(Window.orderBy(F.desc("score"))) - F.col("size")
    levels = size.select("score", above.alias("above"), F.floor(F.sum("size").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    placed = scored.join(F.broadcast(levels), "score", "left").withColumn("high", F.col("fit") & (F.col("above") < F.col("drawn")))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features"))
    result = ["doc_id", "n_features", "weight", "score"]
    drawn = placed.where("high").withColumn("place", place).select(*result, F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank"))
    return drawn.unionByName(placed.where("NOT high").select(*result, F.lit(None).cast("long").alias("rank")))


def run_resample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents, drawn by their likeness to the benchmark's texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
