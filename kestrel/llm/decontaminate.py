"""Benchmark items inside documents, by size-partitioned MinHash containment search.

Items are partitioned by size, in powers of two.  An item's signature is its
smallest shingle hashes, as many as its partition needs: when a document holds
the wanted share of an item's shingles, so few are missing that at least one
hash of the signature is among the document's.  Documents are looked up by all
of their shingles, so a short item is found in a text of any length.  Each
candidate is then verified by its exact share of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import hash_words, map_texts, shingles, slices, text_buffer, word_spans
from kestrel.sources.tables import read_table

BLOCK_WORDS = 2_000_000


def _item_sets(width: int):
    """Arrow function: benchmark items to their word count and distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            start, end, first = word_spans(data, offsets)
            words, sizes = hash_words(data, start, end), np.diff(first)
            found = [np.unique(shingles(words[a:b], np.array([0, b - a]), min(width, max(1, b - a)))[0])
                     for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(np.minimum(sizes, width).astype(np.int32)),
                 pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))],
                ["item_id", "width", "members"])

    return run


def signature_size(members: int, share: float) -> int:
    """How many of an item's smallest hashes are needed so that one must be in a matching document."""
    largest = 2 ** members.bit_length() - 1
    return min(members, floor((1 - share) * largest + 1e-9) + 1)


def _search(items: list[tuple[int, int, np.ndarray]], share: float):
    """Arrow function: documents to the items that they hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = []
        for width in sorted({w for _, w, _ in items}):
            own = [(n, m) for n, (_, w, m) in enumerate(items) if w == width]
            marks = np.concatenate([m[: signature_size(len(m), share)] for _, m in own])
            owner = np.concatenate([np.full(signature_size(len(m), share), n) for n, m in own])
            order = np.argsort(marks)
            likely = np.zeros(1 << 20, bool)
            likely[marks >> np.uint64(44)] = True
            indexes.append((width, marks[order], owner[order], likely))
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            start, end, first = word_spans(data, offsets)
            words, found = hash_words(data, start, end), []
            for width, marks, owner, likely in indexes:
                every, ends = shingles(words, first, width)
                maybe = np.flatnonzero(likely[every >> np.uint64(44)])
                low = np.searchsorted(marks, every[maybe], "left")
                count = np.searchsorted(marks, every[maybe], "right") - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = np.searchsorted(ends, np.repeat(maybe, count), "right") - 1
                for t, n in np.unique(np.stack([text, owner[at]], axis=1), axis=0).tolist() if len(at) else []:
                    members = items[n][2]
                    shared = int(np.isin(members, every[ends[t] : ends[t + 1]]).sum())
                    if shared >= share * len(members) - 1e-9:
                        found.append((t, items[n][0], shared, len(members)))
            if found:
                text, item, shared, size = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()), pa.array(shared, pa.int64()),
                     pa.array(size, pa.int64())], ["doc_id", "item_id", "shared", "item_shingles"])

    return run


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that hold at least `share` of the distinct `width`-word shingles of a benchmark item.

    Returns one row per document row and item found in it: doc_id, item_id, shared, item_shingles.  An item of
    fewer than `width` words is one shingle, its whole sequence of words, looked for anywhere in a document.

    Items and documents that are null or blank, and items without an item_id, match nothing.  A repeated
    document row is reported again; an item_id that stands on several texts is reported for each that matches.
    A document without a doc_id is reported with a null.  Other columns are not read.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = (
        items.where("item_id IS NOT NULL").distinct()
        .mapInArrow(_item_sets(width), "item_id long, width int, members array<long>").where("width > 0").checkpoint()
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, shared long, item_shingles long"
    # A block of items small enough for every task; a larger benchmark takes more passes over the documents.
    blocks = max(1, ceil((items.agg(F.sum(F.size("members"))).first()[0] or 0) / BLOCK_WORDS))
    found = texts.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if own:
            sets = [(r.item_id, r.width, np.sort(np.array(r.members, np.int64).view(np.uint64))) for r in own]
            found = found.unionByName(map_texts(texts, _search(sets, share), schema))
    return found


def run_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the corpus that leak benchmark items."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """`docs` without the documents that hold a benchmark item; rows without a doc_id are all kept."""
    leaks = contaminated_documents(docs, benchmark, width, share).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
