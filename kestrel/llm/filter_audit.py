"""How text filters interact: what each one removes in every order that they can be applied in.

Four filters look at a text alone; the fifth drops every text that a document with a
smaller id holds as well.  Equal texts are found with radix tries.  The documents are
dealt over tasks by ranges of text beginnings.  The range bounds come from a sample and
are only as long as it takes to tell its texts apart, so many texts with a common
beginning still spread over several tasks.  Each task puts its texts into a compressed
trie, whose terminals keep the smallest id; every other document that ends there is a copy.

A task that reads documents sends a text on once.  Its later copies there travel without the
text, so a text that fills a third of the table is neither moved nor compared as often.
What remains of a document is its language and the set of filters that it fails.  These
few sets are counted, and all orders are worked out on the counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import hash_words, map_texts, slices, text_buffer, word_spans
from kestrel.sources.tables import read_table

FILTERS = "ABCDE"
COPY = FILTERS[-1]
#: Bytes of a text's beginning that range bounds can use; texts that agree in these are told apart by a checksum.
PREFIX_BYTES = 64
SAMPLE_PER_TASK = 20
#: Text that one trie should hold at most.
TRIE_BYTES = 64 << 20


class Limits(NamedTuple):
    """When a text fails: A, fewer words; B, a smaller percentage of distinct words; C, a larger percentage of capitals
    among its characters; D, any of the marks."""

    words: int = 100
    distinct_percent: int = 80
    capital_percent: int = 10
    marks: str = "#$%&*|"


def failed_filters(column: pa.Array, limits: Limits) -> np.ndarray:
    """For each text, a bit for each of the filters A to D that it fails."""
    data, offsets = text_buffer(column)
    start, end, first = word_spans(data, offsets)
    words = hash_words(data, start, end, ignore_case=False)
    counts = np.diff(first)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first, first[1:])], np.int64)

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(chosen[data], dtype=np.int64)))[offsets])

    byte = np.arange(256)
    characters, capitals = count((byte < 128) | (byte >= 192)), count((byte >= 65) & (byte <= 90))
    marks = count(np.isin(byte, [ord(c) for c in limits.marks]))
    failed = (counts < limits.words, 100 * distinct < limits.distinct_percent * counts,
              100 * capitals > limits.capital_percent * characters, marks > 0)
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(failed))


class Node:
    """A trie node: the bytes that lead to it, its children by their first byte, and what ends at it."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes, least: list | None = None) -> None:
        self.label, self.children, self.least = label, {}, least


def _common(one: bytes, two: bytes) -> int:
    """The length of the common beginning, by halving."""
    size = min(len(one), len(two))
    return bisect_left(range(size), 1, key=lambda at: one[: at + 1] != two[: at + 1])


def terminal(root: Node, text: bytes) -> Node:
    """The node at which `text` ends, made if there is none yet."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
        elif not text.startswith(child.label, at):
            shared = _common(child.label, text[at : at + len(child.label)])
            middle = Node(child.label[:shared])
            child.label = child.label[shared:]
            middle.children[child.label[0]] = child
            node.children[text[at]] = child = middle
        node, at = child, at + len(child.label)
    return node


ROW_SCHEMA = "doc_id long, lang string, failed int, copy boolean, n long"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, lang, failed, copy, n = zip(*rows) if rows else ((),) * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(lang, pa.string()), pa.array(failed, pa.int32()), pa.array(copy, pa.bool_()), pa.array(n, pa.int64())],
        ["doc_id", "lang", "failed", "copy", "n"])


def _sort_keys(texts: list[bytes], checksums: list[int]) -> np.ndarray:
    return np.array([t[:PREFIX_BYTES].ljust(PREFIX_BYTES, b"\0") + c.to_bytes(4, "big") for t, c in zip(texts, checksums)], f"S{PREFIX_BYTES + 4}")


def range_bounds(keys: np.ndarray, tasks: int) -> np.ndarray:
    """Bounds that cut sorted distinct `keys` into `tasks` equal ranges, each the shortest beginning that parts its neighbours."""
    found = []
    for at in sorted({len(keys) * i // tasks for i in range(1, tasks)} - {0}):
        before, after = bytes(keys[at - 1]), bytes(keys[at])
        found.append(after[: _common(before, after) + 1])
    return np.array(found, keys.dtype)


def _fail_and_deal(limits: Limits, bounds: np.ndarray, tasks: int):
    """Arrow function: (doc_id, lang, text) to rows with a task number, and with the text where its copies elsewhere matter."""
    from zlib import crc32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            texts = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            failed = failed_filters(batch.column("text"), limits).tolist()
            same: dict[tuple, list[int]] = {}
            for i, (doc_id, lang) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist())):
                same.setdefault((doc_id, lang, blake2b(texts[i], digest_size=16).digest()), []).append(i)
            rows, sent = [], []
            for (doc_id, lang, digest), at in same.items():
                least = seen.get(digest)
                copy = doc_id is not None and least is not None and doc_id > least
                if doc_id is not None and not copy:
                    seen[digest] = doc_id
                rows.append((doc_id, lang, failed[at[0]], copy, len(at)))
                sent.append(None if copy or doc_id is None else texts[at[0]])
            task = np.arange(len(rows), dtype=np.int32) % tasks
            whole = [i for i, text in enumerate(sent) if text is not None]
            task[whole] = np.searchsorted(bounds, _sort_keys([sent[i] for i in whole], [crc32(sent[i]) for i in whole]), side="right")
            out = _rows(rows)
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(sent, pa.binary()), pa.array(task)], [*out.schema.names, "text", "task"])

    return run


def _mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as they came, but for `copy`: texts are put into a trie, and only rows with a text's smallest id are no copies."""
    root = Node(b"")
    for batch in batches:
        texts, rest = batch.column("text"), batch.select(_rows([]).schema.names)
        alone = texts.is_null()
        yield rest.filter(alone)
        beaten = []
        for text, row in zip(texts.drop_null().to_pylist(), rest.filter(texts.is_valid()).to_pylist()):
            node, row = terminal(root, text), (row["doc_id"], row["lang"], row["failed"], False, row["n"])
            if node.least and row[0] > node.least[0][0]:
                beaten.append((*row[:3], True, row[4]))
            elif node.least and row[0] == node.least[0][0]:
                node.least.append(row)
            else:
                beaten += [(*r[:3], True, r[4]) for r in node.least or ()]
                node.least = [row]
        yield _rows(beaten)
    left, kept = [root], []
    while left:
        node = left.pop()
        left += node.children.values()
        kept += node.least or ()
        if len(kept) > 10_000 or not left:
            yield _rows(kept)
            kept = []


def failures(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The filters that each row of `docs` (doc_id, lang, text) fails: doc_id, lang, failed (their letters, sorted) and n.

    Rows with the same id, language and text may come as one, with n as their number.  A null text is an empty one.  Rows
    without a doc_id are never copies, and others are no copies of them.  Rows that share the smallest id of their text are no copies.
    """
    session = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tasks = int(session.conf.get("spark.sql.shuffle.partitions"))
    text = F.col("text").cast("binary")
    count = rows.count()
    sample = (
        rows.sample(min(1.0, SAMPLE_PER_TASK * tasks / max(1, count)), seed=0)
        .select(F.substring(text, 1, PREFIX_BYTES).alias("start"), F.crc32(text).alias("checksum"), F.length(text).alias("size")).collect()
    )
    size = sum(r["size"] for r in sample) / max(1, len(sample)) * count
    tasks = max(tasks, int(size / TRIE_BYTES) + 1)
    bounds = range_bounds(np.unique(_sort_keys([bytes(r["start"]) for r in sample], [r["checksum"] for r in sample])), tasks)
    dealt = map_texts(rows, _fail_and_deal(limits, bounds, tasks), f"{ROW_SCHEMA}, text binary, task int").repartitionById(tasks, "task")
    marked = map_texts(dealt.drop("task"), _mark_copies, ROW_SCHEMA)
    letters = [F.when(F.col("failed").bitwiseAND(1 << bit) > 0, letter) for bit, letter in enumerate(FILTERS[:-1])]
    return marked.select("doc_id", "lang", F.concat_ws("", *letters, F.when(F.col("copy"), COPY)).alias("failed"), "n")


def filter_audit(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """What each filter does in each order of the five, for each language.

    `docs` has doc_id, lang and text; `labels` has doc_id, quality and toxic, and a document has a label if any of its rows there is 1.
    Returns a row per part (the language, empty where it is null), filter_order and step: documents kept after the step, removed by
    its filter, redundant (failing it, but removed before), unique_fails (failing no other filter), good_lost and toxic_lost (removed
    here with that label), and shapley (removed by the filter at any step, summed over all orders).  Without documents there are no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = (
        failures(docs, limits).join(marks, "doc_id", "left")
        .groupBy(F.coalesce("lang", F.lit("")).alias("part"), "failed")
        .agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    )
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (
        marked.withColumn("filter_order", F.explode(F.lit(orders)))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("fails", F.contains("failed", "filter"))
        .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') <> failed"))
    )
    here = F.col("fails") & ~F.col("gone")

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    share = F.floor(F.lit(factorial(len(FILTERS))) / F.length("failed")) * F.col("n")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"), total(here).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"), total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
        F.sum(F.when(F.col("fails"), share).otherwise(0)).alias("shapley"))


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five filters over all documents, in all 120 orders."""
    return filter_audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
