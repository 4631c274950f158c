"""Whole Arrow text columns as NumPy arrays: words and word shingles as 64-bit hashes.

Words are the runs of bytes outside ``\\x20\\x09-\\x0D``, by default with A-Z lower-cased.
Everything works on the column's own byte buffer, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; another salt gives an independent one."""
    z = values + np.uint64((salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def map_texts(rows: DataFrame, function, schema: str) -> DataFrame:
    """`rows.mapInArrow`, with batches bounded by their bytes; by default Spark only bounds their rows, however long.

    The bound is a setting of the session and stays; a session that has one keeps its own.
    """
    session = rows.sparkSession
    if session.conf.get(BATCH_LIMIT, None) is None:
        session.conf.set(BATCH_LIMIT, "8m")
    return rows.mapInArrow(function, schema)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most `limit` bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def byte_table(*codes: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*codes]] = True
    return table


SPACES = byte_table(32, *range(9, 14))


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n + 1 entries).

    `gaps` tells for each of the 256 bytes whether it stands between words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    gap = gaps[data]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, gap[:-1]
    before[edges] = True
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, gap[1:]
    after[edges[1:] - 1] = True
    start = np.flatnonzero(before & ~gap)
    return start, np.flatnonzero(after & ~gap) + 1, np.searchsorted(start, offsets)


def cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The pieces data[start[i] : end[i]], which must be whole characters, as one column of texts."""
    ends = np.concatenate(([0], np.cumsum(end - start)))
    pieces = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)]
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(pieces)])


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, ignore_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, from differences of a running polynomial sum over the bytes."""
    codes = mix(np.arange(256, dtype=np.uint64))
    if ignore_case:
        codes[65:91] = codes[97:123]
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + (1 << 20), side="right")))
        low, high = start[at], end[to - 1]
        powers = np.full(high - low, _BASE, np.uint64)
        inverse = np.full(high - low, _BASE_INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * np.cumprod(powers), out=total[1:])
        first = start[at:to] - low
        out[at:to] = (total[end[at:to] - low] - total[first]) * np.cumprod(inverse)[first]
        at = to
    return mix(out + (end - start).astype(np.uint64))


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words per text, and the n + 1 offsets of each text's hashes.

    A text of fewer words has its whole sequence as one shingle; a text without words has none.
    """
    counts = np.diff(first)
    kept = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends = np.concatenate(([0], np.cumsum(kept)))
    at = np.arange(ends[-1]) + np.repeat(first[:-1] - ends[:-1], kept)
    stop = np.repeat(first[1:], kept)
    padded = np.append(words, np.zeros(width, np.uint64))
    out = np.zeros(len(at), np.uint64)
    for step in range(width):
        out = mix(out * np.uint64(_BASE) + np.where(at + step < stop, padded[at + step], np.uint64(0)), step)
    return out, ends


def text_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(column)
    start, end, first = word_spans(data, offsets)
    return shingles(hash_words(data, start, end), first, width)
