"""Token-id files with Elias-Fano encoded document boundaries.

A token file set is a Parquet folder written through Spark, so it can lie in
any store and a lost task never leaves half a file.  Each row is a block of
consecutive documents:

* ``part``, ``block``: the block's place in the order of the whole set
* ``tokens``: the ids of all its documents, concatenated, little-endian,
  ``id_bytes`` bytes each
* ``doc_ids``: the documents' ids, in order
* ``n_tokens``, ``low_bits``, ``low``, ``high``, ``samples``: the documents' end offsets in
  Elias-Fano form.  The lowest bits of each offset are packed in ``low``;
  the rest is a unary bit string ``high``, whose i-th one stands for the i-th
  document.  ``samples`` holds the place of every 256th one, so that a single
  offset is found by a short scan.  This takes about 2 + log2(mean length)
  bits a document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.texts import map_texts, slices, text_buffer
from kestrel.session import shared_root
from kestrel.sources.tables import read_table

END_ID = 0
SAMPLE = 256
KNOWN_BYTES = 28 << 20
JOINED_PIECES = 4096
BLOCK_BYTES = 8 << 20
BLOCK_SCHEMA = (
    "part int, block int, id_bytes int, tokens binary, doc_ids array<long>, n_tokens long, "
    "low_bits int, low binary, high binary, samples binary"
)
WHITE = r"\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A space next to other white space; the tokenizer may join the two in one token.
JOINED_SPACE = f" [{WHITE}]|[{WHITE}] "
#: A piece that starts with a space and has no white space after it or at its end.
SPACED_WORD = f"^ (?s:[^{WHITE}]|[^{WHITE}].*[^{WHITE}])$"


def encode_boundaries(ends: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Elias-Fano form of ascending offsets: low_bits, low, high, samples."""
    if not len(ends):
        return 0, b"", b"", b""
    ends = ends.astype(np.uint64)
    bits = max(0, int(int(ends[-1]) // len(ends)).bit_length() - 1)
    low = (ends[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    at = (ends >> np.uint64(bits)).astype(np.int64) + np.arange(len(ends))
    high = np.zeros(at[-1] + 1, np.uint8)
    high[at] = 1
    return (bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(), at[::SAMPLE].astype("<u4").tobytes())


def _low_part(bits: int, low: bytes, which: np.ndarray) -> np.ndarray:
    if not bits:
        return np.zeros(len(which), np.int64)
    at = which[:, None] * bits + np.arange(bits)
    raw = np.frombuffer(low, np.uint8)
    return (((raw[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) << np.arange(bits)).sum(axis=1)


def select_boundary(bits: int, low: bytes, high: bytes, samples: bytes, which: int) -> int:
    """The offset of one document's end, without decoding the others."""
    at = int(np.frombuffer(samples, "<u4")[which // SAMPLE])
    left = which % SAMPLE
    byte, skip = at >> 3, at & 7
    while True:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8, min(64, len(high) - byte), byte), bitorder="little")[skip:])
        if left < len(ones):
            return ((byte * 8 + skip + int(ones[left]) - which) << bits) + int(_low_part(bits, low, np.array([which]))[0])
        left, byte, skip = left - len(ones), byte + 64, 0


def boundaries(bits: int, low: bytes, high: bytes, n: int) -> np.ndarray:
    """All offsets of a block."""
    at = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))[:n]
    return ((at - np.arange(n)) << bits) + _low_part(bits, low, np.arange(n))


def _ragged(values: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start[i] : start[i] + sizes[i]] for all i, concatenated."""
    ends = np.cumsum(sizes)
    return values[np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class _Pieces:
    """Token ids of text pieces.  Each piece is encoded once and its ids are kept for later batches and tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        # A byte-level token has one character for each byte of text.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        """The ids of known[i] are flat[start[i] : start[i] + size[i]]."""
        self.known, self.flat = pa.array([], pa.large_string()), np.zeros(0, self.kind)
        self.start = self.size = np.zeros(0, np.int64)

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, self.kind) for at in range(0, len(pieces), JOINED_PIECES)
                 for e in self.tokenizer.encode_batch_fast(pieces[at : at + JOINED_PIECES].to_pylist(), add_special_tokens=False)]
        return np.concatenate([self.flat[:0], *found]), np.array([len(ids) for ids in found], np.int64)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces as one text, which the tokenizer splits between them, and find their ends by the tokens' bytes."""
        data, offsets = text_buffer(pieces)
        cuts = [*offsets[:-1:JOINED_PIECES], offsets[-1]]
        found = [np.array(self.tokenizer.encode_batch_fast([data[a:b].tobytes().decode()], add_special_tokens=False)[0].ids, self.kind)
                 for a, b in zip(cuts, cuts[1:])]
        ids = np.concatenate([self.flat[:0], *found])
        return ids, np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, side="right"))

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of `pieces` stand in `start` and `size`."""
        if self.known.nbytes > KNOWN_BYTES:
            self.forget()
        place = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        joined = pc.match_substring_regex(pieces.take(pa.array(new)), SPACED_WORD).to_numpy(zero_copy_only=False)
        for which, encode in ((new[joined], self._encode_joined), (new[~joined], self._encode_each)):
            added = pieces.take(pa.array(which))
            ids, sizes = encode(added)
            place[which] = len(self.known) + np.arange(len(which))
            self.start = np.concatenate((self.start, len(self.flat) + np.cumsum(sizes) - sizes))
            self.flat, self.size = np.concatenate((self.flat, ids)), np.concatenate((self.size, sizes))
            self.known = pa.concat_arrays([self.known, added])
        return place


@lru_cache(maxsize=1)
def _pieces(tokenizer_json: str) -> _Pieces:
    return _Pieces(tokenizer_json)


def _encode(tokenizer_json: str):
    """Arrow function: ordered (doc_id, text) rows to token blocks.

    The tokenizer splits a text before every space that stands between two other characters, so each
    piece is encoded once and its ids are reused; texts with other white space around a space are encoded whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_ids = _pieces(tokenizer_json)
        kind = pieces_ids.kind
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())

        def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            """Ids of all texts with their end ids, and each text's number of ids."""
            joined = pc.match_substring_regex(texts, JOINED_SPACE)
            pieces = pc.split_pattern(pc.if_else(joined, "", texts), " ")
            first = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
            coded = pieces.flatten().dictionary_encode()
            which, inner = coded.indices.to_numpy().astype(np.int64), coded.dictionary
            # The first piece of a text has no space before it, and a text with joined spaces is one piece.
            heads = pc.if_else(joined, texts, inner.take(pa.array(which[first])))
            which[first] = len(inner) + np.arange(len(texts))
            every = pa.concat_arrays([pc.binary_join_element_wise(empty, inner, space), heads])
            order = pieces_ids.places(every)[which]
            sizes = pieces_ids.size[order]
            counts = np.add.reduceat(sizes, first) + 1
            out = np.full(counts.sum(), END_ID, kind)
            inside = np.ones(len(out), bool)
            inside[np.cumsum(counts) - 1] = False
            out[inside] = _ragged(pieces_ids.flat, pieces_ids.start[order], sizes)
            return out, counts

        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, limit=BLOCK_BYTES)):
            ids, counts = tokens(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
            bits, low, high, samples = encode_boundaries(np.cumsum(counts))
            doc_ids = pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([kind.itemsize], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                 doc_ids, pa.array([len(ids)], pa.int64()), pa.array([bits], pa.int32()), pa.array([low], pa.binary()),
                 pa.array([high], pa.binary()), pa.array([samples], pa.binary())],
                [f.split()[0] for f in BLOCK_SCHEMA.split(", ")])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, order: list[str | Column] | None = None) -> None:
    """Encode every whole text, append the end id 0 to each, and write the ids to a new folder `path`.

    Documents are written in the order of `order`, by default doc_id (nulls first, repeated ids by their
    text's hash).  A null text is an empty one: only its end id is written.  `tokenizer_file` is a JSON file of the
    tokenizers library; names of special tokens inside a text are ordinary text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    order = order or [F.col("doc_id").cast("long"), F.xxhash64("text")]
    keys = [f"order_{i}" for i in range(len(order))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *[(F.col(c) if isinstance(c, str) else c).alias(k) for c, k in zip(order, keys)])
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    blocks = map_texts(placed, _encode(tokenizer_json), BLOCK_SCHEMA)
    blocks.write.option("compression", "zstd").parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            value = {c: batch.column(c)[row] for c in batch.schema.names}
            ids = np.frombuffer(value["tokens"].as_buffer(), f"<u{value['id_bytes'].as_py()}")
            doc_ids = value["doc_ids"].values
            ends = boundaries(value["low_bits"].as_py(), value["low"].as_py(), value["high"].as_py(), len(doc_ids))
            starts = np.concatenate(([0], ends[:-1]))
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(starts + value["first_token"].as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file set: doc_id, start (ids of all documents before it), n_tokens
    (with the end id), ids_crc32 (of all its ids as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    places = sizes.withColumn("inside", inside).join(before, "part").select("part", "block", (F.col("inside") + F.col("before")).alias("first_token"))
    return blocks.join(places, ["part", "block"]).mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for new files in the folder that all executors share."""
    return f"{shared_root(spark)}/kestrel/{label}-{uuid4().hex}"


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read their offsets and checksums back.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = new_folder(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
