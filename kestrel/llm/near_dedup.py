"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each distinct set of word shingles gets a signature of 64 one-byte MinHash
values.  Two sets of the wanted similarity differ in few positions: the distance
is chosen so that a pair at the very threshold exceeds it with a chance below
``MISSED``.  The positions are split into chunks, so many that of the differences within the distance
at least one chunk has at most one (12 chunks for 23 differences).  So every chunk is indexed once per position with that position left out:
any pair within the distance shares at least one of these 64 keys.

Identical sets are folded into one node first.  Within a key, all nodes are
compared with the smallest one; only nodes that this leaves apart are then compared
with each other, in blocks of bounded size.  This gives groups of documents that are
connected by near signatures.  Links are confirmed on the full shingle sets within these
groups, again in blocks.  A block yields only links that join two of its parts, so a large
group of near copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.texts import map_texts, mix, slices, text_shingles
from kestrel.sources.tables import read_table

POSITIONS = 64
MISSED = 1 / 50_000
BLOCK_ROWS = 1024
SET_ROWS = 256


def chunks_for(percent: int) -> int:
    """The number of chunks that finds pairs of this similarity; the distance is twice as much, less one."""
    differ = 1 - percent / 100

    def missed(chunks: int) -> float:
        return sum(comb(POSITIONS, k) * differ**k * (1 - differ) ** (POSITIONS - k) for k in range(2 * chunks, POSITIONS + 1))

    return next((c for c in range(1, POSITIONS // 2) if missed(c) < MISSED), POSITIONS // 2)


def _signatures(width: int):
    """Arrow function: (doc_id, text) to set size, 128-bit set fingerprint and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = [np.uint64(x) for x in mix(np.arange(POSITIONS, dtype=np.uint64), 7)]
        for batch in slices(batches):
            found, ends = text_shingles(batch.column("text"), width)
            sets = [np.unique(found[a:b]) for a, b in zip(ends, ends[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            prints = np.zeros((2, len(sets)), np.uint64)
            signature = np.zeros((len(sets), POSITIONS), np.uint8)
            if len(full):
                values = np.concatenate([sets[i] for i in full])
                at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                prints[0, full] = np.add.reduceat(mix(values, 1), at)
                prints[1, full] = np.add.reduceat(mix(values, 2), at)
                for position, salt in enumerate(salts):
                    least = np.minimum.reduceat((values ^ salt) * np.uint64(0x9FB21C651E98DF25), at)
                    signature[full, position] = mix(least) >> np.uint64(56)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(prints[0].view(np.int64)),
                 pa.array(prints[1].view(np.int64)), pa.array([s.tobytes() for s in signature], pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "signature"])

    return run


def _chunk_keys(signatures: np.ndarray, chunks: int) -> np.ndarray:
    """The 64 keys of each signature: for each position, its chunk's other positions, hashed."""
    chunk = np.arange(POSITIONS) * chunks // POSITIONS
    terms = (signatures.astype(np.uint64) + np.uint64(1)) * mix(np.arange(POSITIONS, dtype=np.uint64), 3)
    starts = np.searchsorted(chunk, np.arange(chunks))
    rest = np.add.reduceat(terms, starts, axis=1)[:, chunk] - terms
    return mix(rest + mix(np.arange(POSITIONS, dtype=np.uint64), 4))


def _as_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, POSITIONS)


def _keys(chunks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = _chunk_keys(_as_matrix(batch.column("signature")), chunks)
                node = np.repeat(batch.column("node").to_numpy(), POSITIONS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(node)], ["key", "node"])

    return run


def _near(distance: int):
    """Arrow function: keep the pairs whose signatures are within the distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = (_as_matrix(batch.column("sig_a")) != _as_matrix(batch.column("sig_b"))).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(apart <= distance))

    return run


CELL = ("key", "row", "col")


def _cells(members: DataFrame, sizes: DataFrame, rows: int) -> DataFrame:
    """Cut each key's members into blocks of about `rows` and bring every two blocks of a key together in a cell.

    `sizes` has key and size.  side is 0 for the cell's first block, 1 for its second, 2 where both are the same.
    """
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sizes.select("key", F.ceil(F.col("size") / rows).alias("blocks")), "key")
        .withColumn("block", block).withColumn("other", other)
        .withColumn("row", F.least("block", "other")).withColumn("col", F.greatest("block", "other"))
        .withColumn("side", F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).cast("int"))
        .drop("blocks", "block", "other").repartition(*CELL).sortWithinPartitions(*CELL)
    )


def _cells_for_rest(members: DataFrame, sizes: DataFrame, rows: int) -> DataFrame:
    """Cells in which each key's members outside its largest group meet all of its members, in blocks of about `rows`.

    `sizes` has key, size, main (the label of the largest group) and rest (the number of members outside it).  Members of the
    largest group are connected already and never meet each other, so a key with few others is hardly copied, however large it is.
    """
    place = "struct({} AS row, {} AS col, {} AS side)".format
    return (
        members.join(sizes.select("key", "main", F.ceil(F.col("size") / rows).alias("rows"), F.ceil(F.col("rest") / rows).alias("cols")), "key")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("rows"))).withColumn("rest_block", F.pmod(F.xxhash64("node"), F.col("cols")))
        .withColumn("place", F.expr(f"""explode(concat(
            transform(sequence(0, cols - 1), c -> {place("block", "c", 1)}),
            if(label <> main, transform(sequence(0, rows - 1), r -> {place("r", "rest_block", 0)}), array())))"""))
        .select("key", "node", "label", "signature", "place.*").repartition(*CELL).sortWithinPartitions(*CELL)
    )


def _links(distance: int, percent: int | None = None):
    """Arrow function over cells: links that join the groups of a cell, as few as will do.

    Two nodes are linked if their signatures are within the distance or, given `percent`, if their full sets are similar enough.
    """

    def alike(one: pa.Scalar, two: pa.Scalar) -> bool:
        x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    def links(cell: pa.Table) -> pa.RecordBatch:
        side, node = cell.column("side").to_numpy(), cell.column("node").to_numpy()
        _, group = np.unique(cell.column("label").to_numpy(), return_inverse=True)
        signature = np.concatenate([_as_matrix(c) for c in cell.column("signature").chunks])
        right, found = np.flatnonzero(side != 0), []
        for i in np.flatnonzero(side != 1):
            other = right[group[right] != group[i]]
            apart = (signature[other] != signature[i]).sum(axis=1)
            for j in other[np.argsort(apart, kind="stable")][: int((apart <= distance).sum())]:
                if group[j] != group[i] and (percent is None or alike(cell.column("members")[i], cell.column("members")[j])):
                    group[group == group[j]] = group[i]
                    found.append((node[i], node[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = np.stack([batch.column(c).to_numpy() for c in CELL])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                piece = batch.slice(start, stop - start)
                if rest and any(rest[0].column(c)[0] != piece.column(c)[0] for c in CELL):
                    yield links(pa.Table.from_batches(rest))
                    rest = []
                rest.append(piece)
        if rest:
            yield links(pa.Table.from_batches(rest))

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, ends = text_shingles(batch.column("text"), width)
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.large_binary())], ["node", "members"])

    return run


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by shingle sets with a Jaccard similarity of at least `percent` / 100.

    Returns one row per row of `docs`: doc_id, n_shingles (distinct shingles of `width` words; the whole
    sequence where there are fewer words), component_id (the smallest doc_id reachable through links) and
    kept (doc_id = component_id).

    Null and blank texts have no shingles and link with nothing.  Rows that share a doc_id count as one
    document.  Rows without a doc_id take no part: their component_id is null and they are kept.  Other
    columns of `docs` are not read.
    """
    chunks = chunks_for(percent)
    distance = 2 * chunks - 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = map_texts(
        rows, _signatures(width), "doc_id long, n_shingles long, print_a long, print_b long, signature binary"
    ).checkpoint()
    prints = ["n_shingles", "print_a", "print_b"]
    nodes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*prints).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    keys = nodes.select("node", "signature").mapInArrow(_keys(chunks), "key long, node long")
    shared = keys.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("size")).where("size > 1")
    members = keys.join(shared, "key").checkpoint()

    # Near signatures first: each node with the smallest one of its keys, then what this leaves apart.
    signatures = nodes.groupBy("node").agg(F.first("signature").alias("signature"))
    to_leader = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    near = (
        to_leader.join(signatures.toDF("a", "sig_a"), "a").join(signatures.toDF("b", "sig_b"), "b")
        .select("a", "b", "sig_a", "sig_b").mapInArrow(_near(distance), "a long, b long").checkpoint()
    )
    label = near.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label"))
    above = label.toDF("label", "above")
    label = label.join(above, "label", "left").select("node", F.coalesce("above", "label").alias("label")).checkpoint()
    labelled = members.select("key", "node").join(label, "node", "left").withColumn("label", F.coalesce("label", "node"))
    split = (
        labelled.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key")
        .agg(F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("top")).where("size > top.n")
        .select("key", "size", F.col("top.label").alias("main"), (F.col("size") - F.col("top.n")).alias("rest"))
    )
    cells = _cells_for_rest(labelled.join(signatures, "node"), split, BLOCK_ROWS)
    groups = connected_components(near.unionByName(cells.mapInArrow(_links(distance), "a long, b long"))).toDF("node", "key")
    groups = groups.unionByName(groups.select(F.col("key").alias("node"), "key").distinct()).checkpoint()

    # All links lie within these groups; confirm them there on the full sets.
    sets = (
        map_texts(rows.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), _sets(width), "node long, members binary")
        .groupBy("node").agg(F.min("members").alias("members"))
    )
    full = groups.join(signatures, "node").join(sets, "node").withColumn("label", F.col("node"))
    cells = _cells(full, groups.groupBy("key").agg(F.count("*").alias("size")), SET_ROWS)
    components = connected_components(cells.mapInArrow(_links(POSITIONS, percent), "a long, b long"))

    classes = (
        nodes.join(components, "node", "left")
        .select(*prints, F.coalesce("component", "node").alias("component_id"))
    )
    # Copies of one set are many rows of `signed` but one of `classes`.
    return (
        signed.drop("signature").join(classes, prints, "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def run_near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity 0.85 or more."""
    return near_duplicate_components(read_table(spark, root, "documents"), width=3, percent=85)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id are all kept; of rows that share a doc_id, all are kept or none.
    """
    dropped = near_duplicate_components(docs, width, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
