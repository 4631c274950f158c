"""Exact inner-product search with multi-resolution segment statistics.

The inner product of two vectors is bounded by the means and deviations of
their segments: for each segment of length L it is at most
L * (mean_q * mean_x + deviation_q * deviation_x).  Equivalently the squared
distance |q|^2 + |x|^2 - 2 q.x is bounded from below.  Bounds over 1, 4 and 16
segments discard candidates from coarse to fine; only survivors get an exact
product.  No pair that could be among the best is lost.

Queries are packed into blocks, vectors into batches, and every query block
meets every batch once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

RESOLUTIONS = (1, 4, 16)
QUERY_BLOCK = 1 << 15
VECTOR_BLOCK = 1 << 13
TILE = 512


def _pack(rows: int):
    """Pack (id, vector) rows into blocks of at most `rows` vectors: ids and values as little-endian int64."""

    def block(ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        width = max(map(len, vectors))
        values = np.zeros((len(vectors), width), np.int64)
        for i, v in enumerate(vectors):
            values[i, : len(v)] = v
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([values.tobytes()]), pa.array([width], pa.int32())],
            ["ids", "vectors", "width"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
                ids.append(i)
                vectors.append(v.values.to_numpy())
                if len(ids) == rows:
                    yield block(ids, vectors)
                    ids, vectors = [], []
        if ids:
            yield block(ids, vectors)

    return run


def _segments(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Means and deviations of `parts` segments, scaled so that a product of two rows is the upper bound."""
    pieces = np.array_split(vectors.astype(np.float64), min(parts, vectors.shape[1]), axis=1)
    means = [np.sqrt(p.shape[1]) * p.mean(axis=1) for p in pieces]
    spread = [np.sqrt(p.shape[1]) * p.std(axis=1) for p in pieces]
    return np.stack(means + spread, axis=1)


def _search(k: int):
    """The k best vectors of each batch for each query of the block that it meets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                width = max(1, row["query_width"])
                queries = np.zeros((len(query_ids), width), np.int64)
                queries[:, : row["query_width"]] = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                vectors = np.zeros((len(ids), width), np.int64)
                shared = min(width, row["width"])
                vectors[:, :shared] = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)[:, :shared]
                for at in range(0, len(query_ids), TILE):
                    yield from best(query_ids[at : at + TILE], queries[at : at + TILE], ids, vectors)

    def best(query_ids, queries, ids, vectors) -> Iterator[pa.RecordBatch]:
        levels = [(_segments(queries, parts), _segments(vectors, parts)) for parts in RESOLUTIONS]
        coarse = levels[0][0] @ levels[0][1].T
        coarse[query_ids[:, None] == ids[None, :]] = -np.inf
        out = []
        for i, query_id in enumerate(query_ids):
            bound = coarse[i]
            others = np.flatnonzero(bound > -np.inf)
            if not len(others):
                continue
            # A first guess at the best sets the score that a candidate's bound must reach.
            seed = others[np.argpartition(-bound[others], min(4 * k, len(others) - 1))[: 4 * k]]
            scores = np.sort(vectors[seed] @ queries[i])[::-1]
            floor = scores[k - 1] if len(scores) >= k else -np.inf
            slack = 1e-9 * (1 + np.abs(bound[others]).max())
            left = others[bound[others] >= floor - slack]
            for of_queries, of_vectors in levels[1:]:
                left = left[of_vectors[left] @ of_queries[i] >= floor - slack]
            exact = vectors[left] @ queries[i]
            top = np.lexsort((ids[left], -exact))[:k]
            out.append((np.full(len(top), query_id), ids[left][top], exact[top]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the largest inner product for each query, exactly.

    `vectors` has vec_id and embedding.  Components are floor(scale * x).  Queries are the rows whose vec_id
    is divisible by `every`; candidates are all rows but the query's own.  Ties go to the smaller vec_id.
    Returns query_id, rank (from 1), vec_id, score; fewer than k rows where there are fewer candidates.

    Rows without vec_id or embedding, and vectors with a null or non-finite component, take no part.  A
    vec_id stands for one vector: of rows that repeat it, the one with the smallest components counts.  Of
    two vectors of different length, the shorter one counts as padded with zeros.  Scores are 64-bit.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & finite)
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
        .checkpoint()
    )
    packed = "ids binary, vectors binary, width int"
    queries = whole.where(F.col("vec_id") % every == 0)
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    query_blocks = queries.repartition(blocks).mapInArrow(_pack(QUERY_BLOCK), packed).toDF("query_ids", "queries", "query_width")
    cells = whole.mapInArrow(_pack(VECTOR_BLOCK), packed).join(query_blocks, F.lit(True))
    found = cells.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth vector of the collection."""
    return top_inner_products(read_table(spark, root, "embeddings"))
