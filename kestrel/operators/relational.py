"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Make the columns of a one-row aggregate available on every row.

    The right side is a global aggregate, so it has exactly one row whatever the
    data size; broadcasting it is always safe and avoids a shuffle.
    """
    return df.crossJoin(F.broadcast(one_row))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows under an explicit total order.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows),
    not a full sort.
    """
    return df.orderBy(*order).limit(k)


def distinct_rows(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Drop repeated rows.

    When the table promises that rows equal on ``key_cols`` are exact copies,
    de-duplicating on the key alone gives the same rows as a full-row distinct
    while shuffling on a narrow key.
    """
    return df.dropDuplicates(key_cols) if key_cols else df.dropDuplicates()


def likely_matches(df: DataFrame, keys: DataFrame, column: str, bits: int = 26) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, and a few others; put before a join, it spares wide rows the shuffle.

    The keys' hashes are marked in bitmaps of ``2 ** bits`` bits in all, whatever their number (8 MB by default), so
    these can be broadcast.  More keys let more other rows through but lose none.
    """
    code = F.pmod(F.xxhash64(column), F.lit(1 << bits))
    place = F.bitmap_bit_position(code)
    # Shuffled before the bitmaps are built: a key is smaller than a bitmap.
    places = keys.where(F.col(column).isNotNull()).select(F.bitmap_bucket_number(code).alias("_bucket"), place.alias("_place")).repartition("_bucket")
    marks = places.groupBy("_bucket").agg(F.bitmap_construct_agg("_place").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.where(F.col(column).isNotNull()).withColumn("_bucket", F.bitmap_bucket_number(code)).join(F.broadcast(marks), "_bucket")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*df.columns)
