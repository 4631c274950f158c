"""Reads large CSV files with line breaks inside quotes in many tasks.

Spark splits a file into blocks of lines, but a line may lie inside a quoted value.  So the double quotes of each block are
counted first: an odd number before a block means that it starts inside a value.  From there every task knows where records begin.  A
record that runs over the end of its block is put together from its pieces, of which a block has at most two.

Values are those of Python's ``csv`` module: doubled quotes inside a quoted value stand for one, and line breaks, blanks and case
are kept.  Nothing between two commas is NULL; two quotes are an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE = ["path", "start"]
VALUES = "values array<string>"
PIECES = "path string, start long, number int, begins boolean, piece string"


def _records(lines: list[str]) -> pa.RecordBatch:
    import csv
    import sys

    csv.field_size_limit(sys.maxsize)
    rows = [row for row in csv.reader((f"{line}\n" for line in lines), quoting=csv.QUOTE_NOTNULL) if row]
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["values"])


def _read_blocks(inside: dict[tuple[str, int], bool], whole: bool):
    """Arrow function over the lines of whole blocks, in order: the records that lie within a block, or the pieces of all others.

    The first record of a file is its header and is left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int] | None, str | None]]:
        for batch in batches:
            yield from zip(zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()), batch.column("value").to_pylist())
        yield None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, quoted, begins, header, number = None, False, True, False, 0
        open_, done, pieces = [], [], []
        for at, line in blocks(batches):
            if at != place:
                if open_:
                    pieces.append((*place, number, begins, "\n".join(open_)))
                open_, place, number = [], at, 0
                if at is None:
                    break
                quoted, header = inside[at], at[1] == 0
                begins = not quoted
            open_.append(line)
            quoted ^= line.count('"') % 2 == 1
            if not quoted:
                if header:
                    header = False
                elif begins:
                    done += open_
                else:
                    pieces.append((*place, number, False, "\n".join(open_)))
                open_, begins, number = [], True, 1
                if len(done) > 5000:
                    if whole:
                        yield _records(done)
                    done = []
        if whole:
            yield _records(done)
        elif pieces:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*pieces), (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()))], ["path", "start", "number", "begins", "piece"])

    return run


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _records(batch.column("record").to_pylist())


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of the CSV files at `path`, whose first records are headers, with the columns of `schema` by position.

    A value that is no value of its column's type is NULL, as are values that a record lacks; values beyond the columns are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    odd = (F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).alias("odd")
    inside, quoted, file = {}, False, None
    for block in lines.groupBy(*PLACE).agg(odd).orderBy(*PLACE).collect():
        quoted = quoted and block["path"] == file
        inside[block["path"], block["start"]], file = quoted, block["path"]
        quoted ^= block["odd"]
    whole = lines.mapInArrow(_read_blocks(inside, True), VALUES)
    # A piece that begins a record opens a new one; those after it, up to the next such piece, go on with it.
    order = Window.partitionBy("path").orderBy("start", "number")
    pieces = lines.mapInArrow(_read_blocks(inside, False), PIECES).withColumn("record", F.sum(F.col("begins").cast("int")).over(order))
    joined = pieces.groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("start", "number", "piece"))).alias("pieces")).select(
        F.array_join(F.col("pieces.piece"), "\n").alias("record"))
    values = whole.unionByName(joined.mapInArrow(_parse, VALUES))
    return values.select(*[F.get("values", F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
