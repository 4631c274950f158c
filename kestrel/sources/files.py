"""File-level sources and sinks: dataset manifests and CSV reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, path, size and modification time of every file below a folder.

    Uses the binaryFile source without selecting ``content``, so files are
    listed (in parallel for large folders) but never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    ).orderBy("path")


def write_csv_report(df: DataFrame, path: str) -> None:
    """One CSV file with a header.  Reports are short lists, so one file is written.

    Missing values are written as ``null``.  The stored text ``null`` is quoted, as are empty texts and values with commas,
    double quotes or line breaks.
    """
    def cell(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.isin("", "null") | text.rlike('[,"\n\r]'), quoted).otherwise(text), F.lit("null"))

    header = df.sparkSession.range(1).select(F.lit(-1).cast("long").alias("at"), F.concat_ws(",", *[F.lit(name) for name in df.columns]).alias("value"))
    lines = df.select(F.monotonically_increasing_id().alias("at"), F.concat_ws(",", *map(cell, df.columns)).alias("value"))
    # Tasks may be put together in any order, so the lines are numbered first.
    header.unionByName(lines).coalesce(1).sortWithinPartitions("at").select("value").write.mode("overwrite").text(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a report written by ``write_csv_report``: a quoted ``null`` is text, a bare one is missing."""
    width = len(schema.fields)
    cells = F.regexp_extract_all("value", F.lit(r'("(?:[^"]++|"")*+"|[^",\n]*+)[,\n]'), F.lit(1))
    file = spark.read.text(path, wholetext=True).select(cells.alias("cells")).where(F.size("cells") > width)
    starts = F.sequence(F.lit(width + 1), F.size("cells"), F.lit(width))
    rows = file.select(F.explode(F.transform(starts, lambda at: F.slice("cells", at, width))).alias("cells"))

    def value(i: int) -> Column:
        cell = F.get("cells", F.lit(i))
        inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"'), inner).when(cell != "null", cell)

    return rows.select(*[value(i).cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)])
