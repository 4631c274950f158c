"""Helpers to run Structured Streaming jobs restartably over file sources.

Every query keeps a checkpoint below the shared folder, so a stopped job
resumes from its last committed micro-batch.  Sinks are either Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` writers that
put each micro-batch in its own ``batch=<id>`` folder with overwrite, so a
replayed batch replaces its own earlier attempt instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table_path, table_schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one raw table with its declared schema.

    A table stored as a folder is watched as a folder; a single file is watched
    through its parent folder restricted to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> dict | None:
    """Process everything available into a Parquet file sink, then stop."""
    q = (
        stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode(mode).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return q.lastProgress


def run_batches(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append"
) -> dict | None:
    """Process everything available with a per-micro-batch handler, then stop."""
    q = (
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(mode)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return q.lastProgress


def on_days(column: str, days: list) -> Column:
    """Whether a partition column holds one of ``days``, where None stands for rows without a day."""
    known = F.col(column).isin([d for d in days if d is not None])
    return known | F.col(column).isNull() if None in days else known


def write_batch(
    df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None, spread_col: str | None = None,
    spread: int = 4,
) -> None:
    """Write one micro-batch into its own folder; a replay overwrites it.

    With ``partition_by``, rows are first shuffled on the partition values plus
    a small hash spread of ``spread_col``: each partition value is written by
    at most ``spread`` tasks (few files, even without adaptive execution, which
    micro-batches do not use), and a very large partition value is still
    shared by several tasks.
    """
    if partition_by:
        keys = [F.col(c) for c in partition_by]
        if spread_col:
            keys.append(F.pmod(F.xxhash64(spread_col), F.lit(spread)))
        df = df.repartition(*keys)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame | None:
    """All micro-batch folders of a table, with the batch id column.  The schema is declared, as a folder may hold no rows."""
    if not _is_dir(spark, table):
        return None
    return spark.read.schema(f"{schema}, batch int").option("basePath", table).parquet(table)


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the committed ``batch=<id>`` folders of a table (a folder listing)."""
    if not _is_dir(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def reduce_batches(
    spark: SparkSession, source: str, source_schema: str, target: str, schema: str, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce each batch of `source` that `target` doesn't hold yet, store the result under the batch's own number, and return all.

    Batches that were reduced before are not read again, and one that was stopped half-way is written anew.
    """
    for batch_id in sorted(set(batch_ids(spark, source)) - set(batch_ids(spark, target))):
        write_batch(reduce(read_batches(spark, source, source_schema).where(F.col("batch") == batch_id).drop("batch")), target, batch_id)
    reduced = read_batches(spark, target, schema)
    return spark.createDataFrame([], schema) if reduced is None else reduced.drop("batch")
