"""Channel change records streamed into the current channel table.

Each micro-batch merges its change rows into the snapshot left by the previous
committed micro-batch and writes the merged table to its own ``batch=<id>``
folder.  The merge keeps the row of the largest version per channel and the
earliest timestamp, so it is idempotent and order-free: a replayed batch
rewrites the same snapshot, and changes arriving in any order give the same
table as a rebuild from all rows.  The snapshot is a per-channel table (one
row per channel), so rewriting it per micro-batch costs the channel count, not
the change history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.chat import merge_channel_changes
from kestrel.session import output_path
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import batch_ids, run_batches, stream_table, write_batch

STATE_VERSION = "v1"


def _snapshot_at(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    earlier = [b for b in batch_ids(spark, table) if b < batch_id]
    return spark.read.parquet(f"{table}/batch={earlier[-1]}") if earlier else None


def upsert_channels(spark: SparkSession, root: str, target: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    base = target or output_path(spark, root, "channel_snapshot", STATE_VERSION)
    table, ckpt = f"{base}/table", f"{base}/_checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_channel_changes(batch, _snapshot_at(spark, table, batch_id))
        write_batch(merged, table, batch_id)

    run_batches(stream_table(spark, root, "chat_channels", max_files_per_trigger), ckpt, handle)
    done = batch_ids(spark, table)
    if not done:
        return merge_channel_changes(read_table(spark, root, "chat_channels").limit(0))
    return spark.read.parquet(f"{table}/batch={done[-1]}")


def run_channel_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return upsert_channels(spark, root)
