"""Session-level helpers: where shared outputs live and how a job session is built."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Models, incremental tables and streaming checkpoints are written below it,
    so every executor (and a restarted job) sees the same files.  The setting is
    read from the session; the jobs never invent a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def dataset_tag(spark: SparkSession, path: str) -> str:
    """A file-name-safe tag for an input folder: its last names, for readers, and a
    hash of the full, qualified path, so that no two inputs share their outputs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") or "/")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = store.makeQualified(folder).toString()
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", "_".join(p for p in path.rstrip("/").split("/")[-2:] if p))
    return f"{tail or 'root'}-{hashlib.sha256(full.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def output_path(spark: SparkSession, source_root: str, *parts: str) -> str:
    """Folder below the shared root for one job's output over one input folder."""
    return "/".join([shared_root(spark), "kestrel", dataset_tag(spark, source_root), *parts])


def build_session(app_name: str = "kestrel", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE with partition
    coalescing and skew-join splitting, and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
