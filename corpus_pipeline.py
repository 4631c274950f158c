"""From raw documents to token files for training, in stages.

Each stage takes (spark, docs, root), where `root` is the folder of the raw tables,
and returns the documents that it keeps, with the columns of `documents`; the last one returns one row per document
of the written token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontaminate import drop_contaminated
from kestrel.llm.mixing import mixed_documents
from kestrel.llm.near_dedup import drop_near_duplicates
from kestrel.llm.quality import drop_low_quality
from kestrel.llm.token_files import new_folder, read_token_files, write_token_files
from kestrel.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put documents in training order, each as often as the mix reads it."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files in training order, the order of the rows in the files that `docs` was read from."""
    path = new_folder(spark, "tokens")
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order)
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`, each written as Parquet and read again by the next."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        path = new_folder(spark, "stage")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, root)
