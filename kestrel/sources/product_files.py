"""Deliveries of raw files: which one of each path is current, and the product lists among them.

Product lists are CSV files with a header each, in any column order.  Their values
may hold commas, doubled quotes and line breaks, so a file is one unit of parsing
and files are spread over the tasks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.windows import previous_in_order
from kestrel.session import output_path
from kestrel.sources.csv import BOM
from kestrel.sources.tables import read_table, table_schema

NUMBERS = ["product_id", "price", "cost_of_product"]
COLUMNS = [(f.name, f.dataType) for f in table_schema("products").fields]
LONGEST_VALUE = 1 << 30
MONTH_MICROS = 30 * 86_400_000_000


def current_files(files: DataFrame) -> DataFrame:
    """The latest delivery of every path (ties: the larger file_id): file_id, name, path, size_bytes, modified_at."""
    latest = files.select("path", "file_id", "modified_at", F.octet_length("content").cast("long").alias("size_bytes")).groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id", "size_bytes")).alias("file"))
    return latest.select("file.file_id", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"), "path", "file.size_bytes", "file.modified_at")


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of each file, numbered from 1, with the file's header; a file without records gives its header alone."""
    csv.field_size_limit(LONGEST_VALUE)
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            rows = [row for row in csv.reader(io.StringIO(content.removeprefix(BOM), newline="")) if row]
            header = [name.strip() for name in rows[0]] if rows else []
            values = rows[1:] or [None]
            yield pd.DataFrame({"file_id": file_id, "record": range(1, len(values) + 1), "header": [header] * len(values), "record_values": values})


def _checked_records(files: DataFrame) -> DataFrame:
    """Every record of product lists, with the reason why it is not valid: missing_column, wrong_value_count, bad_number or NULL."""
    parsed = files.select("file_id", "content").mapInPandas(
        _records, "file_id long, record long, header array<string>, record_values array<string>")
    header = F.transform("header", lambda name: F.when(name == "productKeys", "product_keys").otherwise(name))
    complete = F.size(F.array_except(F.array(*[F.lit(name) for name, _ in COLUMNS]), "header")) == 0
    numbers_fit = F.lit(True)
    for name in NUMBERS:
        numbers_fit &= F.coalesce(_value(name).rlike(r"\A[0-9]+\z") & _value(name).try_cast("long").isNotNull(), F.lit(False))
    return parsed.withColumn("header", header).withColumn(
        "reason", F.when(~complete, "missing_column").when(F.size("record_values") != F.size("header"), "wrong_value_count")
        .when(~numbers_fit, "bad_number"))


def _value(name: str) -> Column:
    """A record's value in the named column; empty text and ``null`` are missing."""
    text = F.get("record_values", (F.array_position("header", F.lit(name)) - 1).cast("int"))
    return F.when(~text.isin("", "null"), text)


def _valid_products(checked: DataFrame) -> DataFrame:
    return checked.where("reason IS NULL AND record_values IS NOT NULL").select(
        "file_id", "record", *[_value(name).try_cast(kind).alias(name) for name, kind in COLUMNS])


def _quarantine(checked: DataFrame) -> DataFrame:
    """file_id, record (null for a whole file) and reason of all that is not valid."""
    whole = F.col("reason") == "missing_column"
    return checked.where(whole | (F.col("reason").isNotNull() & F.col("record_values").isNotNull())).select(
        "file_id", F.when(~whole, F.col("record")).alias("record"), "reason").distinct()


def read_product_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, quarantine) from the current `.csv` files among `files`.

    Products have one row per product_id, from the valid record of the newest file.  Empty values and the text
    ``null`` are missing.  The quarantine has file_id, record (null for a whole file) and a reason: missing_column,
    wrong_value_count or bad_number.
    """
    lists = current_files(files).where(F.col("path").endswith(".csv")).select("file_id")
    checked = _checked_records(files.join(lists, "file_id", "left_semi"))
    times = files.select("file_id", "modified_at")
    names = [name for name, _ in COLUMNS if name != "product_id"]
    newest = _valid_products(checked).join(times, "file_id").groupBy("product_id").agg(
        F.max_by(F.struct(*names, "file_id"), F.struct("modified_at", "file_id", "record")).alias("newest"))
    return newest.select("product_id", "newest.*"), _quarantine(checked)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Delivered product lists stored below `path` as ``file_id=<id>/modified_at=<time>/<file>``: file_id, modified_at, content."""
    schema = "content string, file_id long, modified_at timestamp"
    return spark.read.schema(schema).text(path, wholetext=True)


def price_history(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(periods, quarantine) from all deliveries of product lists, replaced ones too: file_id, modified_at and content.

    One period for each time that a product's price or cost_of_product held: product_id, valid_from, valid_to (null for the
    last), price, cost_of_product, and the file_id that began it.  A delivery states the values of its last valid record for the
    product; of deliveries with the same time the one with the largest file_id counts.
    """
    checked = _checked_records(deliveries)
    stated = _valid_products(checked).groupBy("file_id", "product_id").agg(F.max_by(F.struct("price", "cost_of_product"), "record").alias("stated"))
    times = deliveries.select("file_id", F.unix_micros(F.col("modified_at").cast("timestamp")).alias("at"))
    steps = stated.join(times, "file_id").groupBy("product_id", "at").agg(
        F.max_by(F.struct("stated.*", "file_id"), "file_id").alias("stated")).select("product_id", "at", "stated.*")
    before = previous_in_order(steps, "product_id", "at", ["price", "cost_of_product"], MONTH_MICROS)
    same = (F.col("price") == F.col("prev_price")) & (F.col("cost_of_product") == F.col("prev_cost_of_product"))
    begun = before.where(F.col("prev_at").isNull() | ~same).select(*steps.columns, (-F.col("at")).alias("back"))
    periods = previous_in_order(begun, "product_id", "back", [], MONTH_MICROS)
    return periods.select(
        "product_id", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros(-F.col("prev_back")).alias("valid_to"),
        "price", "cost_of_product", "file_id"), _quarantine(checked)


def write_price_history(deliveries: DataFrame, path: str) -> DataFrame:
    """Write the price periods and the quarantine below `path` and return the periods."""
    periods, quarantine = price_history(deliveries)
    periods.write.mode("overwrite").parquet(f"{path}/prices")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    return deliveries.sparkSession.read.parquet(f"{path}/prices")


def run_product_files_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the product table and its quarantine below the shared folder and return the product table."""
    products, quarantine = read_product_files(read_table(spark, root, "dataset_files"))
    path = output_path(spark, root, "product_files")
    products.write.mode("overwrite").parquet(f"{path}/products")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/products")


def run_dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    return current_files(read_table(spark, root, "dataset_files"))
