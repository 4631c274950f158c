"""Incremental, restartable load of raw till exports into a clean sales table.

Raw rows are read as a stream with the declared schema.  Each micro-batch is
validated against the product table; invalid rows go to a quarantine table
with one reason each.  Exact copies share every value, loaded_at included, so
the clean table is partitioned by load date and a micro-batch only has to
compare its ids with the partitions of its own load dates (static partition
pruning) instead of with the whole table.  Every micro-batch lands in its own
``batch=<id>`` folder, written with overwrite, so replaying a batch after a
stop replaces its earlier attempt: the result after any number of stops equals
one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import parse_day_month_year_or_iso
from kestrel.plans.retail import PAYMENT_METHODS
from kestrel.session import output_path
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import on_days, read_batches, run_batches, stream_table, write_batch

# Part of every checkpoint and table path: bump it when a stateful plan changes
# shape, so a new plan never resumes from an incompatible checkpoint.
STATE_VERSION = "v1"

CLEAN_COLUMNS = [
    "transaction_id", "store_id", "product_id", "quantity", "order_date", "order_year", "payment_method", "loaded_at",
]

CLEAN_SCHEMA = (
    "transaction_id long, store_id long, product_id long, quantity long, order_date date, order_year int, "
    "payment_method string, loaded_at timestamp, load_date date"
)
QUARANTINE_SCHEMA = (
    "transaction_id long, store_id long, product_id long, quantity long, raw_order_date string, "
    "raw_payment_method string, loaded_at timestamp, reason string, load_date date"
)


def canonical_payment(col: str | Column = "payment_method") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    out = None
    for name in PAYMENT_METHODS:
        out = F.when(key == name.lower(), F.lit(name)) if out is None else out.when(key == name.lower(), F.lit(name))
    return out


def validate(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Typed rows with a ``reason`` column: NULL for valid rows, else the first
    failed rule (unknown_product, bad_quantity, bad_order_date)."""
    known = products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_known"))
    j = raw.join(known, raw["product_id"] == known["_pid"], "left")
    dt = parse_day_month_year_or_iso("order_date")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") < 0), "bad_quantity")
        .when(dt.isNull(), "bad_order_date")
    )
    return j.select(
        "transaction_id", "store_id", "product_id", "quantity",
        dt.alias("order_date"), F.year(dt).cast("int").alias("order_year"),
        canonical_payment().alias("payment_method"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        F.col("order_date").alias("raw_order_date"),
        F.col("payment_method").alias("raw_payment_method"),
        reason.alias("reason"),
    )


def load_transactions(
    spark: SparkSession, root: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every raw row not yet loaded; returns the clean table."""
    base = target or output_path(spark, root, "retail_load", STATE_VERSION)
    clean_dir, quarantine_dir, ckpt = f"{base}/clean", f"{base}/quarantine", f"{base}/_checkpoint"
    products = read_table(spark, root, "products").select("product_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = validate(batch.dropDuplicates(["transaction_id"]), products).withColumn(
            "load_date", F.to_date("loaded_at")
        )
        rows = rows.persist()
        dates = [r[0] for r in rows.select("load_date").distinct().collect()]
        seen = read_batches(spark, clean_dir, CLEAN_SCHEMA)
        good = rows.where(F.col("reason").isNull())
        bad = rows.where(F.col("reason").isNotNull())
        if seen is not None and dates:
            earlier = seen.where(on_days("load_date", dates) & (F.col("batch") < batch_id)).select("transaction_id")
            good = good.join(earlier, "transaction_id", "left_anti")
            earlier_bad = read_batches(spark, quarantine_dir, QUARANTINE_SCHEMA)
            if earlier_bad is not None:
                bad = bad.join(
                    earlier_bad.where(on_days("load_date", dates) & (F.col("batch") < batch_id))
                    .select("transaction_id"),
                    "transaction_id", "left_anti",
                )
        write_batch(good.select(*CLEAN_COLUMNS, "load_date"), clean_dir, batch_id, ["load_date"], "transaction_id")
        write_batch(
            bad.select("transaction_id", "store_id", "product_id", "quantity", "raw_order_date",
                       "raw_payment_method", "loaded_at", "reason", "load_date"),
            quarantine_dir, batch_id, ["load_date"], "transaction_id",
        )
        rows.unpersist()

    run_batches(stream_table(spark, root, "transactions", max_files_per_trigger), ckpt, handle)
    loaded = read_batches(spark, clean_dir, CLEAN_SCHEMA)
    if loaded is None:
        return validate(read_table(spark, root, "transactions").limit(0), products).select(*CLEAN_COLUMNS)
    return loaded.select(*CLEAN_COLUMNS)


def quarantined(spark: SparkSession, root: str, target: str | None = None) -> DataFrame | None:
    base = target or output_path(spark, root, "retail_load", STATE_VERSION)
    return read_batches(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)


def run_retail_transactions_load(spark: SparkSession, root: str) -> DataFrame:
    return load_transactions(spark, root)
