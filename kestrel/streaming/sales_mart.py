"""Daily sales per store and product, kept up to date as sale lines load.

Every batch of the clean sales table is reduced to one row per order date, store
and product, and written to the daily table under the batch's own number.  A batch
that was added before is left alone, and a stopped one is written again in full, so
no line is lost or counted twice.  A late line adds to the day of its order date;
reading the table sums what all batches say about a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import output_path
from kestrel.sources.tables import read_table
from kestrel.streaming import retail_load
from kestrel.streaming.runner import reduce_batches

KEY = ["order_date", "store_id", "product_id"]
DAILY_SCHEMA = "order_date date, store_id long, product_id long, lines long, units long, last_loaded_at timestamp"


def reduce_lines(clean: DataFrame) -> DataFrame:
    """Lines, units and latest load time per order date, store and product."""
    return clean.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.max("loaded_at").alias("last_loaded_at"))


def daily_sales(days: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the batches' rows of each key and value the units at the products' price and cost."""
    total = days.groupBy(*KEY).agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.max("last_loaded_at").alias("last_loaded_at"))
    sales, cost = F.col("units") * F.col("price"), F.col("units") * F.col("cost_of_product")
    return total.join(products.select("product_id", "price", "cost_of_product"), "product_id").select(
        *KEY, "lines", "units", sales.alias("sales"), cost.alias("cost"), (sales - cost).alias("profit"), "last_loaded_at")


def update_daily_sales(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load new sale lines, add their batches to the daily table and return it."""
    base = output_path(spark, root, "retail_load", retail_load.STATE_VERSION)
    clean_dir, daily_dir = f"{base}/clean", f"{base}/daily"
    retail_load.load_transactions(spark, root, max_files_per_trigger=max_files_per_trigger)
    days = reduce_batches(spark, clean_dir, retail_load.CLEAN_SCHEMA, daily_dir, DAILY_SCHEMA, reduce_lines)
    return daily_sales(days, read_table(spark, root, "products"))


def run_daily_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    return update_daily_sales(spark, root)
