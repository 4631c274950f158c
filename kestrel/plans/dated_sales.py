"""Sale lines at the price and cost that were in force on their order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.product_files import price_history
from kestrel.sources.tables import read_table
from kestrel.streaming.retail_load import load_transactions


def sales_at_dated_prices(clean: DataFrame, products: DataFrame, periods: DataFrame) -> DataFrame:
    """Each line of `clean` with the price and cost of its product's period that holds the start of its order date.

    Where no period holds it, they come from `products` and price_since is null.  Prices are looked up once for each product and
    order date; the lines meet the result on both, which spreads a best-selling product over its days.
    """
    wanted = clean.select("product_id", "order_date").distinct()
    at = F.col("order_date").cast("timestamp")
    held = wanted.join(periods, "product_id").where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "product_id", "order_date", F.col("price").alias("unit_price"), F.col("cost_of_product").alias("unit_cost"), F.col("valid_from").alias("price_since"))
    today = products.select("product_id", "price", "cost_of_product")
    prices = wanted.join(held, ["product_id", "order_date"], "left").join(today, "product_id", "left").select(
        "product_id", "order_date", F.coalesce("unit_price", "price").alias("unit_price"), F.coalesce("unit_cost", "cost_of_product").alias("unit_cost"), "price_since")
    sales, cost = F.col("quantity") * F.col("unit_price"), F.col("quantity") * F.col("unit_cost")
    return clean.join(prices, ["product_id", "order_date"], "left").select(
        "transaction_id", "store_id", "product_id", "order_date", "quantity", "unit_price", "unit_cost",
        sales.alias("sales"), cost.alias("cost"), (sales - cost).alias("profit"), "price_since")


def run_sales_at_dated_prices(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "dataset_files").where(F.col("path").endswith(".csv"))
    return sales_at_dated_prices(load_transactions(spark, root), read_table(spark, root, "products"), price_history(files)[0])


# `clean` holds the valid sale lines, each once, and `periods` the price history.
SALES_AT_DATED_PRICES_SQL = """
SELECT transaction_id, store_id, c.product_id, order_date, quantity, coalesce(h.price, p.price) AS unit_price,
       coalesce(h.cost_of_product, p.cost_of_product) AS unit_cost, quantity * coalesce(h.price, p.price) AS sales,
       quantity * coalesce(h.cost_of_product, p.cost_of_product) AS cost,
       quantity * (coalesce(h.price, p.price) - coalesce(h.cost_of_product, p.cost_of_product)) AS profit, h.valid_from AS price_since
FROM clean c JOIN products p ON p.product_id = c.product_id
LEFT JOIN periods h ON h.product_id = c.product_id AND h.valid_from <= order_date AND (h.valid_to IS NULL OR h.valid_to > order_date)
"""
