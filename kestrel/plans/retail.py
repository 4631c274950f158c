"""Retail KPIs over the sales star schema: transactions, products and stores.

Design notes for large fact tables:

* Sums of ``quantity x price`` are rewritten as ``price x sum(quantity)`` per
  product, because price is fixed per product.  Transactions are therefore
  pre-aggregated by (group key, product_id) with map-side partial aggregation
  before they meet the product table, so the join input is bounded by the number
  of distinct (key, product) pairs, not by the number of sale lines, and a hot
  store or best-selling product never lands in one join task.
* The trailing-window KPIs find the latest sale date with a per-product max
  (again partial aggregation), and filter the fact table to the window before
  any de-duplication shuffle.
* Store-level medians run over the small per-store table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import parse_day_month_year_or_iso, round_half_up
from kestrel.operators.relational import attach_scalar
from kestrel.session import output_path
from kestrel.sources.files import read_csv_report, write_csv_report
from kestrel.sources.tables import read_table

PRODUCT_DETAILS = [
    "title", "url", "brand", "price", "frame_size", "frame_width", "model_no", "product_keys", "warranty",
    "cost_of_product",
]

# Canonical spellings of the payment methods the tills record.
PAYMENT_METHODS = ["UPI", "Credit Card", "Debit Card", "Cash", "Net Banking", "Wallet"]


# ---------------------------------------------------------------- building blocks


def with_order_date(tx: DataFrame, col: str = "order_dt") -> DataFrame:
    return tx.withColumn(col, parse_day_month_year_or_iso("order_date"))


def product_quantities(tx: DataFrame, keys: list[str]) -> DataFrame:
    """sum(quantity) per (keys, product_id), NULL product ids dropped (they never join)."""
    return (
        tx.where(F.col("product_id").isNotNull())
        .groupBy(*keys, "product_id")
        .agg(F.sum("quantity").alias("qty"))
    )


def sales_and_cost(tx: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """total_sales and total_cost per group, over lines that join a product.

    Equal to summing quantity x price and quantity x cost_of_product per line:
    NULL quantities add nothing and an all-NULL group gives NULL totals.
    """
    per_product = product_quantities(tx, keys).join(
        products.select("product_id", "price", "cost_of_product"), "product_id"
    )
    return per_product.groupBy(*keys).agg(
        F.sum(F.col("qty") * F.col("price")).alias("total_sales"),
        F.sum(F.col("qty") * F.col("cost_of_product")).alias("total_cost"),
    )


def trailing_window(tx: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Joinable sale lines dated from (latest joined date - days) to the latest, both included.

    The anchor is the latest parsed order date among lines whose product exists;
    it comes from a per-product max, so only one row per product is shuffled.
    """
    dated = with_order_date(tx).where(F.col("product_id").isNotNull() & F.col("order_dt").isNotNull())
    anchor = (
        dated.groupBy("product_id")
        .agg(F.max("order_dt").alias("_latest"))
        .join(products.select("product_id"), "product_id")
        .agg(F.max("_latest").alias("anchor"))
        .scalar()
    )
    # A scalar subquery: evaluated once, then the window is a plain filter.
    return dated.where(F.col("order_dt").between(F.date_sub(anchor, days), anchor))


def _lower_median(col: str) -> F.Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


# ---------------------------------------------------------------- KPIs over DataFrames


def top_recent_products(tx: DataFrame, products: DataFrame, days: int = 30, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in the trailing window, repeated
    sale lines counted once."""
    recent = trailing_window(tx.select("transaction_id", "product_id", "quantity", "order_date"), products, days)
    once = recent.dropDuplicates(["transaction_id"])
    per_product = once.groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))
    ranked = per_product.join(products.select("product_id", "title", "price"), "product_id").withColumn(
        "total_revenue", F.col("total_quantity") * F.col("price")
    )
    return ranked.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id")).limit(k).select(
        "product_id", "title", "price", "total_quantity", "total_revenue"
    )


def transactions_by_store_year(tx: DataFrame) -> DataFrame:
    """Sale lines (non-NULL ids, copies counted again) per store and order year."""
    year = F.year(parse_day_month_year_or_iso("order_date")).cast("int")
    return tx.groupBy("store_id", year.alias("order_year")).agg(
        F.count("transaction_id").alias("transaction_count")
    )


def transactions_year_over_year(tx: DataFrame, current_year: int | None = None) -> DataFrame:
    """Rows in a year and in the year before, in one pass; the year defaults to
    the latest parsed order year."""
    years = tx.select(F.year(parse_day_month_year_or_iso("order_date")).cast("int").alias("y")).where(
        F.col("y").isNotNull()
    )
    per_year = years.groupBy("y").agg(F.count(F.lit(1)).alias("n"))
    if current_year is None:
        cur = per_year.agg(F.max("y").alias("current_year"))
    else:
        cur = tx.sparkSession.range(1).select(F.lit(current_year).cast("int").alias("current_year"))
    j = attach_scalar(per_year, cur)
    agg = j.agg(
        F.coalesce(F.sum(F.when(F.col("y") == F.col("current_year"), F.col("n"))), F.lit(0)).alias("current_count"),
        F.coalesce(F.sum(F.when(F.col("y") == F.col("current_year") - 1, F.col("n"))), F.lit(0)).alias(
            "previous_count"
        ),
    )
    return attach_scalar(cur, agg).select(
        F.col("current_year").cast("int"),
        (F.col("current_year") - 1).cast("int").alias("previous_year"),
        F.col("current_count").cast("long"),
        F.col("previous_count").cast("long"),
    )


def avg_revenue_by_payment(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Mean line revenue (quantity x price) per store and payment method as stored."""
    per_product = (
        tx.where(F.col("product_id").isNotNull())
        .groupBy("store_id", "payment_method", "product_id")
        .agg(F.sum("quantity").alias("qty"), F.count("quantity").alias("lines"))
        .join(products.select("product_id", "price"), "product_id")
    )
    return per_product.groupBy("store_id", "payment_method").agg(
        F.try_divide(
            F.sum(F.col("qty") * F.col("price")).cast("double"), F.sum("lines").cast("double")
        ).alias("revenue")
    )


def store_profit(tx: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """total_sales, total_cost and profit per store, joined through products and stores."""
    totals = sales_and_cost(tx, products, ["store_id"])
    return totals.join(stores.select("store_id"), "store_id").select(
        "store_id", "total_sales", "total_cost", (F.col("total_sales") - F.col("total_cost")).alias("profit")
    )


def stores_above_median(tx: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores whose profit is strictly above the lower median store profit."""
    sp = store_profit(tx, products, stores)
    med = sp.where(F.col("profit").isNotNull()).agg(_lower_median("profit").cast("long").alias("threshold_value"))
    return attach_scalar(sp, med).where(F.col("profit") > F.col("threshold_value")).select(
        "store_id", "total_sales", "total_cost", "profit", "threshold_value"
    )


def store_status(tx: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store's profit against the lower median, labelled, with store details."""
    sp = store_profit(tx, products, stores)
    med = sp.where(F.col("profit").isNotNull()).agg(_lower_median("profit").cast("long").alias("median_profit"))
    labelled = attach_scalar(sp, med).withColumn(
        "store_status",
        F.when(F.col("profit") > F.col("median_profit"), "profitable").otherwise("non_profitable"),
    )
    return labelled.join(stores, "store_id").select(
        "store_id", "total_sales", "total_cost", "profit", "median_profit", "store_status", "store_name", "city",
        "state", "store_format", "opened_on",
    )


def revenue_by_store_year(tx: DataFrame, products: DataFrame, unit_col: str = "cost_of_product") -> DataFrame:
    """Yearly revenue per store as quantity x unit value; the year is text."""
    dated = tx.withColumn("order_year", F.date_format(parse_day_month_year_or_iso("order_date"), "yyyy"))
    per_product = (
        product_quantities(dated, ["store_id", "order_year"])
        .join(products.select("product_id", F.col(unit_col).alias("_unit")), "product_id")
    )
    return per_product.groupBy("store_id", "order_year").agg(
        F.sum(F.col("qty") * F.col("_unit")).alias("total_revenue")
    )


def recent_units(tx: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Units per product in the trailing window: total and the rounded mean per line."""
    recent = trailing_window(tx.select("product_id", "quantity", "order_date"), products, days)
    per_product = recent.groupBy("product_id").agg(
        F.sum("quantity").alias("total_unit_purchased"),
        round_half_up(F.avg(F.col("quantity").cast("double"))).alias("average_unit_purchased"),
    )
    return per_product.join(products.select("product_id", "title", "brand", "price"), "product_id").select(
        "product_id", "total_unit_purchased", "average_unit_purchased", "title", "brand", "price"
    )


def product_profit(tx: DataFrame, products: DataFrame) -> DataFrame:
    totals = sales_and_cost(tx, products, ["product_id"])
    return totals.select(
        "product_id", "total_sales", "total_cost", (F.col("total_sales") - F.col("total_cost")).alias("profit")
    )


def _with_details(top: DataFrame, products: DataFrame) -> DataFrame:
    return top.join(products.select("product_id", *PRODUCT_DETAILS), "product_id").select(
        "product_id", "total_sales", "total_cost", "profit", *PRODUCT_DETAILS
    )


def top_products_by_sales(tx: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    pp = product_profit(tx, products)
    top = pp.orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id")).limit(k)
    return _with_details(top, products).orderBy(F.col("total_sales").desc_nulls_last(), "product_id")


def top_products_by_profit(tx: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Chosen by profit, presented by sales."""
    pp = product_profit(tx, products)
    top = pp.orderBy(F.col("profit").desc_nulls_last(), F.col("product_id")).limit(k)
    return _with_details(top, products).orderBy(F.col("total_sales").desc_nulls_last(), "product_id")


def common_top_products(tx: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Products in both top-k lists, each column once."""
    pp = product_profit(tx, products)
    by_sales = pp.orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id")).limit(k)
    by_profit = pp.orderBy(F.col("profit").desc_nulls_last(), F.col("product_id")).limit(k).select("product_id")
    both = by_sales.join(by_profit, "product_id", "left_semi")
    return both.join(products.select("product_id", "title", "brand", "price"), "product_id").select(
        "product_id", "total_sales", "total_cost", "profit", "title", "brand", "price"
    ).orderBy(F.col("total_sales").desc_nulls_last(), "product_id")


def company_totals(tx: DataFrame, products: DataFrame) -> DataFrame:
    """One row: total_sales and total_cost over every joinable line; NULLs if there is none."""
    per_store = sales_and_cost(tx, products, ["store_id"])
    return per_store.agg(F.sum("total_sales").alias("total_sales"), F.sum("total_cost").alias("total_cost"))


def gross_profit(tx: DataFrame, products: DataFrame) -> DataFrame:
    t = company_totals(tx, products)
    return t.select("total_sales", "total_cost", (F.col("total_sales") - F.col("total_cost")).alias("gross_profit"))


def net_profit(tx: DataFrame, products: DataFrame, rate: str = "0.18") -> DataFrame:
    """Gross profit and net profit charging ``rate`` on cost, exact to two decimals."""
    g = gross_profit(tx, products)
    cost = F.col("total_cost").cast("decimal(38,2)")
    charged = cost + F.lit(rate).cast("decimal(10,4)") * cost
    net = (F.col("total_sales").cast("decimal(38,2)") - charged).cast("decimal(38,2)")
    return g.select("total_sales", "total_cost", "gross_profit", net.alias("net_profit"))


def profit_shares(tx: DataFrame, products: DataFrame) -> DataFrame:
    """The pie chart's numbers: each total's share of their sum and of sales."""
    g = gross_profit(tx, products)
    divisor = (F.col("total_sales") + F.col("total_cost") + F.col("gross_profit")).cast("double")
    rows = F.array(
        F.struct(F.lit("total_sales").alias("metric"), F.col("total_sales").alias("amount")),
        F.struct(F.lit("total_cost").alias("metric"), F.col("total_cost").alias("amount")),
        F.struct(F.lit("gross_profit").alias("metric"), F.col("gross_profit").alias("amount")),
    )
    long = g.select("*", divisor.alias("_div"), F.explode(rows).alias("r"))

    return long.select(
        F.col("r.metric").alias("metric"),
        F.col("r.amount").alias("amount"),
        F.try_divide(F.lit(100.0) * F.col("r.amount"), F.col("_div")).alias("pct"),
        F.try_divide(F.lit(100.0) * F.col("r.amount"), F.col("total_sales").cast("double")).alias("pct_of_sales"),
    )


def line_revenue_quantiles(tx: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per store.

    ``percentile_approx`` keeps a fixed-size summary per group and merges partial
    summaries, so a store holding a large share of all lines is no problem.
    """
    lines = (
        tx.where(F.col("quantity").isNotNull() & F.col("product_id").isNotNull())
        .select("store_id", "product_id", "quantity")
        .join(products.select("product_id", "price"), "product_id")
        .withColumn("rev", F.col("quantity") * F.col("price"))
    )
    return lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rev", [0.5, 0.9], accuracy).alias("_q"),
    ).select("store_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# ---------------------------------------------------------------- jobs over a table folder


def _tp(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "transactions"), read_table(spark, root, "products")


def run_top_recent_products(spark: SparkSession, root: str) -> DataFrame:
    return top_recent_products(*_tp(spark, root))


def run_store_transactions_by_year(spark: SparkSession, root: str) -> DataFrame:
    return transactions_by_store_year(read_table(spark, root, "transactions"))


def run_transactions_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return transactions_year_over_year(read_table(spark, root, "transactions"))


def run_avg_revenue_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return avg_revenue_by_payment(*_tp(spark, root))


def run_store_profit(spark: SparkSession, root: str) -> DataFrame:
    return store_profit(*_tp(spark, root), read_table(spark, root, "stores"))


def run_stores_above_median_profit(spark: SparkSession, root: str) -> DataFrame:
    return stores_above_median(*_tp(spark, root), read_table(spark, root, "stores"))


def run_store_profit_status(spark: SparkSession, root: str) -> DataFrame:
    return store_status(*_tp(spark, root), read_table(spark, root, "stores"))


def run_store_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_store_year(*_tp(spark, root))


def run_recent_units_per_product(spark: SparkSession, root: str) -> DataFrame:
    return recent_units(*_tp(spark, root))


def run_product_profit(spark: SparkSession, root: str) -> DataFrame:
    return product_profit(*_tp(spark, root))


def run_top_products_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_sales(*_tp(spark, root))


def run_top_products_by_profit(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_profit(*_tp(spark, root))


def run_common_top_products(spark: SparkSession, root: str) -> DataFrame:
    return common_top_products(*_tp(spark, root))


def run_gross_profit(spark: SparkSession, root: str) -> DataFrame:
    return gross_profit(*_tp(spark, root))


def run_net_profit(spark: SparkSession, root: str) -> DataFrame:
    return net_profit(*_tp(spark, root))


def run_profit_shares(spark: SparkSession, root: str) -> DataFrame:
    return profit_shares(*_tp(spark, root))


def run_store_line_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return line_revenue_quantiles(*_tp(spark, root))


def export_product_reports(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the top-sales, top-profit and common product lists as header CSV
    reports and return how many data rows each report holds when read back."""
    tx, products = _tp(spark, root)
    reports = {
        "top_sales": top_products_by_sales(tx, products),
        "top_profit": top_products_by_profit(tx, products),
        "top_common": common_top_products(tx, products),
    }
    counts = []
    for name, df in reports.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv_report(df, path)
        back = read_csv_report(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("report"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_product_report_export(spark: SparkSession, root: str) -> DataFrame:
    return export_product_reports(spark, root, output_path(spark, root, "reports"))


# ---------------------------------------------------------------- further store reports


def store_monthly_revenue(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue (quantity x price) and sale lines per store and order month, with
    the previous calendar month's revenue and the growth in percent.

    Lines are pre-aggregated per (store, month, product) before the product
    join; the previous month comes from a join on the small per-store-month
    table, so a month without sales gives NULL, not the last month with sales.
    """
    dated = tx.withColumn("month", F.trunc(parse_day_month_year_or_iso("order_date"), "month")).where(
        F.col("month").isNotNull() & F.col("product_id").isNotNull()
    )
    per_product = dated.groupBy("store_id", "month", "product_id").agg(
        F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("lines")
    ).join(products.select("product_id", "price"), "product_id")
    monthly = per_product.groupBy("store_id", "month").agg(
        F.sum(F.col("qty") * F.col("price")).alias("revenue"), F.sum("lines").alias("lines")
    )
    prev = monthly.select(
        "store_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("previous_revenue")
    )
    out = monthly.join(prev, ["store_id", "month"], "left")
    growth = F.when(F.col("previous_revenue") > 0,
                    100.0 * (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue"))
    return out.select("store_id", "month", "lines", "revenue", "previous_revenue", growth.alias("growth_pct"))


def late_loaded_sales(tx: DataFrame, late_days: int = 30) -> DataFrame:
    """Per store and order month: distinct sale lines, those that reached the
    warehouse more than ``late_days`` after their order date, their share, and
    the longest delay in days."""
    once = tx.select("transaction_id", "store_id", "order_date", "loaded_at").dropDuplicates(["transaction_id"])
    dated = once.withColumn("order_dt", parse_day_month_year_or_iso("order_date")).where(
        F.col("order_dt").isNotNull()
    )
    delay = F.datediff(F.to_date("loaded_at"), F.col("order_dt"))
    return dated.groupBy("store_id", F.trunc("order_dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > late_days).alias("late_lines"),
        F.max(delay).alias("max_delay_days"),
    ).withColumn("late_share", F.col("late_lines") / F.col("lines"))


def payment_method_mix(tx: DataFrame) -> DataFrame:
    """Share of each store's sale lines per canonical payment method; text that
    matches no method (or NULL) is counted as 'unknown'."""
    key = F.lower(F.trim("payment_method"))
    method = None
    for name in PAYMENT_METHODS:
        method = F.when(key == name.lower(), name) if method is None else method.when(key == name.lower(), name)
    counts = tx.groupBy("store_id", method.otherwise("unknown").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    totals = counts.groupBy("store_id").agg(F.sum("lines").alias("_store_lines"))
    return counts.join(totals, "store_id").select(
        "store_id", "payment_method", "lines", (F.col("lines") / F.col("_store_lines")).alias("share")
    )


def run_store_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return store_monthly_revenue(*_tp(spark, root))


def run_late_loaded_sales(spark: SparkSession, root: str) -> DataFrame:
    return late_loaded_sales(read_table(spark, root, "transactions"))


def run_payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_mix(read_table(spark, root, "transactions"))
