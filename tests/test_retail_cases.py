"""Hand-built retail cases; every row here is made up for the test."""

from datetime import date
from decimal import Decimal

from kestrel.plans import retail

TX = ("transaction_id long, store_id long, product_id long, quantity long, order_date string, "
      "payment_method string, loaded_at timestamp_ntz")
PRODUCTS = ("product_id long, title string, url string, brand string, price long, frame_size string, "
            "frame_width string, model_no string, product_keys string, warranty string, cost_of_product long")
STORES = "store_id long, store_name string, city string, state string, store_format string, opened_on date"


def _products(spark, rows):
    return spark.createDataFrame(
        [(pid, f"p{pid}", "u", None, price, None, None, None, ",k", None, cost) for pid, price, cost in rows], PRODUCTS)


def _tx(spark, rows):
    return spark.createDataFrame([(*r, "UPI", None) for r in rows], TX)


def test_lower_median_of_four_stores(spark):
    products = _products(spark, [(1, 10, 0)])
    # Store profits 10, 20, 30, 40: the lower median is 20, so 30 and 40 are above it.
    tx = _tx(spark, [(i, 100 + i, 1, i, "01-01-2024") for i in (1, 2, 3, 4)])
    stores = spark.createDataFrame([(100 + i, None, "c", None, "kiosk", date(2020, 1, 1)) for i in (1, 2, 3, 4)],
                                   STORES)
    got = {r.store_id: r.threshold_value for r in retail.stores_above_median(tx, products, stores).collect()}
    assert got == {103: 20, 104: 20}
    status = {r.store_id: r.store_status for r in retail.store_status(tx, products, stores).collect()}
    assert status == {101: "non_profitable", 102: "non_profitable", 103: "profitable", 104: "profitable"}


def test_trailing_window_spans_31_dates_and_counts_copies_once(spark):
    products = _products(spark, [(1, 5, 1), (2, 7, 1), (3, 100, 1)])
    tx = _tx(spark, [
        (1, 1, 1, 2, "31-03-2024"),       # the anchor date
        (1, 1, 1, 2, "31-03-2024"),       # exact copy: counted once
        (2, 1, 2, 3, " 2024-03-01 "),     # anchor - 30 days, padded ISO text: inside
        (3, 1, 3, 9, "29-02-2024"),       # anchor - 31 days: outside
        (4, 1, 99, 1, "30-04-2024"),      # unknown product: cannot move the anchor
        (5, 1, 2, None, "15-03-2024"),    # NULL quantity adds nothing
        (6, 1, 3, 1, "31-02-2024"),       # impossible date: NULL, dropped
    ])
    rows = [tuple(r) for r in retail.top_recent_products(tx, products).collect()]
    assert rows == [(2, "p2", 7, 3, 21), (1, "p1", 5, 2, 10)]


def test_net_profit_is_exact(spark):
    products = _products(spark, [(1, 1000, 600)])
    tx = _tx(spark, [(1, 1, 1, 1, "01-01-2024")])
    r = retail.net_profit(tx, products).first()
    assert (r.total_sales, r.total_cost, r.gross_profit, r.net_profit) == (1000, 600, 400, Decimal("292.00"))


def test_year_over_year_absent_year_is_zero(spark):
    tx = _tx(spark, [(1, 1, 1, 1, "01-01-2024"), (2, 1, 1, 1, "junk"), (3, 1, 1, 1, None)])
    r = retail.transactions_year_over_year(tx).first()
    assert tuple(r) == (2024, 2023, 1, 0)
    r = retail.transactions_year_over_year(tx, current_year=2025).first()
    assert tuple(r) == (2025, 2024, 0, 1)


def test_top_k_ties_go_to_smaller_id_and_null_totals_rank_last(spark):
    products = _products(spark, [(pid, 10, 5) for pid in range(1, 20)])
    rows = [(pid, 1, pid, 1, "01-01-2024") for pid in range(1, 18)] + [(18, 1, 18, None, "01-01-2024")]
    top = [r.product_id for r in retail.top_products_by_sales(_tx(spark, rows), products).collect()]
    assert top == list(range(1, 16))
    pp = {r.product_id: r for r in retail.product_profit(_tx(spark, rows), products).collect()}
    assert pp[18].total_sales is None and pp[18].profit is None


def test_profit_list_chosen_by_profit_shown_by_sales(spark):
    products = _products(spark, [(1, 100, 90), (2, 50, 0)])
    tx = _tx(spark, [(1, 1, 1, 10, "01-01-2024"), (2, 1, 2, 3, "01-01-2024")])
    got = [(r.product_id, r.total_sales, r.profit) for r in retail.top_products_by_profit(tx, products, k=1).collect()]
    assert got == [(2, 150, 150)]
    got = [r.product_id for r in retail.top_products_by_profit(tx, products, k=2).collect()]
    assert got == [1, 2]
