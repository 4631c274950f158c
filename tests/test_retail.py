import pytest

from kestrel.plans import retail, retail_sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("top_recent_products", retail.run_top_recent_products, retail_sql.TOP_RECENT_PRODUCTS_SQL, True),
    ("store_transactions_by_year", retail.run_store_transactions_by_year,
     retail_sql.STORE_TRANSACTIONS_BY_YEAR_SQL, False),
    ("transactions_year_over_year", retail.run_transactions_year_over_year,
     retail_sql.TRANSACTIONS_YEAR_OVER_YEAR_SQL, False),
    ("avg_revenue_by_payment", retail.run_avg_revenue_by_payment, retail_sql.AVG_REVENUE_BY_PAYMENT_SQL, False),
    ("store_profit", retail.run_store_profit, retail_sql.STORE_PROFIT_SQL, False),
    ("stores_above_median_profit", retail.run_stores_above_median_profit,
     retail_sql.STORES_ABOVE_MEDIAN_PROFIT_SQL, False),
    ("store_profit_status", retail.run_store_profit_status, retail_sql.STORE_PROFIT_STATUS_SQL, False),
    ("store_revenue_by_year", retail.run_store_revenue_by_year, retail_sql.STORE_REVENUE_BY_YEAR_SQL, False),
    ("recent_units_per_product", retail.run_recent_units_per_product,
     retail_sql.RECENT_UNITS_PER_PRODUCT_SQL, False),
    ("product_profit", retail.run_product_profit, retail_sql.PRODUCT_PROFIT_SQL, False),
    ("top_products_by_sales", retail.run_top_products_by_sales, retail_sql.TOP_PRODUCTS_BY_SALES_SQL, True),
    ("top_products_by_profit", retail.run_top_products_by_profit, retail_sql.TOP_PRODUCTS_BY_PROFIT_SQL, True),
    ("common_top_products", retail.run_common_top_products, retail_sql.COMMON_TOP_PRODUCTS_SQL, True),
    ("gross_profit", retail.run_gross_profit, retail_sql.GROSS_PROFIT_SQL, False),
    ("net_profit", retail.run_net_profit, retail_sql.NET_PROFIT_SQL, False),
    ("profit_shares", retail.run_profit_shares, retail_sql.PROFIT_SHARES_SQL, False),
    ("store_monthly_revenue", retail.run_store_monthly_revenue, retail_sql.STORE_MONTHLY_REVENUE_SQL, False),
    ("late_loaded_sales", retail.run_late_loaded_sales, retail_sql.LATE_LOADED_SALES_SQL, False),
    ("payment_method_mix", retail.run_payment_method_mix, retail_sql.PAYMENT_METHOD_MIX_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_retail_matches_sql(spark, sf_dir, duck, name, job, sql, ordered):
    assert_same(job(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_retail_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql, ordered=ordered)
