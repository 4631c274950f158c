"""Expected-result SQL (DuckDB dialect) stating what each retail KPI returns.

Each constant reads the raw tables as views named after them.  The tests run
them with DuckDB and compare with the Spark jobs.
"""

# Order dates: trimmed dd-MM-yyyy or yyyy-MM-dd text, anything else NULL.
_ORDER_DT = """CASE
  WHEN regexp_full_match(trim(order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    THEN CAST(try_strptime(trim(order_date), '%d-%m-%Y') AS DATE)
  WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE)
END"""

TOP_RECENT_PRODUCTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM transactions),
j AS (SELECT d.*, {_ORDER_DT} AS dt, p.title, p.price FROM d JOIN products p USING (product_id)),
a AS (SELECT max(dt) AS anchor FROM j)
SELECT product_id, any_value(title) AS title, any_value(price) AS price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(quantity * price) AS BIGINT) AS total_revenue
FROM j, a WHERE dt BETWEEN anchor - INTERVAL 30 DAY AND anchor
GROUP BY product_id
ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10
"""

STORE_TRANSACTIONS_BY_YEAR_SQL = f"""
SELECT store_id, CAST(year({_ORDER_DT}) AS INTEGER) AS order_year,
       count(transaction_id) AS transaction_count
FROM transactions GROUP BY ALL
"""

TRANSACTIONS_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (SELECT year({_ORDER_DT}) AS y FROM transactions),
c AS (SELECT max(y) AS cy FROM y)
SELECT CAST(cy AS INTEGER) AS current_year, CAST(cy - 1 AS INTEGER) AS previous_year,
       CAST(count(*) FILTER (WHERE y = cy) AS BIGINT) AS current_count,
       CAST(count(*) FILTER (WHERE y = cy - 1) AS BIGINT) AS previous_count
FROM y, c GROUP BY cy
"""

AVG_REVENUE_BY_PAYMENT_SQL = """
SELECT t.store_id, t.payment_method, avg(CAST(t.quantity * p.price AS DOUBLE)) AS revenue
FROM transactions t JOIN products p USING (product_id)
GROUP BY ALL
"""

_STORE_PROFIT = """
SELECT t.store_id,
       CAST(sum(t.quantity * p.price) AS BIGINT) AS total_sales,
       CAST(sum(t.quantity * p.cost_of_product) AS BIGINT) AS total_cost,
       CAST(sum(t.quantity * p.price) - sum(t.quantity * p.cost_of_product) AS BIGINT) AS profit
FROM transactions t JOIN products p USING (product_id) JOIN stores s ON s.store_id = t.store_id
GROUP BY t.store_id
"""

STORE_PROFIT_SQL = _STORE_PROFIT

STORES_ABOVE_MEDIAN_PROFIT_SQL = f"""
WITH sp AS ({_STORE_PROFIT}),
m AS (SELECT CAST(quantile_disc(profit, 0.5) AS BIGINT) AS threshold_value FROM sp WHERE profit IS NOT NULL)
SELECT store_id, total_sales, total_cost, profit, threshold_value FROM sp, m WHERE profit > threshold_value
"""

STORE_PROFIT_STATUS_SQL = f"""
WITH sp AS ({_STORE_PROFIT}),
m AS (SELECT CAST(quantile_disc(profit, 0.5) AS BIGINT) AS median_profit FROM sp WHERE profit IS NOT NULL)
SELECT sp.store_id, total_sales, total_cost, profit, median_profit,
       CASE WHEN profit > median_profit THEN 'profitable' ELSE 'non_profitable' END AS store_status,
       s.store_name, s.city, s.state, s.store_format, s.opened_on
FROM sp CROSS JOIN m JOIN stores s ON s.store_id = sp.store_id
"""

STORE_REVENUE_BY_YEAR_SQL = f"""
SELECT t.store_id, strftime({_ORDER_DT}, '%Y') AS order_year,
       CAST(sum(t.quantity * p.cost_of_product) AS BIGINT) AS total_revenue
FROM transactions t JOIN products p USING (product_id)
GROUP BY ALL
"""

RECENT_UNITS_PER_PRODUCT_SQL = f"""
WITH j AS (SELECT t.*, {_ORDER_DT} AS dt FROM transactions t JOIN products p USING (product_id)),
a AS (SELECT max(dt) AS anchor FROM j),
g AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_unit_purchased,
             CAST(round(avg(quantity)) AS DOUBLE) AS average_unit_purchased
      FROM j, a WHERE dt BETWEEN anchor - INTERVAL 30 DAY AND anchor GROUP BY product_id)
SELECT g.*, p.title, p.brand, p.price FROM g JOIN products p USING (product_id)
"""

_PRODUCT_PROFIT = """
SELECT product_id,
       CAST(sum(t.quantity * p.price) AS BIGINT) AS total_sales,
       CAST(sum(t.quantity * p.cost_of_product) AS BIGINT) AS total_cost,
       CAST(sum(t.quantity * p.price) - sum(t.quantity * p.cost_of_product) AS BIGINT) AS profit
FROM transactions t JOIN products p USING (product_id)
GROUP BY product_id
"""

PRODUCT_PROFIT_SQL = _PRODUCT_PROFIT

_DETAILS = ("p.title, p.url, p.brand, p.price, p.frame_size, p.frame_width, p.model_no, p.product_keys, "
            "p.warranty, p.cost_of_product")

TOP_PRODUCTS_BY_SALES_SQL = f"""
WITH pp AS ({_PRODUCT_PROFIT}),
top AS (SELECT * FROM pp ORDER BY total_sales DESC NULLS LAST, product_id LIMIT 15)
SELECT top.*, {_DETAILS} FROM top JOIN products p USING (product_id)
ORDER BY total_sales DESC NULLS LAST, product_id
"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""
WITH pp AS ({_PRODUCT_PROFIT}),
top AS (SELECT * FROM pp ORDER BY profit DESC NULLS LAST, product_id LIMIT 15)
SELECT top.*, {_DETAILS} FROM top JOIN products p USING (product_id)
ORDER BY total_sales DESC NULLS LAST, product_id
"""

COMMON_TOP_PRODUCTS_SQL = f"""
WITH pp AS ({_PRODUCT_PROFIT}),
s AS (SELECT * FROM pp ORDER BY total_sales DESC NULLS LAST, product_id LIMIT 15),
f AS (SELECT product_id FROM pp ORDER BY profit DESC NULLS LAST, product_id LIMIT 15)
SELECT s.product_id, s.total_sales, s.total_cost, s.profit, p.title, p.brand, p.price
FROM s JOIN f USING (product_id) JOIN products p USING (product_id)
ORDER BY s.total_sales DESC NULLS LAST, s.product_id
"""

_TOTALS = """
SELECT CAST(sum(t.quantity * p.price) AS BIGINT) AS total_sales,
       CAST(sum(t.quantity * p.cost_of_product) AS BIGINT) AS total_cost
FROM transactions t JOIN products p USING (product_id)
"""

GROSS_PROFIT_SQL = f"""
SELECT total_sales, total_cost, total_sales - total_cost AS gross_profit FROM ({_TOTALS})
"""

NET_PROFIT_SQL = f"""
SELECT total_sales, total_cost, total_sales - total_cost AS gross_profit,
       CAST(CAST(total_sales AS DECIMAL(38,2)) - (CAST(total_cost AS DECIMAL(38,2))
            + CAST(0.18 AS DECIMAL(10,4)) * CAST(total_cost AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS net_profit
FROM ({_TOTALS})
"""

PROFIT_SHARES_SQL = f"""
WITH g AS (SELECT total_sales, total_cost, total_sales - total_cost AS gross_profit FROM ({_TOTALS})),
l AS (SELECT 'total_sales' AS metric, total_sales AS amount, * FROM g
      UNION ALL SELECT 'total_cost', total_cost, * FROM g
      UNION ALL SELECT 'gross_profit', gross_profit, * FROM g)
SELECT metric, amount,
       CASE WHEN total_sales + total_cost + gross_profit > 0
            THEN 100.0 * amount / (total_sales + total_cost + gross_profit) END AS pct,
       CASE WHEN total_sales > 0 THEN 100.0 * amount / total_sales END AS pct_of_sales
FROM l
"""

STORE_MONTHLY_REVENUE_SQL = f"""
WITH m AS (SELECT t.store_id, date_trunc('month', {_ORDER_DT}) AS month, count(*) AS lines,
                  CAST(sum(t.quantity * p.price) AS BIGINT) AS revenue
           FROM transactions t JOIN products p USING (product_id)
           WHERE {_ORDER_DT} IS NOT NULL GROUP BY 1, 2)
SELECT m.store_id, CAST(m.month AS DATE) AS month, m.lines, m.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN 100.0 * (m.revenue - p.revenue) / p.revenue END AS growth_pct
FROM m LEFT JOIN m p ON p.store_id = m.store_id AND p.month + INTERVAL 1 MONTH = m.month
"""

LATE_LOADED_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT transaction_id, store_id, order_date, loaded_at FROM transactions),
x AS (SELECT store_id, {_ORDER_DT} AS dt, CAST(loaded_at AS DATE) - {_ORDER_DT} AS delay FROM d)
SELECT store_id, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE delay > 30) AS late_lines, CAST(max(delay) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE delay > 30) / count(*) AS late_share
FROM x WHERE dt IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_METHOD_MIX_SQL = """
WITH c AS (SELECT store_id,
                  CASE lower(trim(payment_method)) WHEN 'upi' THEN 'UPI' WHEN 'credit card' THEN 'Credit Card'
                    WHEN 'debit card' THEN 'Debit Card' WHEN 'cash' THEN 'Cash' WHEN 'net banking' THEN 'Net Banking'
                    WHEN 'wallet' THEN 'Wallet' ELSE 'unknown' END AS payment_method, count(*) AS lines
           FROM transactions GROUP BY 1, 2)
SELECT store_id, payment_method, lines, lines / sum(lines) OVER (PARTITION BY store_id) AS share FROM c
"""

# `clean` holds the valid sale lines, each once.
DAILY_SALES_SQL = """
SELECT order_date, store_id, c.product_id, count(*) AS lines, sum(quantity) AS units, sum(quantity * price) AS sales,
       sum(quantity * cost_of_product) AS cost, sum(quantity * (price - cost_of_product)) AS profit, max(loaded_at) AS last_loaded_at
FROM clean c JOIN products p ON c.product_id = p.product_id
GROUP BY ALL
"""
