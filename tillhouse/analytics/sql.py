"""DuckDB reference queries used to test the exact (non-approximate) reports."""

from __future__ import annotations

from tillhouse.entities import CUSTOMERS, EMPLOYEES, ORDERS, PRODUCTS, STORES
from tillhouse.sql import (
    FACT,
    ORDER_LINES,
    OPEN_END,
    ORDERS_OPENED,
    current,
    dimension,
    normalize_text,
    query,
    silver,
)

_SALES_COLUMNS = "order_id, customer_id, product_id, store_id, quantity, line_amount"

SALES_LINES = query(f"SELECT order_item_id, {_SALES_COLUMNS} FROM lines", ORDER_LINES)

SALES_SINCE = query(
    f"SELECT order_item_id, {_SALES_COLUMNS} FROM lines WHERE order_timestamp >= '2026-06-01'",
    ORDER_LINES,
)

SALES_BETWEEN = query(
    f"SELECT {_SALES_COLUMNS} FROM lines WHERE strftime(order_timestamp, '%Y-%m') = '2026-06'",
    ORDER_LINES,
)

SALES_PREVIEW = query(
    f"""SELECT order_item_id, {_SALES_COLUMNS}, order_timestamp FROM lines
        ORDER BY order_timestamp DESC NULLS LAST, order_id, order_item_id LIMIT 1000""",
    ORDER_LINES,
)

LINES_WITH_CUSTOMER = query(
    """SELECT order_id, order_item_id, customer_id, line_amount, email
        FROM lines JOIN current_customers USING (customer_id)""",
    ORDER_LINES,
    current(CUSTOMERS),
)

GRAIN_PROFILE = query(
    """SELECT count(*) AS row_count, count(DISTINCT order_item_id) AS distinct_items,
            count(DISTINCT order_id) AS distinct_orders,
            count(*) - count(order_item_id) AS itemless_rows
        FROM lines""",
    ORDER_LINES,
)

CUSTOMER_SALES = query(
    """SELECT customer_id, count(*) AS order_item_count, sum(line_amount) AS total_sales
        FROM lines GROUP BY ALL""",
    ORDER_LINES,
)

STORE_SALES_ROLLUP = query(
    """SELECT CASE grouping(country, province, store_id) WHEN 0 THEN 'store'
                WHEN 1 THEN 'province' WHEN 3 THEN 'country' ELSE 'total' END AS rollup_level,
            country, province, store_id, count(DISTINCT order_id) AS order_count,
            count(DISTINCT customer_id) AS customer_count, sum(line_amount) AS total_sales
        FROM lines LEFT JOIN current_stores USING (store_id)
        GROUP BY ROLLUP (country, province, store_id) HAVING count(*) > 0""",
    ORDER_LINES,
    current(STORES),
)

TOP_PRODUCTS = query(
    """SELECT store_id,
            (row_number() OVER (PARTITION BY store_id ORDER BY sum(line_amount) DESC, product_id))
                ::INTEGER AS sales_rank,
            product_id, product_name, sum(line_amount) AS total_sales, count(*) AS line_count
        FROM lines LEFT JOIN current_products USING (product_id)
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND line_amount IS NOT NULL
        GROUP BY store_id, product_id, product_name QUALIFY sales_rank <= 10""",
    ORDER_LINES,
    current(PRODUCTS),
)

STORE_SALES_TREND = query(
    """SELECT d.*, sum(e.day_total) FILTER (d.order_date - e.order_date <= 6) AS week_total,
            sum(e.day_total) AS running_total,
            sum(if(d.order_date - e.order_date = 7, e.day_total, 0)) AS week_ago_total
        FROM daily d JOIN daily e ON e.store_id = d.store_id AND e.order_date <= d.order_date
        GROUP BY ALL""",
    current(ORDERS),
    {"daily": """
            SELECT store_id, order_timestamp::DATE AS order_date, count(*) AS order_count,
                coalesce(sum(total_amount), 0) AS day_total
            FROM current_orders WHERE store_id IS NOT NULL AND order_timestamp IS NOT NULL
            GROUP BY ALL"""},
)

COHORT_RETENTION = query(
    """SELECT cohort_month, date_diff('month', first_at, order_timestamp)::INTEGER AS months_since,
            cohort_size, count(DISTINCT customer_id) AS active_customers,
            active_customers / cohort_size AS retention,
            coalesce(sum(total_amount), 0) AS order_total
        FROM current_orders JOIN members USING (customer_id) WHERE order_timestamp IS NOT NULL
        GROUP BY cohort_month, months_since, cohort_size""",
    current(ORDERS),
    {
        "firsts": """
            SELECT customer_id, min(order_timestamp) AS first_at,
                strftime(first_at, '%Y-%m') AS cohort_month
            FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id""",
        "members": "SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM firsts",
    },
)

CUSTOMER_IDENTITY_CLUSTERS = query(
    """SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
        FROM (
            WITH RECURSIVE reached AS (
                SELECT customer_id, customer_id AS origin FROM current_customers
                UNION
                SELECT b.customer_id, origin
                FROM reached JOIN contacts a USING (customer_id) JOIN contacts b USING (contact)
                WHERE origin < b.customer_id)
            SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)""",
    current(CUSTOMERS),
    {"contacts": f"""
            SELECT customer_id, unnest([
                'email ' || {normalize_text("email")},
                'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
            FROM current_customers"""},
)

CATEGORY_SALES_MONTHLY = query(
    """SELECT strftime(order_timestamp, '%Y-%m') AS order_month,
            if(product_sk = 'UNKNOWN', 'UNKNOWN', p.category) AS category,
            if(store_sk = 'UNKNOWN', 'UNKNOWN', s.store_country) AS store_country,
            count(*) AS line_count, count(DISTINCT order_id) AS order_count,
            sum(quantity)::BIGINT AS units, sum(line_amount) AS total_sales
        FROM fact LEFT JOIN dim_products p USING (product_sk)
        LEFT JOIN dim_stores s USING (store_sk)
        WHERE order_item_id IS NOT NULL GROUP BY ALL""",
    FACT,
)

SALES_THEN_AND_NOW = query(
    f"""SELECT if(t.customer_id IS NULL, 'UNKNOWN', t.customer_province) AS province_then,
            if(n.customer_id IS NULL, 'UNKNOWN', n.customer_province) AS province_now,
            count(*) AS fact_rows, count(DISTINCT f.customer_id) AS customer_count,
            sum(line_amount) AS total_sales
        FROM fact f LEFT JOIN dim_customers t ON t.customer_sk = f.customer_sk
        LEFT JOIN dim_customers n ON n.customer_id = f.customer_id AND n.valid_to = {OPEN_END}
        GROUP BY ALL""",
    FACT,
)

PRICE_VARIANCE = query(
    """SELECT product_sk, p.product_id, price AS list_price, count(*) AS line_count,
            count(*) FILTER (unit_price < price) AS lines_below,
            count(*) FILTER (unit_price > price) AS lines_above, sum(quantity)::BIGINT AS units,
            sum(quantity * (price - unit_price)::DECIMAL(22, 2)) AS discount_total
        FROM fact JOIN dim_products p USING (product_sk)
        WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND price IS NOT NULL
        GROUP BY ALL""",
    FACT,
)

STORE_PAYROLL_MONTHLY = query(
    """SELECT store_id, month_start, count(employee_id) AS headcount,
            coalesce(sum(salary), 0) AS yearly_payroll, count(order_id) AS order_count,
            coalesce(sum(total_amount), 0) AS order_total
        FROM (FROM dated UNION ALL BY NAME FROM staff) WHERE store_id IS NOT NULL GROUP BY ALL""",
    silver(ORDERS),
    dimension(EMPLOYEES),
    {
        "dated": """
            SELECT *, date_trunc('month', order_timestamp)::DATE AS month_start
            FROM silver_orders WHERE order_timestamp IS NOT NULL""",
        "staff": """
            FROM dim_employees JOIN (SELECT DISTINCT month_start FROM dated)
                ON valid_from <= month_start AND month_start < valid_to""",
    },
)

ORDER_BACKLOG = query(
    f"""SELECT d.store_id, backlog_date, count(order_id) AS open_orders,
            coalesce(sum(total_amount), 0) AS open_value
        FROM days d LEFT JOIN versions v ON v.store_id IS NOT DISTINCT FROM d.store_id
            AND first_day <= backlog_date AND coalesce(backlog_date < end_day, true)
            AND {normalize_text("order_status")} IN ('pending', 'shipped')
        GROUP BY d.store_id, backlog_date
        WINDOW by_day AS (PARTITION BY d.store_id ORDER BY backlog_date)
        QUALIFY open_orders <> lag(open_orders, 1, 0) OVER by_day
            OR open_value <> lag(open_value, 1, 0) OVER by_day""",
    ORDERS_OPENED,
    {
        "versions": """
            SELECT *, updated_timestamp::DATE AS first_day,
                lead(first_day) OVER (PARTITION BY order_id ORDER BY run) AS end_day
            FROM orders_opened""",
        "days": """
            FROM (SELECT DISTINCT store_id, unnest([first_day, end_day]) AS backlog_date
                  FROM versions)
            WHERE backlog_date IS NOT NULL""",
    },
)
