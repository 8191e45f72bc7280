"""DuckDB reference SQL that gives the expected results of the history queries in tests."""

from __future__ import annotations

from tillhouse.entities import CUSTOMERS, EMPLOYEES, ENTITIES, ORDERS, PRODUCTS, STORES
from tillhouse.history.timelines import MILESTONES
from tillhouse.sql import (
    OPEN_END,
    batches,
    current,
    any_column_differs,
    dimension,
    normalize_text,
    query,
    seconds_between,
    silver,
    source_snapshots,
    union,
)

_CUSTOMER_COLUMNS = ", ".join(CUSTOMERS.columns)
_CHANGED_PRODUCT_COLUMNS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in PRODUCTS.columns
)


def _build_milestone_sql(status: str) -> str:
    return f"""(
        SELECT min(updated_timestamp) FROM order_changes c
        WHERE c.order_id = o.order_id AND op <> 'D' AND {normalize_text("order_status")} = '{status}'
        ) AS {status}_at"""


TIME_TRAVEL = query(
    f"""SELECT {", ".join(ORDERS.columns)}, run AS loaded_batch,
            order_id IN (SELECT order_id FROM orders_taken WHERE run > 2) AS changed_since
        FROM orders_taken WHERE run <= 2
        QUALIFY run = max(run) OVER (PARTITION BY order_id)""",
    silver(ORDERS),
)

CUSTOMER_CHANGE_FEED = query(
    f"""SELECT run AS batch_no, if(is_first, 'insert', 'update_postimage') AS change_type,
            {_CUSTOMER_COLUMNS}
        FROM written
        UNION ALL
        SELECT replaced_in, 'update_preimage', {_CUSTOMER_COLUMNS}
        FROM written WHERE replaced_in IS NOT NULL""",
    silver(CUSTOMERS),
    {
        "written": """
            SELECT *, row_number() OVER by_run = 1 AS is_first, lead(run) OVER by_run AS replaced_in
            FROM customers_taken WINDOW by_run AS (PARTITION BY customer_id ORDER BY run)"""
    },
)

PRODUCT_STATE_DIFF = query(
    f"""SELECT coalesce(n.run, o.next_run) AS batch_no,
            coalesce(n.product_id, o.product_id) AS product_id,
            CASE WHEN o.run IS NULL THEN 'insert' WHEN n.run IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
            if(change_type = 'update', concat_ws(',', {_CHANGED_PRODUCT_COLUMNS}), NULL)
                AS changed_columns,
            o.price AS old_price, n.price AS new_price
        FROM products_states n
        FULL JOIN (FROM products_states JOIN followed USING (run) WHERE next_run IS NOT NULL) o
            ON o.next_run = n.run AND o.product_id = n.product_id
        WHERE {any_column_differs("o", "n", PRODUCTS.columns)}""",
    batches([PRODUCTS]),
    source_snapshots(PRODUCTS),
    {"followed": "SELECT run, lead(run) OVER (ORDER BY run) AS next_run FROM runs"},
)

SALES_RESTATEMENT = query(
    """SELECT run AS batch_no, order_month,
            order_count - lag(order_count, 1, 0) OVER by_run AS order_change,
            order_total - lag(order_total, 1, 0) OVER by_run AS amount_change,
            order_count, order_total
        FROM months WINDOW by_run AS (PARTITION BY order_month ORDER BY run)
        QUALIFY order_change <> 0 OR amount_change <> 0""",
    batches([ORDERS]),
    source_snapshots(ORDERS),
    {
        "dated": """
            SELECT run, strftime(order_timestamp, '%Y-%m') AS order_month, order_id, total_amount
            FROM orders_states WHERE order_timestamp IS NOT NULL""",
        "months": """
            SELECT run, order_month, count(order_id) AS order_count,
                coalesce(sum(total_amount), 0) AS order_total
            FROM (FROM runs, (SELECT DISTINCT order_month FROM dated))
            LEFT JOIN dated USING (run, order_month) GROUP BY run, order_month""",
    },
)

LOAD_HISTORY = query(
    union(f"""SELECT '{e.silver_name}' AS table_name, run AS batch_no,
                (row_number() OVER (ORDER BY run) - 1)::INTEGER AS version_no,
                mark AS high_water_mark, source_rows,
                stored_rows - lag(stored_rows, 1, 0) OVER (ORDER BY run) AS inserted_rows,
                taken_rows - inserted_rows AS updated_rows, stored_rows
            FROM (
                SELECT *,
                    (SELECT count(*) FROM {e.name}_states s WHERE s.run = m.run) AS source_rows,
                    (SELECT count(*) FROM {e.name}_taken t WHERE t.run = m.run) AS taken_rows,
                    (SELECT count(DISTINCT {e.key}) FROM {e.name}_taken t WHERE t.run <= m.run)
                        AS stored_rows
                FROM {e.name}_marks m)""" for e in ENTITIES),
    *map(silver, ENTITIES),
)

POINT_IN_TIME_JOIN = query(
    """SELECT order_id, version_id, o.customer_id, order_timestamp, city, province, valid_from
        FROM current_orders o LEFT JOIN legacy_customer_versions v
            ON v.customer_id = o.customer_id
            AND valid_from <= order_timestamp AND order_timestamp < valid_to""",
    current(ORDERS),
)

DIMENSION_AS_OF = query(
    f"""SELECT d.product_id, d.product_sk, d.product_name, d.category, d.brand, d.price,
            d.valid_from, n.price AS current_price, n.product_sk = d.product_sk AS is_current
        FROM dim_products d JOIN dim_products n
            ON n.product_id = d.product_id AND n.valid_to = {OPEN_END}
        WHERE d.valid_from <= '2026-06-01' AND d.valid_to > '2026-06-01'""",
    dimension(PRODUCTS),
)

EMPLOYEE_STORE_TIMELINE = query(
    """SELECT employee_sk, store_sk, employee_id, e.store_id, job_title, store_name,
            greatest(e.valid_from, s.valid_from) AS valid_from,
            least(e.valid_to, s.valid_to)::VARCHAR AS valid_to
        FROM dim_employees e JOIN dim_stores s ON s.store_id = e.store_id
            AND e.valid_from < s.valid_to AND s.valid_from < e.valid_to""",
    dimension(EMPLOYEES),
    dimension(STORES),
)

PRICE_HISTORY = query(
    """SELECT product_id, min(change_seq) AS from_seq,
            last(next_seq ORDER BY change_seq) AS to_seq, price,
            first(updated_timestamp ORDER BY change_seq) AS started_at, count(*) AS change_count,
            CASE last(next_op ORDER BY change_seq) = 'D' WHEN true THEN 'deleted'
                WHEN false THEN 'repriced' ELSE 'open' END AS end_reason
        FROM numbered WHERE op <> 'D' GROUP BY product_id, price, island""",
    {"numbered": """
            SELECT *, lead(change_seq) OVER in_log AS next_seq, lead(op) OVER in_log AS next_op,
                row_number() OVER in_log - row_number() OVER (
                    PARTITION BY product_id, op = 'D', price ORDER BY change_seq) AS island
            FROM (SELECT DISTINCT * FROM product_changes)
            WINDOW in_log AS (PARTITION BY product_id ORDER BY change_seq)"""},
)

ORDER_STATUS_FLOW = query(
    f"""SELECT status AS from_status, next_status AS to_status, count(*) AS move_count,
            count(duration) AS timed_moves, avg(duration) AS mean_seconds,
            max(duration) AS max_seconds
        FROM (
            SELECT *, if(ended >= started, {seconds_between("started", "ended")}, NULL) AS duration
            FROM stays)
        WHERE next_status IS NOT NULL GROUP BY status, next_status""",
    {
        "statuses": f"""
            SELECT DISTINCT order_id, change_seq, updated_timestamp AS started,
                {normalize_text("order_status")} AS status
            FROM order_changes WHERE op <> 'D' AND status IS NOT NULL""",
        "starts": """
            FROM statuses QUALIFY status IS DISTINCT FROM
                lag(status) OVER (PARTITION BY order_id ORDER BY change_seq)""",
        "stays": """
            SELECT *, lead(status) OVER in_log AS next_status, lead(started) OVER in_log AS ended
            FROM starts WINDOW in_log AS (PARTITION BY order_id ORDER BY change_seq)""",
    },
)

ORDER_MILESTONES = query(
    f"""SELECT order_id, order_timestamp, {normalize_text("order_status")} AS status,
            {", ".join(map(_build_milestone_sql, MILESTONES))}
        FROM current_orders o""",
    current(ORDERS),
)

_CONTACT_COLUMNS = "email, phone, city, province, country, is_active"

CUSTOMER_HISTORY_BY_CONTENT = query(
    f"""SELECT customer_id, {_CONTACT_COLUMNS}, from_batch, valid_from,
            coalesce(closed_at, {OPEN_END})::VARCHAR AS valid_to,
            CASE WHEN run IS NULL THEN 'open' WHEN EXISTS (
                FROM customers_states c WHERE c.customer_id = s.customer_id AND c.run = d.run
            ) THEN 'changed' ELSE 'deleted' END AS end_reason
        FROM stretches s LEFT JOIN deliveries d ON turn = last_turn + 1""",
    batches([CUSTOMERS]),
    source_snapshots(CUSTOMERS),
    {
        "deliveries": """
            SELECT run, row_number() OVER (ORDER BY run) AS turn,
                (SELECT max(arrived_at) FROM customer_changes WHERE batch_no <= run) AS closed_at
            FROM runs""",
        "stretches": f"""
            SELECT customer_id, {_CONTACT_COLUMNS}, min(run) AS from_batch, min(closed_at) AS valid_from,
                max(turn) AS last_turn
            FROM (
                SELECT *, turn - row_number() OVER (
                    PARTITION BY customer_id, {_CONTACT_COLUMNS} ORDER BY run) AS island
                FROM customers_states JOIN deliveries USING (run))
            GROUP BY customer_id, {_CONTACT_COLUMNS}, island""",
    },
)
