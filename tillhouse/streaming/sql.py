"""DuckDB reference queries for tests: each stream's expected output after the whole feed."""

from __future__ import annotations

from tillhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, STORES
from tillhouse.plans.sql import WAREHOUSE_REFRESH
from tillhouse.sql import (
    OPEN_END,
    current,
    dimension,
    query,
    seconds_between,
    union,
    version_key,
)

CDC_INGEST = query(
    union(f"""SELECT '{entity.name}' AS table_name, {entity.key} AS row_id, change_seq,
                updated_timestamp, is_active
            FROM current_{entity.name}""" for entity in ENTITIES),
    *map(current, ENTITIES),
)

STREAM_CHANGE_LOG = "SELECT DISTINCT * FROM order_changes"

STREAM_STORE_TOTALS = query(
    """SELECT store_id, order_status, count(*) AS order_count,
            coalesce(sum(total_amount), 0) AS order_total
        FROM current_orders GROUP BY ALL""",
    current(ORDERS),
)

STREAM_CUSTOMER_HISTORY = query(
    f"""SELECT customer_id, updated_timestamp AS valid_from,
            (lead(updated_timestamp, 1, {OPEN_END}) OVER (
                PARTITION BY customer_id ORDER BY updated_timestamp))::VARCHAR AS valid_to,
            {version_key("customer_id", "updated_timestamp")} AS customer_sk,
            email, city, province, country, is_active
        FROM stamped""",
    {
        "stamped": """
            FROM customer_changes WHERE op <> 'D' AND updated_timestamp IS NOT NULL
            QUALIFY 1 = row_number() OVER (
                PARTITION BY customer_id, updated_timestamp ORDER BY change_seq DESC)"""
    },
)

STREAM_FACT_LOOKUP = query(
    """SELECT change_seq, order_id, o.customer_id, o.store_id, order_timestamp, total_amount,
            coalesce(customer_sk, 'UNKNOWN') AS customer_sk,
            coalesce(store_sk, 'UNKNOWN') AS store_sk
        FROM (SELECT DISTINCT * FROM order_changes WHERE op <> 'D') o
        LEFT JOIN dim_customers c ON c.customer_id = o.customer_id
            AND c.valid_from <= order_timestamp AND order_timestamp < c.valid_to
        LEFT JOIN dim_stores s ON s.store_id = o.store_id
            AND s.valid_from <= order_timestamp AND order_timestamp < s.valid_to""",
    dimension(CUSTOMERS),
    dimension(STORES),
)

STREAM_HOURLY_ORDERS = """
    SELECT store_id, date_trunc('hour', order_timestamp) AS window_start, count(*) AS order_count,
        coalesce(sum(total_amount), 0) AS order_total,
        count(*) FILTER (arrived_at > order_timestamp + INTERVAL 24 HOUR) AS late_orders
    FROM (SELECT DISTINCT * FROM order_changes)
    WHERE op = 'I' AND order_timestamp IS NOT NULL GROUP BY ALL"""

STREAM_ORDER_LINES = """
    SELECT i.change_seq AS item_seq, o.change_seq AS order_seq, order_item_id, i.order_id,
        product_id, line_amount, customer_id, store_id, order_timestamp,
        o.change_seq IS NOT NULL AS matched
    FROM (SELECT DISTINCT * FROM order_item_changes WHERE op = 'I') i
    LEFT JOIN (SELECT DISTINCT * FROM order_changes WHERE op = 'I') o ON o.order_id = i.order_id
        AND o.arrived_at BETWEEN i.arrived_at - INTERVAL 1 HOUR
            AND i.arrived_at + INTERVAL 1 HOUR"""

STREAM_ORDER_RECONCILIATION = query(
    """SELECT order_id,
            CASE WHEN count(o.op) = 0 THEN 'no_order' WHEN count(order_item_id) = 0 THEN 'no_items'
                WHEN total_amount <> sum(line_amount) THEN 'mismatch' END AS problem,
            total_amount AS order_total, sum(line_amount) AS item_total,
            count(order_item_id) AS item_count
        FROM current_orders o
        FULL JOIN (FROM current_order_items WHERE order_id IS NOT NULL) USING (order_id)
        GROUP BY order_id, total_amount HAVING problem IS NOT NULL""",
    current(ORDERS),
    current(ORDER_ITEMS),
)

STREAM_FEED_MONITOR = union(
    f"""SELECT '{entity.name}' AS table_name, arrived_at::DATE AS arrival_date,
            count(*) AS delivered_rows, count(*) - count(DISTINCT change_seq) AS repeated_rows,
            count(DISTINCT change_seq) FILTER (op = 'D') AS delete_count,
            count(DISTINCT change_seq) FILTER (op <> 'D' AND delay IS NULL) AS null_stamps,
            count(DISTINCT change_seq) FILTER (op <> 'D' AND delay > 86400) AS late_changes,
            max(delay) FILTER (op <> 'D') AS max_delay_seconds
        FROM (
            SELECT *, {seconds_between("updated_timestamp", "arrived_at")} AS delay
            FROM {entity.feed_name})
        GROUP BY arrival_date""" for entity in ENTITIES
)

_IS_LATE = "arrived_at >= TIMESTAMP '2026-07-01'"
_REFRESH_STEPS = union(
    f"SELECT batch_no AS batch, {_IS_LATE} AS late FROM {e.feed_name}" for e in ENTITIES
)

LANDED_REFRESH = query(
    union(
        [
            f"""SELECT batch_no AS run_no, table_name, NULL::BIGINT AS rows_read, row_count,
                    open_versions, line_total, unknown_rows
                FROM ({WAREHOUSE_REFRESH.replace("_changes", "_landed")})""",
            *(f"""SELECT run, 'bronze_{e.name}',
                        (SELECT count(*) FROM {e.singular}_landed c WHERE c.batch_no = l.run),
                        count({e.key}), NULL,
                        sum({"line_amount" if e == ORDER_ITEMS else "NULL::DECIMAL(12, 2)"}), NULL
                    FROM landings l LEFT JOIN (
                        FROM landings JOIN {e.singular}_landed ON batch_no <= run
                        QUALIFY op <> 'D' AND row_number() OVER (
                            PARTITION BY run, {e.key} ORDER BY change_seq DESC) = 1) USING (run)
                    GROUP BY l.run""" for e in ENTITIES),
        ]
    ),
    {"landings": f"""
            SELECT *, (row_number() OVER (ORDER BY batch, late))::INTEGER AS run
            FROM (SELECT DISTINCT * FROM ({_REFRESH_STEPS}))"""},
    {
        f"{e.singular}_landed": f"""
            SELECT c.* REPLACE (run AS batch_no)
            FROM {e.feed_name} c JOIN landings ON batch = c.batch_no AND late = ({_IS_LATE})"""
        for e in ENTITIES
    },
)
