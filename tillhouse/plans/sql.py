"""DuckDB reference queries for the warehouse tables and refresh reports, used by the tests.

Processing timestamps are excluded because they depend on wall-clock time.
"""

from __future__ import annotations

from tillhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    FACT_DIMENSIONS,
    MASTER_DATA,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_ENTITIES,
    STORES,
    Entity,
)
from tillhouse.plans.models import FACT_COLUMNS
from tillhouse.sql import (
    FACT,
    FACT_SNAPSHOTS,
    OPEN_END,
    ORDERS_OPENED,
    batches,
    any_column_differs,
    dimension,
    dimension_columns,
    query,
    silver,
    silver_snapshots,
    source_snapshots,
    union,
    version_key,
)


def _silver_table_sql(entity: Entity) -> str:
    return query(f"SELECT * FROM {entity.silver_name}", silver(entity))


def _dimension_table_sql(entity: Entity) -> str:
    select_sql = (
        f"SELECT * REPLACE (valid_to::VARCHAR AS valid_to) FROM {entity.dimension_name}"
    )
    return query(select_sql, dimension(entity))


def _audit_columns_sql(table: str, prefix: str) -> str:
    audit_columns = ("created_timestamp", "updated_timestamp", "is_active")
    return ", ".join(f"{table}.{name} AS {prefix}_{name}" for name in audit_columns)


def _snapshot_sql(entity: Entity) -> str:
    key_expr = version_key(entity.key, "updated_timestamp")
    subquery = f"SELECT *, {key_expr} AS sk FROM {entity.silver_name}"
    return query(
        f"SELECT {dimension_columns(entity)} FROM ({subquery})", silver(entity)
    )


_ORDER_HEADER = f"""order_id, customer_id, store_id, payment_method, order_status, order_timestamp,
    total_amount, {_audit_columns_sql("o", "order")}"""

SILVER_CUSTOMERS = _silver_table_sql(CUSTOMERS)
SILVER_EMPLOYEES = _silver_table_sql(EMPLOYEES)
SILVER_PRODUCTS = _silver_table_sql(PRODUCTS)
SILVER_STORES = _silver_table_sql(STORES)
SILVER_ORDERS = _silver_table_sql(ORDERS)
SILVER_ORDER_ITEMS = _silver_table_sql(ORDER_ITEMS)

DIM_CUSTOMERS = _dimension_table_sql(CUSTOMERS)
DIM_EMPLOYEES = _dimension_table_sql(EMPLOYEES)
DIM_PRODUCTS = _dimension_table_sql(PRODUCTS)
DIM_STORES = _dimension_table_sql(STORES)

DIM_ORDERS = query(
    f"""SELECT {_ORDER_HEADER}, updated_timestamp AS valid_from,
            (lead(updated_timestamp, 1, {OPEN_END}) OVER (PARTITION BY order_id ORDER BY run))
                ::VARCHAR AS valid_to
        FROM orders_opened o""",
    ORDERS_OPENED,
)

CUSTOMER_SNAPSHOT = _snapshot_sql(CUSTOMERS)
EMPLOYEE_SNAPSHOT = _snapshot_sql(EMPLOYEES)
PRODUCT_SNAPSHOT = _snapshot_sql(PRODUCTS)
STORE_SNAPSHOT = _snapshot_sql(STORES)
ORDER_SNAPSHOT = query(f"SELECT {_ORDER_HEADER} FROM silver_orders o", silver(ORDERS))

ONE_BIG_TABLE = query(
    f"""SELECT o.order_id, o.customer_id, o.store_id, order_timestamp, payment_method,
            order_status, total_amount, {_audit_columns_sql("o", "order")},
            first_name AS customer_first_name, last_name AS customer_last_name,
            email AS customer_email, phone AS customer_phone, c.city AS customer_city,
            c.province AS customer_province, c.country AS customer_country,
            {_audit_columns_sql("c", "customer")},
            order_item_id, i.product_id, quantity, unit_price, line_amount,
            {_audit_columns_sql("i", "order_item")},
            product_name, category, brand, price, {_audit_columns_sql("p", "product")},
            store_name, s.city AS store_city, s.province AS store_province,
            s.country AS store_country, {_audit_columns_sql("s", "store")}
        FROM silver_orders o
        LEFT JOIN silver_order_items i ON i.order_id = o.order_id
        LEFT JOIN silver_products p ON p.product_id = i.product_id
        LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
        LEFT JOIN silver_stores s ON s.store_id = o.store_id""",
    *map(silver, (*SALES_ENTITIES, *FACT_DIMENSIONS)),
)

FACT_ORDERS = query(f"SELECT {', '.join(FACT_COLUMNS)} FROM fact", FACT)

FACT_INCREMENTAL = query(
    f"""SELECT coalesce(n.run, o.next_run) AS batch_no,
            CASE WHEN o.run IS NULL THEN 'insert' WHEN n.run IS NULL THEN 'delete'
                ELSE 'update' END AS action,
            {", ".join(f"if(n.run IS NULL, o.{c}, n.{c}) AS {c}" for c in FACT_COLUMNS)}
        FROM fact_states n
        FULL JOIN (FROM fact_states JOIN followed USING (run) WHERE next_run IS NOT NULL) o
            ON o.next_run = n.run AND o.order_id = n.order_id
            AND o.order_item_id IS NOT DISTINCT FROM n.order_item_id
        WHERE {any_column_differs("o", "n", FACT_COLUMNS)}""",
    FACT_SNAPSHOTS,
    {"followed": "SELECT run, lead(run) OVER (ORDER BY run) AS next_run FROM runs"},
)

REFRESH_RESUME = query(
    union(f"""SELECT '{e.singular}' AS dimension, {e.surrogate_key} AS surrogate_key,
                d.{e.key} AS business_id, valid_from, valid_to = {OPEN_END} AS is_open,
                count(order_id) AS fact_rows, sum(line_amount) AS line_total
            FROM {e.dimension_name} d LEFT JOIN fact USING ({e.surrogate_key})
            GROUP BY ALL""" for e in FACT_DIMENSIONS),
    FACT,
)

WAREHOUSE_REFRESH = query(
    union(
        [
            *(
                f"""SELECT run AS batch_no, '{e.silver_name}' AS table_name,
                        count({e.key}) AS row_count, NULL::BIGINT AS open_versions,
                        sum({"line_amount" if e == ORDER_ITEMS else "NULL::DECIMAL(12, 2)"})
                            AS line_total,
                        NULL::BIGINT AS unknown_rows
                    FROM runs LEFT JOIN ({silver_snapshots(e)}) USING (run) GROUP BY run"""
                for e in ENTITIES
            ),
            *(
                f"""SELECT r.run, '{e.dimension_name}', count({e.key}), count(DISTINCT {e.key}),
                        NULL, NULL
                    FROM runs r LEFT JOIN {e.name}_opened v ON v.run <= r.run GROUP BY r.run"""
                for e in (*MASTER_DATA, ORDERS)
            ),
            """SELECT run, 'one_big_table', count(order_id), NULL, sum(line_amount), NULL
               FROM runs LEFT JOIN wide_states USING (run) GROUP BY run""",
            """SELECT run, 'fact_orders', count(order_id), NULL, sum(line_amount),
                   count(*) FILTER ('UNKNOWN' IN (customer_sk, product_sk, store_sk))
               FROM runs LEFT JOIN fact_states USING (run) GROUP BY run""",
        ]
    ),
    FACT_SNAPSHOTS,
    batches(ENTITIES),
    dimension(EMPLOYEES),
    ORDERS_OPENED,
)

DAILY_CATCH_UP = query(
    f"""SELECT order_id, run::DATE AS run_date, order_status, total_amount,
            updated_timestamp AS valid_from,
            (lead(updated_timestamp, 1, {OPEN_END}) OVER (PARTITION BY order_id ORDER BY run))
                ::VARCHAR AS valid_to
        FROM taken t
        WHERE NOT EXISTS (
            SELECT 1 FROM taken e WHERE e.order_id = t.order_id AND e.run < t.run
            AND coalesce(e.updated_timestamp >= t.updated_timestamp, true))""",
    {
        "days": """
            SELECT unnest(generate_series(
                TIMESTAMP '2026-10-01 13:00:00', TIMESTAMP '2026-10-31 13:00:00', INTERVAL 1 DAY
            )) AS run""",
        "daily_states": """
            SELECT * FROM days JOIN order_changes ON arrived_at <= run
            QUALIFY row_number() OVER (PARTITION BY run, order_id ORDER BY change_seq DESC) = 1
                AND op <> 'D'""",
        "marks": """
            SELECT run, coalesce(
                (SELECT max(updated_timestamp) FROM daily_states s WHERE s.run < d.run),
                TIMESTAMP '1900-01-01') AS mark
            FROM days d""",
        "taken": """
            SELECT * FROM daily_states JOIN marks USING (run)
            WHERE run = (SELECT min(run) FROM days) OR updated_timestamp > mark""",
    },
)

CUSTOMER_SALES_INCREMENTAL = query(
    """SELECT run AS batch_no, customer_id, order_item_count, total_sales,
            order_item_count - lag(order_item_count, 1, 0) OVER by_run AS count_change,
            total_sales - lag(total_sales, 1, 0) OVER by_run AS sales_change
        FROM totals
        WINDOW by_run AS (PARTITION BY customer_id ORDER BY run)
        QUALIFY count_change <> 0 OR sales_change <> 0""",
    batches(SALES_ENTITIES),
    *[source_snapshots(entity, "runs") for entity in SALES_ENTITIES],
    {
        "sold": """
            SELECT run, customer_id, order_id, line_amount
            FROM orders_states LEFT JOIN order_items_states USING (run, order_id)""",
        "totals": """
            SELECT r.run, c.customer_id, count(order_id) AS order_item_count,
                coalesce(sum(line_amount), 0) AS total_sales
            FROM (SELECT customer_id, min(run) AS first_run FROM sold GROUP BY customer_id) c
            JOIN runs r ON r.run >= first_run
            LEFT JOIN sold s ON s.run = r.run AND s.customer_id IS NOT DISTINCT FROM c.customer_id
            GROUP BY r.run, c.customer_id""",
    },
)
