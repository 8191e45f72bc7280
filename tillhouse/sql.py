"""Reusable DuckDB SQL definitions of the warehouse tables.

Each package's ``sql`` module builds its reference queries from these, and the tests compare
Spark's rows with DuckDB's. The SQL is deliberately naive: it rebuilds the full source snapshot
for every run and shares none of the library's optimizations.
"""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    FACT_DIMENSIONS,
    MASTER_DATA,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)

# CTE bodies by name, in dependency order.
Views = dict[str, str]

OPEN_END = "TIMESTAMP '9999-12-31 00:00:00'"

_DIMENSION_ATTRIBUTES = {
    CUSTOMERS: """first_name AS customer_first_name, last_name AS customer_last_name,
        email AS customer_email, phone AS customer_phone, city AS customer_city,
        province AS customer_province, country AS customer_country""",
    EMPLOYEES: """first_name AS employee_first_name, last_name AS employee_last_name,
        email AS employee_email, job_title, salary, store_id""",
    PRODUCTS: "product_name, category, brand, price",
    STORES: "store_name, city AS store_city, province AS store_province, country AS store_country",
}


def query(select: str, *views: Views) -> str:
    """Build a complete statement from a SELECT and the CTEs it depends on."""
    ctes = ",\n".join(
        f"{name} AS ({body})" for name, body in merge_views(views).items()
    )
    return f"WITH {ctes}\n{select}"


def merge_views(views: Iterable[Views]) -> Views:
    """Merge groups of views, deduplicating by name."""
    return {name: body for group in views for name, body in group.items()}


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def normalize_text(expr: str) -> str:
    """Return SQL that trims spaces, lowercases ASCII letters and maps empty strings to null."""
    letters = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"nullif(translate(trim({expr}, ' '), {letters}), '')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return f"trunc((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def version_key(key: str, timestamp: str) -> str:
    """Return SQL for a version's surrogate key."""
    return f"md5(concat_ws('||', {key}::VARCHAR, {timestamp}::VARCHAR))"


def any_column_differs(left: str, right: str, columns: Iterable[str]) -> str:
    """Return a null-safe predicate for whether two rows differ in any of ``columns``."""
    return (
        "("
        + " OR ".join(f"{left}.{c} IS DISTINCT FROM {right}.{c}" for c in columns)
        + ")"
    )


def current(entity: Entity, delivered: str = "true") -> Views:
    """Define ``current_<table>``: the latest change for each id, unless it is a delete."""
    return {f"current_{entity.name}": f"""
            SELECT * FROM {entity.feed_name} WHERE {delivered}
            QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY change_seq DESC) = 1
                AND op <> 'D'"""}


def batches(entities: Iterable[Entity]) -> Views:
    """Define ``runs``: the distinct batch numbers across these entities' feeds."""
    batches_sql = union(
        f"SELECT batch_no FROM {entity.feed_name}" for entity in entities
    )
    return {"runs": f"SELECT DISTINCT batch_no AS run FROM ({batches_sql})"}


def source_snapshots(entity: Entity, runs: str | None = None) -> Views:
    """Define ``<table>_states``: a source snapshot after each ``run``, by default its feed's."""
    runs = runs or f"(SELECT DISTINCT batch_no AS run FROM {entity.feed_name})"
    return {f"{entity.name}_states": f"""
            SELECT * FROM {runs} JOIN {entity.feed_name} ON batch_no <= run
            QUALIFY row_number() OVER (PARTITION BY run, {entity.key} ORDER BY change_seq DESC) = 1
                AND op <> 'D'"""}


def silver(entity: Entity) -> Views:
    """Define ``silver_<table>`` and the views behind its incremental load.

    ``<table>_marks`` holds each run's watermark and ``<table>_taken`` the rows that it loaded.
    """
    name, feed = entity.name, entity.feed_name
    snapshot_column = "snapshot_updated_at," if entity in MASTER_DATA else ""
    return {
        **source_snapshots(entity),
        f"{name}_marks": f"""
            SELECT run, CASE WHEN run > (SELECT min(batch_no) FROM {feed}) THEN coalesce(
                (SELECT max(updated_timestamp) FROM {name}_states s WHERE s.run < r.run),
                TIMESTAMP '1900-01-01') END AS mark
            FROM (SELECT DISTINCT batch_no AS run FROM {feed}) r""",
        f"{name}_taken": f"""
            SELECT *, if(mark IS NULL, created_timestamp, updated_timestamp) AS snapshot_updated_at
            FROM {name}_states JOIN {name}_marks USING (run)
            WHERE mark IS NULL OR updated_timestamp > mark""",
        entity.silver_name: f"""
            SELECT {", ".join(entity.columns)}, {snapshot_column} run AS loaded_batch FROM {name}_taken
            QUALIFY run = max(run) OVER (PARTITION BY {entity.key})""",
    }


def silver_snapshots(entity: Entity) -> str:
    """Return SQL for a snapshot of the silver table after each ``run`` in ``runs``."""
    return f"""
        SELECT r.run, t.* EXCLUDE (run) FROM runs r JOIN {entity.name}_taken t ON t.run <= r.run
        QUALIFY t.run = max(t.run) OVER (PARTITION BY r.run, {entity.key})"""


def dimension_columns(entity: Entity) -> str:
    """Return a select list aliasing silver columns and surrogate key ``sk`` to dimension names."""
    prefix = entity.singular
    return f"""{entity.key}, sk AS {prefix}_sk, {_DIMENSION_ATTRIBUTES[entity]},
        created_timestamp AS {prefix}_created_timestamp, updated_timestamp AS {prefix}_updated_timestamp,
        snapshot_updated_at AS {prefix}_snapshot_updated_at, is_active AS {prefix}_is_active"""


def dimension(entity: Entity) -> Views:
    """Define ``dim_<table>``, the SCD Type 2 dimension of a master data entity.

    ``<table>_opened`` holds each version with the run that opened it.
    """
    name, key = entity.name, entity.key
    return {
        **silver(entity),
        f"{name}_opened": f"""
            SELECT *, {version_key(key, "updated_timestamp")} AS sk FROM {name}_taken t
            WHERE NOT EXISTS (
                SELECT 1 FROM {name}_taken e WHERE e.{key} = t.{key} AND e.run < t.run
                AND coalesce(e.snapshot_updated_at >= t.snapshot_updated_at, true))""",
        entity.dimension_name: f"""
            SELECT {dimension_columns(entity)}, snapshot_updated_at AS valid_from,
                lead(snapshot_updated_at, 1, {OPEN_END}) OVER (PARTITION BY {key} ORDER BY run)
                    AS valid_to
            FROM {name}_opened""",
    }


def _join_order_lines(orders: str, items: str) -> str:
    return f"""
        SELECT o.order_id, customer_id, store_id, order_timestamp, total_amount,
            order_item_id, product_id, quantity, unit_price, line_amount
        FROM {orders} o LEFT JOIN {items} i ON i.order_id = o.order_id"""


def _key_as_of_order(entity: Entity) -> str:
    return f"""coalesce((
        SELECT {entity.surrogate_key} FROM {entity.dimension_name} d
        WHERE d.{entity.key} = w.{entity.key}
            AND valid_from <= order_timestamp AND order_timestamp < valid_to
        ), 'UNKNOWN') AS {entity.surrogate_key}"""


def _key_as_of_run(entity: Entity) -> str:
    return f"""coalesce((
        SELECT arg_max(sk, v.run) FROM {entity.name}_opened v
        WHERE v.{entity.key} = w.{entity.key} AND v.run <= w.run
            AND snapshot_updated_at <= order_timestamp
        ), 'UNKNOWN') AS {entity.surrogate_key}"""


# ``orders_opened``: the loaded order rows that opened a version, with their ``run``.
ORDERS_OPENED = {
    **silver(ORDERS),
    "orders_opened": """
        SELECT * FROM orders_taken t WHERE NOT EXISTS (
            SELECT 1 FROM orders_taken e WHERE e.order_id = t.order_id AND e.run < t.run
            AND coalesce(e.updated_timestamp >= t.updated_timestamp, true))""",
}

# ``lines``: current orders left-joined to their current items.
ORDER_LINES = {
    **current(ORDERS),
    **current(ORDER_ITEMS),
    "lines": _join_order_lines("current_orders", "current_order_items"),
}

# ``wide``: silver orders left-joined to their silver items.
WIDE = {
    **silver(ORDERS),
    **silver(ORDER_ITEMS),
    "wide": _join_order_lines("silver_orders", "silver_order_items"),
}

# ``fact``: the wide rows with their three surrogate keys.
FACT = {
    **WIDE,
    **merge_views(map(dimension, FACT_DIMENSIONS)),
    "fact": f"SELECT *, {', '.join(map(_key_as_of_order, FACT_DIMENSIONS))} FROM wide w",
}

# ``fact_states``: a snapshot of the fact table after each ``run``.
FACT_SNAPSHOTS = {
    **FACT,
    **batches([ORDERS, ORDER_ITEMS, *FACT_DIMENSIONS]),
    "wide_states": f"""
        SELECT run, order_id, customer_id, store_id, order_timestamp,
            order_item_id, product_id, quantity, unit_price, line_amount
        FROM ({silver_snapshots(ORDERS)})
        LEFT JOIN ({silver_snapshots(ORDER_ITEMS)}) USING (run, order_id)""",
    "fact_states": f"SELECT *, {', '.join(map(_key_as_of_run, FACT_DIMENSIONS))} FROM wide_states w",
}
