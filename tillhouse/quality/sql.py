"""DuckDB reference SQL that computes the expected results of the data quality queries for tests."""

from __future__ import annotations

from tillhouse.entities import (
    ENTITIES,
    FACT_DIMENSIONS,
    FACT_SOURCES,
    FOREIGN_KEYS,
    MASTER_DATA,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    Entity,
    Field,
)
from tillhouse.quality.suite import required_columns
from tillhouse.sql import (
    FACT,
    FACT_SNAPSHOTS,
    ORDER_LINES,
    OPEN_END,
    ORDERS_OPENED,
    WIDE,
    current,
    any_column_differs,
    dimension,
    merge_views,
    query,
    silver,
    union,
)

_SILVER_CTES = merge_views(map(silver, ENTITIES))

_INCOMPLETE_KEYS_SQL = """
    SELECT order_id, order_item_id, customer_id, product_id, store_id FROM wide
    WHERE list_count([order_id, order_item_id, customer_id, product_id, store_id]) < 5"""

_UNBALANCED_ORDERS_SQL = """
    SELECT order_id, total_amount AS order_total, sum(line_amount) AS item_total FROM wide
    GROUP BY order_id, total_amount HAVING order_total <> item_total"""


def _null_cells_sql(entity: Entity, column: str) -> str:
    return f"""
        SELECT '{entity.silver_name}' AS table_name, '{column}' AS column_name,
            {entity.key} AS row_id, loaded_batch
        FROM {entity.silver_name} WHERE {column} IS NULL"""


def _orphans_sql(child: Entity, parent: Entity) -> str:
    return f"""
        SELECT '{child.silver_name}' AS table_name, '{parent.key}' AS column_name,
            {child.key} AS row_id, {parent.key} AS missing_id
        FROM {child.silver_name} ANTI JOIN {parent.silver_name} USING ({parent.key})
        WHERE {parent.key} IS NOT NULL"""


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1"


def _failure_count_sql(table: str, check: str, column: str, violations_sql: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name,
            count(*) AS failures
        FROM ({violations_sql})"""


def _mismatched_keys_sql(entity: Entity) -> str:
    return f"""
        SELECT 1 FROM fact f ASOF LEFT JOIN {entity.dimension_name} d
            ON d.{entity.key} = f.{entity.key} AND valid_from <= order_timestamp
        WHERE nullif(f.{entity.surrogate_key}, 'UNKNOWN')
            IS DISTINCT FROM d.{entity.surrogate_key}"""


def _column_profile_sql(entity: Entity, field: Field) -> str:
    name = field.name
    blank_count_sql = "NULL::BIGINT"
    max_length_sql = "NULL::INTEGER"
    if field.type == TEXT:
        blank_count_sql = f"count(*) FILTER (regexp_full_match({name}, ' *'))"
        max_length_sql = f"max(length({name}))::INTEGER"
    return f"""
        SELECT '{entity.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
            {blank_count_sql} AS blank_count, {max_length_sql} AS max_length
        FROM current_{entity.name}"""


_CHECKS = [
    *[
        (entity.silver_name, "not_null", column, _null_cells_sql(entity, column))
        for entity in ENTITIES
        for column in required_columns(entity)
    ],
    *[
        (e.silver_name, "unique", e.key, _duplicate_keys_sql(e.silver_name, e.key))
        for e in ENTITIES
    ],
    *[
        (c.silver_name, "relationship", p.key, _orphans_sql(c, p))
        for c, p in FOREIGN_KEYS
    ],
    ("one_big_table", "keys", "", _INCOMPLETE_KEYS_SQL),
    (
        "one_big_table",
        "grain",
        "",
        _duplicate_keys_sql("wide", "order_id, order_item_id"),
    ),
    ("one_big_table", "totals", "", _UNBALANCED_ORDERS_SQL),
    (
        "dim_customers",
        "one_current",
        "",
        _duplicate_keys_sql(
            f"dim_customers WHERE valid_to = {OPEN_END}", "customer_id"
        ),
    ),
    (
        "dim_customers",
        "no_overlap",
        "",
        """FROM dim_customers QUALIFY valid_to >
           lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)""",
    ),
    ("fact_orders", "grain", "", _duplicate_keys_sql("fact", "order_item_id")),
    *[
        ("fact_orders", "temporal", e.surrogate_key, _mismatched_keys_sql(e))
        for e in FACT_DIMENSIONS
    ],
]

QUALITY_REPORT = query(
    f"""SELECT table_name, check_name, column_name,
            if(check_name = 'keys', 'warn', 'error') AS severity, failures,
            if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
        FROM ({union(_failure_count_sql(*check) for check in _CHECKS)})""",
    _SILVER_CTES,
    FACT,
)

CHECK_NOT_NULL = query(
    union(
        _null_cells_sql(e, column) for e in ENTITIES for column in required_columns(e)
    ),
    _SILVER_CTES,
)

CHECK_UNIQUE = union(
    f"""SELECT '{entity.name}' AS table_name, {entity.key} AS row_id, count(*) AS row_count,
            count(DISTINCT change_seq) AS distinct_changes
        FROM {entity.feed_name} WHERE op <> 'D' GROUP BY {entity.key} HAVING count(*) > 1"""
    for entity in ENTITIES
)

CHECK_RELATIONSHIPS = query(
    union(_orphans_sql(*pair) for pair in FOREIGN_KEYS), _SILVER_CTES
)

CHECK_WIDE_KEYS = query(_INCOMPLETE_KEYS_SQL, WIDE)

CHECK_WIDE_GRAIN = query(
    """SELECT order_id, order_item_id, count(*) AS row_count
        FROM current_orders LEFT JOIN (FROM order_item_changes WHERE op <> 'D') USING (order_id)
        GROUP BY ALL HAVING row_count > 1""",
    current(ORDERS),
)

CHECK_ORDER_TOTALS = query(_UNBALANCED_ORDERS_SQL, WIDE)

CHECK_ONE_CURRENT = f"""
    SELECT customer_id, count(*) FILTER (valid_to = {OPEN_END}) AS current_versions,
        count(*) AS all_versions, if(current_versions = 0, 'none_open', 'several_open') AS problem
    FROM legacy_customer_versions GROUP BY customer_id HAVING current_versions <> 1"""

CHECK_NO_OVERLAP = """
    SELECT version_id, customer_id, valid_from, v.valid_to::VARCHAR AS valid_to,
        lead(valid_from) OVER (
            PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, version_id) AS next_valid_from
    FROM legacy_customer_versions v QUALIFY v.valid_to > next_valid_from"""

CHECK_FACT_GRAIN = query(
    """SELECT order_item_id, count(*) AS row_count
        FROM lines l LEFT JOIN legacy_customer_versions v ON v.customer_id = l.customer_id
            AND valid_from <= order_timestamp AND order_timestamp < valid_to
        GROUP BY ALL HAVING row_count > 1""",
    ORDER_LINES,
)

CHECK_FACT_TEMPORAL = query(
    union(
        f"""SELECT '{e.singular}' AS dimension, order_item_id, s.{e.key} AS business_id,
                s.{e.surrogate_key} AS stored_sk,
                nullif(f.{e.surrogate_key}, 'UNKNOWN') AS expected_sk, f.order_timestamp
            FROM stale s JOIN fact f USING (order_item_id)
            WHERE s.{e.surrogate_key} <> f.{e.surrogate_key}""" for e in FACT_DIMENSIONS
    ),
    FACT_SNAPSHOTS,
    {
        "stale": """
            FROM fact_states
            WHERE run = (SELECT max(run) FROM runs WHERE run < (SELECT max(run) FROM runs))"""
    },
)

SKIPPED_CHANGES = query(
    union(
        f"""SELECT '{e.silver_name}' AS table_name, batch_no, {e.key} AS row_id, change_seq,
                updated_timestamp, mark AS high_water_mark,
                CASE WHEN updated_timestamp = mark THEN 'at_mark'
                    WHEN updated_timestamp < mark THEN 'before_mark' ELSE 'null_stamp' END AS reason
            FROM {e.name}_states JOIN {e.name}_marks USING (run)
            ANTI JOIN {e.name}_taken USING (run, {e.key})
            WHERE batch_no = run"""
        for e in ENTITIES
    ),
    _SILVER_CTES,
)

LOOKBACK_RECOVERY = f"""
    SELECT table_name, lookback_hours, count(*) AS skipped_changes,
        count(*) FILTER (updated_timestamp >= high_water_mark - to_hours(lookback_hours))
            AS recovered_changes
    FROM ({SKIPPED_CHANGES}), unnest([0, 1, 24, 168, 720]) lookbacks(lookback_hours)
    GROUP BY table_name, lookback_hours"""

LAYER_ROW_COUNTS = query(
    union(f"""SELECT '{e.name}' AS table_name, count(*) AS delivered_rows,
                count(DISTINCT {e.key}) AS delivered_ids,
                (SELECT count(*) FROM current_{e.name}) AS source_rows,
                (SELECT count(*) FROM {e.silver_name}) AS silver_rows
            FROM {e.feed_name}""" for e in ENTITIES),
    _SILVER_CTES,
    *map(current, ENTITIES),
)

# For any feed contents, the merges must leave every dimension member with a valid version history.
DIMENSION_HEALTH = query(
    union(f"""SELECT '{e.dimension_name}' AS dimension, count(*) AS members,
                sum(versions)::BIGINT AS versions, max(versions) AS longest_history,
                count(*) FILTER (starts = 0) AS undated_members, 0::BIGINT AS broken_members
            FROM (
                SELECT count(*) AS versions,
                    count({"updated_timestamp" if e == ORDERS else "snapshot_updated_at"}) AS starts
                FROM {e.name}_opened GROUP BY {e.key})
            HAVING count(*) > 0""" for e in (*MASTER_DATA, ORDERS)),
    ORDERS_OPENED,
    *map(dimension, MASTER_DATA),
)

SILVER_DRIFT = query(
    union(
        f"""SELECT '{e.silver_name}' AS table_name, coalesce(c.{e.key}, s.{e.key}) AS row_id,
                CASE WHEN s.{e.key} IS NULL THEN 'missing'
                    WHEN c.{e.key} IS NULL THEN 'deleted_at_source' ELSE 'stale' END AS drift,
                c.updated_timestamp AS source_updated_at, s.updated_timestamp AS silver_updated_at
            FROM current_{e.name} c FULL JOIN {e.silver_name} s ON c.{e.key} = s.{e.key}
            WHERE {any_column_differs("c", "s", e.columns)}"""
        for e in ENTITIES
    ),
    _SILVER_CTES,
    *map(current, ENTITIES),
)

UNKNOWN_MEMBER_REPORT = query(
    union(f"""SELECT '{e.singular}' AS dimension, cause, count(*) AS fact_rows,
                count(DISTINCT {e.key}) AS member_ids, sum(line_amount) AS line_total
            FROM (
                SELECT *, CASE WHEN {e.key} IS NULL THEN 'null_id'
                    WHEN {e.key} NOT IN (SELECT {e.key} FROM {e.dimension_name}) THEN 'no_member'
                    WHEN order_timestamp IS NULL THEN 'null_order_time'
                    ELSE 'not_valid_then' END AS cause
                FROM fact WHERE {e.surrogate_key} = 'UNKNOWN')
            GROUP BY cause""" for e in FACT_DIMENSIONS),
    FACT,
)

COLUMN_PROFILE = query(
    union(
        _column_profile_sql(entity, field)
        for entity in ENTITIES
        for field in entity.fields
    ),
    *map(current, ENTITIES),
)

ORDER_QUARANTINE = query(
    """SELECT l.order_id, bool_or(c.customer_id IS NULL) AS bad_customer,
            bool_or(s.store_id IS NULL) AS bad_store, count(order_item_id) = 0 AS no_items,
            count(order_item_id) > count(p.product_id) AS bad_product,
            coalesce(total_amount <> sum(line_amount), false) AS total_mismatch,
            count(order_item_id) AS item_count, total_amount
        FROM lines l
        LEFT JOIN current_customers c ON c.customer_id = l.customer_id
        LEFT JOIN current_stores s ON s.store_id = l.store_id
        LEFT JOIN current_products p ON p.product_id = l.product_id
        GROUP BY l.order_id, total_amount
        HAVING bad_customer OR bad_store OR no_items OR bad_product OR total_mismatch""",
    *map(current, FACT_SOURCES),
    ORDER_LINES,
)

_INVALID_EMAIL_PREDICATE = "NOT regexp_full_match(email, '[^@ ]+@[^@ ]+')"
_VALID_ORDER_STATUSES = "'Pending', 'Shipped', 'Completed', 'Cancelled', 'Returned'"
_INVALID_VALUE_PREDICATES = [
    *[
        (e.name, "active_flag", "is_active <> 'Y' AND is_active <> 'N'")
        for e in ENTITIES
    ],
    *[
        (e.name, "updated_after_created", "updated_timestamp < created_timestamp")
        for e in ENTITIES
    ],
    ("customers", "email_form", _INVALID_EMAIL_PREDICATE),
    ("employees", "email_form", _INVALID_EMAIL_PREDICATE),
    ("employees", "positive_salary", "salary <= 0"),
    ("products", "positive_price", "price <= 0"),
    ("orders", "known_status", f"order_status NOT IN ({_VALID_ORDER_STATUSES})"),
    ("orders", "total_not_negative", "total_amount < 0"),
    ("order_items", "positive_quantity", "quantity <= 0"),
    (
        "order_items",
        "line_adds_up",
        "line_amount <> quantity * unit_price::DECIMAL(28, 2)",
    ),
]

CHECK_VALUE_RULES = query(
    union(
        f"""SELECT 'silver_{table}' AS table_name, '{rule}' AS rule, #1 AS row_id, loaded_batch
            FROM silver_{table} WHERE {predicate}"""
        for table, rule, predicate in _INVALID_VALUE_PREDICATES
    ),
    _SILVER_CTES,
)

_BRIDGE_AMOUNTS = {
    "at_source": "line_amount FROM current_order_items",
    "never_loaded": """-line_amount
        FROM current_order_items ANTI JOIN silver_order_items USING (order_item_id)""",
    "stale_amount": """coalesce(s.line_amount, 0) - coalesce(c.line_amount, 0) AS gap
        FROM current_order_items c JOIN silver_order_items s USING (order_item_id)
        WHERE gap <> 0""",
    "deleted_at_source": """line_amount
        FROM silver_order_items ANTI JOIN current_order_items USING (order_item_id)""",
    "without_order": "-line_amount FROM silver_order_items ANTI JOIN wide USING (order_item_id)",
    "in_fact": "line_amount FROM wide WHERE order_item_id IS NOT NULL",
}

REVENUE_BRIDGE = query(
    union(
        f"""SELECT {step_no} AS step_no, '{step}' AS step, count(*) AS items,
                coalesce(sum(amount), 0) AS amount
            FROM (SELECT {amounts_sql}) amounts(amount)"""
        for step_no, (step, amounts_sql) in enumerate(_BRIDGE_AMOUNTS.items(), start=1)
    ),
    current(ORDER_ITEMS),
    WIDE,
)
