"""DuckDB reference SQL that computes the expected results for the maintenance tests.

File counts and sizes are excluded because they depend on the writer.
"""

from __future__ import annotations

from tillhouse.entities import CUSTOMERS, ENTITIES, FACT_DIMENSIONS
from tillhouse.plans import sql as plans_sql
from tillhouse.plans.warehouse import DIMENSIONS
from tillhouse.sql import (
    FACT,
    FACT_SNAPSHOTS,
    ORDER_LINES,
    OPEN_END,
    WIDE,
    current,
    dimension,
    query,
    silver_snapshots,
    union,
    version_key,
)

HISTORY_REPAIR = query(
    f"""SELECT * EXCLUDE (merged_versions),
            (lead(valid_from, 1, {OPEN_END}) OVER (PARTITION BY customer_id ORDER BY valid_from))
                ::VARCHAR AS valid_to,
            merged_versions
        FROM islands""",
    {
        "dated": """
            FROM legacy_customer_versions WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
            QUALIFY version_id = max(version_id) OVER (PARTITION BY customer_id, valid_from)""",
        "numbered": """
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from)
                - row_number() OVER (PARTITION BY customer_id, city, province, country, is_active
                    ORDER BY valid_from) AS island
            FROM dated""",
        "islands": """
            SELECT arg_min(version_id, valid_from) AS version_id, customer_id, city, province,
                country, is_active, min(valid_from) AS valid_from, count(*) AS merged_versions
            FROM numbered GROUP BY customer_id, city, province, country, is_active, island""",
    },
)

LATE_DIMENSION_REPAIR = query(
    union(
        f"""SELECT order_id, order_item_id, '{e.singular}' AS dimension, {e.key} AS business_id,
                order_timestamp, valid_from AS first_valid_from, d.{e.surrogate_key} AS repaired_sk
            FROM fact f JOIN (
                FROM {e.dimension_name}
                QUALIFY valid_from = min(valid_from) OVER (PARTITION BY {e.key})) d USING ({e.key})
            WHERE f.{e.surrogate_key} = 'UNKNOWN' AND order_timestamp < valid_from"""
        for e in FACT_DIMENSIONS
    ),
    FACT,
)

INFERRED_MEMBERS = query(
    union(f"""SELECT '{e.singular}' AS dimension, {e.key} AS business_id,
                min(order_timestamp) AS valid_from, count(*) AS fact_rows,
                sum(line_amount) AS line_total, md5({e.key}::VARCHAR) AS surrogate_key
            FROM wide ANTI JOIN {e.dimension_name} USING ({e.key})
            WHERE {e.key} IS NOT NULL GROUP BY {e.key}""" for e in FACT_DIMENSIONS),
    FACT,
)

SILVER_REBUILD = query(
    """SELECT customer_id, count(*) AS version_count, last(v.sk ORDER BY v.run) AS open_sk,
            last(v.since ORDER BY v.run) AS open_valid_from, r.sk AS silver_sk,
            CASE WHEN silver_sk IS NULL THEN 'gone' WHEN silver_sk = open_sk THEN 'in_step'
                ELSE 'change_missed' END AS status
        FROM (FROM kept UNION ALL FROM added) v LEFT JOIN rebuilt r USING (customer_id)
        GROUP BY customer_id, r.sk""",
    dimension(CUSTOMERS),
    {
        "kept": """
            SELECT customer_id, run, sk, snapshot_updated_at AS since FROM customers_opened
            WHERE run < (SELECT max(batch_no) FROM customer_changes)""",
        "rebuilt": f"""
            SELECT customer_id, run, {version_key("customer_id", "updated_timestamp")} AS sk,
                created_timestamp AS since
            FROM customers_states WHERE run = (SELECT max(batch_no) FROM customer_changes)""",
        "added": """
            FROM rebuilt r WHERE NOT EXISTS (
                SELECT 1 FROM kept k
                WHERE k.customer_id = r.customer_id AND coalesce(k.since >= r.since, true))""",
    },
)

SCHEMA_EVOLVING_UPSERT = query(
    f"""SELECT {", ".join(CUSTOMERS.columns)}
        FROM current_customers ANTI JOIN customer_extract USING (customer_id)
        UNION ALL BY NAME
        SELECT e.*, c.phone FROM customer_extract e LEFT JOIN current_customers c
            ON c.customer_id = e.customer_id""",
    current(CUSTOMERS),
)

ROWS_PER_ARRIVAL_MONTH = """
    SELECT strftime(arrived_at, '%Y-%m') AS arrival_month, count(*) AS row_count
    FROM order_item_changes GROUP BY ALL"""

LINES_PER_ORDER_MONTH = query(
    """SELECT coalesce(strftime(order_timestamp, '%Y-%m'), 'unknown') AS order_month,
            count(*) AS row_count, sum(line_amount) AS line_total,
            min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
        FROM lines GROUP BY ALL""",
    ORDER_LINES,
)

ORDER_TOTAL_ADJUSTMENTS = query(
    """SELECT order_id, order_item_id, line_amount,
            (given - lag(given, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))
                ::DECIMAL(20, 0) * 0.01 AS adjustment,
            line_amount + adjustment AS adjusted_amount
        FROM shared""",
    WIDE,
    {
        "weighted": """
            SELECT *, greatest(abs(line_amount * 100), 1)::HUGEINT AS weight,
                ((total_amount - sum(line_amount) OVER (PARTITION BY order_id)) * 100)::HUGEINT
                    AS gap
            FROM wide WHERE line_amount IS NOT NULL QUALIFY gap <> 0""",
        "shared": """
            SELECT *, gap * sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id)
                // sum(weight) OVER (PARTITION BY order_id) AS given
            FROM weighted""",
    },
)

_MODELS = [
    *(entity.silver_name for entity in ENTITIES),
    *(entity.dimension_name for entity in DIMENSIONS),
    "one_big_table",
    "fact_orders",
]


def _model_sql_for_batches(model: str, batch_filter: str) -> str:
    """Build the SQL for a warehouse table using only the feed batches matching ``batch_filter``."""
    statement = getattr(plans_sql, model.upper()).replace("_changes", "_wanted")
    feed_ctes = {
        f"{e.singular}_wanted": f"FROM {e.feed_name} WHERE {batch_filter}"
        for e in ENTITIES
    }
    return query(f"FROM ({statement})", feed_ctes)


WAREHOUSE_ROLLBACK = union(
    query(
        f"""SELECT '{model}' AS table_name, (SELECT count(*) FROM earlier) AS rows_before,
                (SELECT count(*) FROM restored) AS rows_restored,
                (SELECT count(*) FROM later) AS rows_after,
                (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS rows_removed,
                (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS rows_added""",
        {
            "earlier": _model_sql_for_batches(model, "true"),
            "restored": _model_sql_for_batches(model, "batch_no < 3"),
            "later": _model_sql_for_batches(model, "batch_no <> 3"),
        },
    )
    for model in _MODELS
)

# File counts and sizes are checked against the actual files instead.
ROW_COUNTS_BEFORE_AFTER_COMPACTION = query(
    f"""SELECT table_name, coalesce(compacted_rows, 0) AS compacted_rows,
            coalesce(row_count, 0) AS row_count,
            if(table_name LIKE 'dim%', coalesce(open_versions, 0), NULL) AS open_versions,
            line_total,
            if(table_name = 'fact_orders', coalesce(unknown_rows, 0), NULL) AS unknown_rows
        FROM (SELECT unnest({_MODELS}) AS table_name) LEFT JOIN last_run USING (table_name)""",
    {
        "last_run": f"""
            SELECT *,
                lag(row_count) OVER (PARTITION BY table_name ORDER BY batch_no) AS compacted_rows
            FROM ({plans_sql.WAREHOUSE_REFRESH}) QUALIFY batch_no = max(batch_no) OVER ()"""
    },
)

PII_BEFORE_AFTER_ERASURE = query(
    """SELECT run AS batch_no, table_name, d.customer_id, count(*) AS row_count,
            count(first_name) + count(last_name) + count(email) + count(phone) + count(city)
                AS values_before,
            if(d.customer_id IS NULL, values_before, 0) AS values_after
        FROM stored s LEFT JOIN deleted d ON d.customer_id = s.customer_id
        GROUP BY run, table_name, d.customer_id""",
    FACT_SNAPSHOTS,
    {
        "deleted": """
            SELECT customer_id FROM customer_changes
            GROUP BY customer_id HAVING arg_max(op, change_seq) = 'D'""",
        "loaded": silver_snapshots(CUSTOMERS),
        "stored": """
            SELECT 'silver_customers' AS table_name, * FROM loaded
            UNION ALL BY NAME
            SELECT 'one_big_table' AS table_name, *
            FROM wide_states LEFT JOIN loaded USING (run, customer_id)
            UNION ALL BY NAME
            SELECT 'dim_customers' AS table_name, r.run, o.* EXCLUDE (run)
            FROM runs r JOIN customers_opened o ON o.run <= r.run""",
    },
)
