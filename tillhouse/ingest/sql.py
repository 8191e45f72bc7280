"""DuckDB reference queries that compute the expected results for the ingest tests."""

from __future__ import annotations

from tillhouse.entities import (
    BIGINT,
    EMPLOYEES,
    ENTITIES,
    INT,
    ORDERS,
    PRODUCTS,
    TEXT,
    TIMESTAMP,
    Entity,
)
from tillhouse.sql import (
    Views,
    batches,
    current,
    any_column_differs,
    query,
    seconds_between,
    source_snapshots,
    union,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def judged_records(entity: Entity) -> Views:
    """Build ``<table>_records``: typed archived CSV records, with a ``reason`` for invalid ones."""
    select_exprs = []
    type_violations = []
    length_violations = []
    for position, field in enumerate(entity.fields, start=1):
        raw_value = f"texts[{position}]"
        if field.type == TEXT:
            select_exprs.append(f"{raw_value} AS {field.name}")
            length_violations.append(f"length({field.name}) > {field.max_length}")
            continue
        pattern = {
            BIGINT: _INTEGER_PATTERN,
            INT: _INTEGER_PATTERN,
            TIMESTAMP: _TIMESTAMP_PATTERN,
        }.get(field.type, _DECIMAL_PATTERN)
        sql_type = field.type.simpleString().removesuffix("_ntz")
        matches_pattern = f"regexp_full_match({raw_value}, '{pattern}')"
        select_exprs.append(
            f"if({matches_pattern}, try_cast({raw_value} AS {sql_type}), NULL) AS {field.name}"
        )
        type_violations.append(f"({raw_value} IS NOT NULL AND {field.name} IS NULL)")
    return {
        f"{entity.name}_fields": f"""
            SELECT *, [
                if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), nullif(f, ''))
                FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS texts
            FROM csv_records WHERE table_name = '{entity.name}' AND line_no <> 1""",
        f"{entity.name}_typed": f"""
            SELECT *, CASE
                WHEN NOT regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)*')
                    OR len(texts) <> {len(entity.fields)} THEN 'layout'
                WHEN {" OR ".join(type_violations)} THEN 'type'
                WHEN {" OR ".join(length_violations)} THEN 'length'
                WHEN {entity.key} IS NULL THEN 'null_key' END AS fault
            FROM (SELECT *, {", ".join(select_exprs)} FROM {entity.name}_fields)""",
        f"{entity.name}_records": f"""
            SELECT *, coalesce(fault, if(
                count(*) OVER (PARTITION BY export_name, {entity.key}, fault) > 1,
                'duplicate_key', NULL)) AS reason
            FROM {entity.name}_typed""",
    }


CSV_QUARANTINE = query(
    union(
        f"""SELECT record_id, export_name, table_name, file_name, line_no, reason, line_text
            FROM {entity.name}_records WHERE reason IS NOT NULL"""
        for entity in ENTITIES
    ),
    *map(judged_records, ENTITIES),
)

CSV_TYPED_EMPLOYEES = query(
    f"""SELECT record_id, export_name, {", ".join(EMPLOYEES.columns)}
        FROM employees_records WHERE reason IS NULL""",
    judged_records(EMPLOYEES),
)

MIGRATION_AUDIT = query(
    union(f"""SELECT '{e.name}' AS table_name,
                count(o.{e.key}) AS origin_rows, count(t.{e.key}) AS target_rows,
                count(*) FILTER (t.{e.key} IS NULL) AS only_in_origin,
                count(*) FILTER (o.{e.key} IS NULL) AS only_in_target,
                count(*) FILTER (o.{e.key} = t.{e.key} AND {any_column_differs("o", "t", e.columns)})
                    AS differing_rows,
                origin_rows = target_rows AS counts_match,
                only_in_origin + only_in_target + differing_rows = 0 AS identical
            FROM (FROM {e.name}_records WHERE export_name = 'origin' AND reason IS NULL) o
            FULL JOIN current_{e.name} t ON o.{e.key} = t.{e.key}""" for e in ENTITIES),
    *map(judged_records, ENTITIES),
    *[current(entity, "batch_no <= 1") for entity in ENTITIES],
)

SOURCE_DATABASE_EXTRACT = query(
    f"SELECT {', '.join(PRODUCTS.columns)} FROM current_products", current(PRODUCTS)
)

BRONZE_ORDERS = query(
    f"SELECT {', '.join(ORDERS.columns)}, change_seq FROM current_orders",
    current(ORDERS),
)

LATEST_ORDER_ROWS = f"""
    SELECT {", ".join(ORDERS.columns)}, change_seq, change_seq = last_seq AS is_last_change
    FROM (SELECT *, max(change_seq) OVER (PARTITION BY order_id) AS last_seq FROM order_changes)
    WHERE op <> 'D'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY updated_timestamp DESC NULLS LAST, change_seq DESC)"""

SOURCE_FRESHNESS = query(
    f"""SELECT *, {seconds_between("newest_update", "checked_at")} AS age_seconds,
            CASE WHEN age_seconds <= 43200 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn'
                ELSE 'error' END AS status
        FROM measured""",
    batches(ENTITIES),
    *[source_snapshots(entity, "runs") for entity in ENTITIES],
    {
        "arrivals": union(
            f"SELECT batch_no, arrived_at FROM {e.feed_name}" for e in ENTITIES
        ),
        "measured": union(f"""SELECT run AS batch_no, '{entity.name}' AS table_name,
                    (SELECT max(arrived_at) FROM arrivals a WHERE a.batch_no <= run) AS checked_at,
                    (SELECT max(updated_timestamp) FROM {entity.name}_states s WHERE s.run = r.run)
                        AS newest_update
                FROM runs r""" for entity in ENTITIES),
    },
)

CHANGE_LOG_ANOMALIES = query(
    union(
        f"SELECT table_name, row_id, change_seq, batch_no, '{name}' AS anomaly FROM pairs WHERE {condition}"
        for name, condition in {
            "no_insert": "old_op IS NULL AND op <> 'I'",
            "revived": "old_op = 'D' AND op <> 'D'",
            "overtook": "arrived_at < old_arrival",
            "stamp_unchanged": "'D' NOT IN (op, old_op) AND stamp = old_stamp",
            "stamp_backdated": "'D' NOT IN (op, old_op) AND stamp < old_stamp",
        }.items()
    ),
    {
        "logs": union(
            f"""SELECT DISTINCT '{entity.name}' AS table_name, {entity.key} AS row_id, change_seq,
                    batch_no, op, arrived_at, updated_timestamp AS stamp
                FROM {entity.feed_name}"""
            for entity in ENTITIES
        ),
        "pairs": """
            SELECT n.*, o.op AS old_op, o.arrived_at AS old_arrival, o.stamp AS old_stamp
            FROM logs n ASOF LEFT JOIN logs o ON n.table_name = o.table_name
                AND n.row_id = o.row_id AND n.change_seq > o.change_seq""",
    },
)
