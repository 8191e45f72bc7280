"""DataFrame transformations that define the silver, wide, dimension and fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when

from tillhouse.entities import (
    AUDIT_FIELDS,
    CUSTOMERS,
    FACT_DIMENSIONS,
    MASTER_DATA,
    OPEN_ENDED_ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
    foreign_keys,
)
from tillhouse.frames import any_of
from tillhouse.functions.keys import UNKNOWN, key_or_unknown, surrogate_key
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.intervals import point_in_time_join
from tillhouse.operators.joins import join_children, denormalize, can_broadcast
from tillhouse.operators.skew import HotKeys, find_hot_keys_by_column

# Composite key of the wide and fact tables. An order without items has a null item id.
LINE_KEY = ("order_id", "order_item_id")

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_sk",
    "product_sk",
    "store_sk",
    "product_id",
    "customer_id",
    "store_id",
    "quantity",
    "unit_price",
    "line_amount",
)

# Silver columns needed to build the fact table.
SALES_INPUTS = {
    ORDERS: ("order_id", "customer_id", "store_id", "order_timestamp"),
    ORDER_ITEMS: (*LINE_KEY, "product_id", "quantity", "unit_price", "line_amount"),
}

_AUDIT_COLUMNS = [field.name for field in AUDIT_FIELDS]
# Order-level columns of the wide table, in the order dimension's column order.
_ORDER_HEADER_COLUMNS = (
    "order_id",
    "customer_id",
    "store_id",
    "payment_method",
    "order_status",
    "order_timestamp",
    "total_amount",
    *[f"order_{name}" for name in (*_AUDIT_COLUMNS, "processed_at")],
    "obt_b_processed_at",
)
# Silver column names that are ambiguous across tables. Downstream layers add an entity prefix.
_AMBIGUOUS_COLUMNS = {
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "province",
    "country",
    *_AUDIT_COLUMNS,
    "snapshot_updated_at",
    "processed_at",
}


def silver_rows(
    source_df: DataFrame,
    entity: Entity,
    is_initial_load: Column,
    batch_no: Column,
    processed_at: datetime,
) -> DataFrame:
    """Project source rows to the silver schema and add load metadata.

    Master data also gets an SCD2 effective timestamp: the creation time on the initial load, so
    that historical sales match a version, and the update time on later loads. Undeclared source
    columns are appended for entities that allow schema evolution.
    """
    effective_time = when(is_initial_load, col("created_timestamp")).otherwise(
        col("updated_timestamp")
    )
    return source_df.select(
        *entity.columns,
        *(
            [effective_time.alias("snapshot_updated_at")]
            if entity in MASTER_DATA
            else []
        ),
        batch_no.alias("loaded_batch"),
        timestamp_literal(processed_at).alias("processed_at"),
        *[
            f"`{name}`"
            for name in entity.undeclared(source_df.columns)
            if entity in OPEN_ENDED_ENTITIES
        ],
    )


def build_wide_table(
    silver_tables: Mapping[Entity, DataFrame],
    processed_at: datetime,
    hot: Mapping[str, HotKeys],
) -> DataFrame:
    """Build one row per order and item, with the latest customer, product and store if provided.

    Full-width rows are never shuffled: large master tables are joined to orders or items before
    the order-item join, and small ones are broadcast-joined afterwards. ``hot`` maps each join key
    column to its hot keys.
    """
    tables = {
        entity: _select_wide_columns(df, entity) for entity, df in silver_tables.items()
    }
    master_entities = [entity for entity in FACT_DIMENSIONS if entity in tables]
    broadcast_entities = [
        entity for entity in master_entities if can_broadcast(tables[entity])
    ]

    def join_large_master_tables(sales_entity: Entity) -> DataFrame:
        large_entities = [
            e
            for e in master_entities
            if e not in broadcast_entities and e.key in foreign_keys(sales_entity)
        ]
        lookups = [(tables[entity], entity.key) for entity in large_entities]
        return denormalize(
            tables[sales_entity], lookups, spread_by=sales_entity.key, hot=hot
        )

    lines = join_children(
        join_large_master_tables(ORDERS),
        join_large_master_tables(ORDER_ITEMS),
        "order_id",
        spread_by="order_item_id",
        hot=hot["order_id"],
    )
    for entity in broadcast_entities:
        lines = lines.join(broadcast(tables[entity]), entity.key, "left")
    column_groups = [
        tables[e].columns
        for e in (CUSTOMERS, ORDER_ITEMS, PRODUCTS, STORES)
        if e in tables
    ]
    output_columns = [
        *tables[ORDERS].columns,
        "obt_b_processed_at",
        *(c for group in column_groups for c in group),
    ]
    wide_df = lines.withColumn("obt_b_processed_at", timestamp_literal(processed_at))
    return wide_df.select(*dict.fromkeys(output_columns))


def build_snapshot(
    silver_df: DataFrame, entity: Entity, processed_at: datetime
) -> DataFrame:
    """Project silver rows to their dimension's schema, with ``loaded_batch`` appended."""
    processing_time = timestamp_literal(processed_at)
    if entity == ORDERS:
        renamed_df = silver_df.toDF(
            *[_qualify_column_name(ORDERS, name) for name in silver_df.columns]
        )
        headers = renamed_df.withColumn("obt_b_processed_at", processing_time)
        return headers.select(
            *_ORDER_HEADER_COLUMNS,
            processing_time.alias("order_gold_processed_at"),
            "loaded_batch",
        )
    fk_columns = foreign_keys(entity)
    attribute_columns = [
        name
        for name in entity.columns[1:]
        if name not in (*fk_columns, *_AUDIT_COLUMNS)
    ]
    audit_columns = [
        "created_timestamp",
        "updated_timestamp",
        "snapshot_updated_at",
        "is_active",
    ]
    snapshot_columns = (*attribute_columns, *fk_columns, *audit_columns, "processed_at")
    return silver_df.select(
        entity.key,
        derive_surrogate_key(entity).alias(entity.surrogate_key),
        *[
            col(name).alias(_qualify_column_name(entity, name))
            for name in snapshot_columns
        ],
        processing_time.alias(f"{entity.singular}_gold_processed_at"),
        "loaded_batch",
    )


def build_order_snapshot(wide_df: DataFrame, processed_at: datetime) -> DataFrame:
    """Deduplicate the wide table to the latest row per order, in the order dimension's schema."""
    latest_orders = get_latest_per_key(
        wide_df.select(*_ORDER_HEADER_COLUMNS), "order_id", "order_updated_timestamp"
    )
    return latest_orders.withColumn(
        "order_gold_processed_at", timestamp_literal(processed_at)
    )


def derive_surrogate_key(entity: Entity) -> Column:
    """Derive a version's surrogate key from the silver row's business key and update timestamp."""
    return surrogate_key(entity.key, "updated_timestamp")


def get_effective_time_column(entity: Entity) -> str:
    """Return the name of the snapshot column that holds a version's effective timestamp."""
    timestamp_column = (
        "snapshot_updated_at" if entity in MASTER_DATA else "updated_timestamp"
    )
    return f"{entity.singular}_{timestamp_column}"


def with_surrogate_keys(
    lines: DataFrame,
    dimensions: Mapping[Entity, DataFrame],
    max_versions: int,
    stored_df: DataFrame,
) -> DataFrame:
    """Add each dimension's surrogate key as of ``order_timestamp``, or null if no version matches.

    Hot keys for large dimensions are detected in ``stored_df``, the stored source of ``lines``.
    Orders alone are not enough: a customer with a few very large orders only skews the order lines.

    Surrogate keys are long and incompressible, so they are kept out of the order line shuffles:
    small dimensions are joined last, and a key resolved before the last shuffle is encoded as the
    timestamp it is derived from.
    """
    large_entities = [
        entity for entity, versions in dimensions.items() if not can_broadcast(versions)
    ]
    joined_df = lines
    hot_keys = find_hot_keys_by_column(
        stored_df, [entity.key for entity in large_entities]
    )
    key_exprs = {entity: col(entity.surrogate_key) for entity in dimensions}
    for entity in dict.fromkeys([*large_entities, *dimensions]):
        versions, columns = dimensions[entity], [entity.surrogate_key]
        if (
            entity in large_entities[:-1]
            and _qualify_column_name(entity, "updated_timestamp") in versions.columns
        ):
            columns.append(timestamp_column := f"_{entity.singular}_stamp")
            versions, key_exprs[entity] = _encode_keys_as_timestamps(
                versions, entity, timestamp_column
            )
        joined_df = point_in_time_join(
            joined_df,
            versions,
            entity.key,
            "order_timestamp",
            columns,
            spread_by=[name for name in LINE_KEY if name in lines.columns],
            hot=hot_keys.get(entity.key, HotKeys()),
            most_versions=max_versions,
        )
    line_columns = [f"`{name}`" for name in lines.columns]
    return joined_df.select(
        *line_columns,
        *[key.alias(entity.surrogate_key) for entity, key in key_exprs.items()],
    )


def select_fact_inputs(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the order line columns needed to build the fact table, plus ``extra_columns``."""
    passthrough_columns = [name for name in FACT_COLUMNS if not name.endswith("_sk")]
    return lines.select("order_timestamp", *passthrough_columns, *extra_columns)


def fact_rows(keyed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project order lines to the fact schema, mapping missing surrogate keys to the unknown member."""
    key_exprs = {
        e.surrogate_key: key_or_unknown(e.surrogate_key) for e in FACT_DIMENSIONS
    }
    return keyed_lines.withColumns(key_exprs).select(*FACT_COLUMNS, *extra_columns)


def has_unknown_key() -> Column:
    """Return a predicate for fact rows that reference the unknown member of any dimension."""
    return any_of(col(entity.surrogate_key) == UNKNOWN for entity in FACT_DIMENSIONS)


def _encode_keys_as_timestamps(
    versions: DataFrame, entity: Entity, timestamp_column: str
) -> tuple[DataFrame, Column]:
    """Return ``versions`` with surrogate keys encoded as timestamps, and an expression to decode them.

    A stored key that cannot be derived from its version's update timestamp is left unchanged.
    """
    key = col(entity.surrogate_key)
    updated_column = _qualify_column_name(entity, "updated_timestamp")
    is_derivable = key == surrogate_key(entity.key, updated_column)
    timestamped_df = versions.withColumn(
        timestamp_column, when(is_derivable, col(updated_column))
    )
    fallback_key = when(col(timestamp_column).isNull(), key)
    decoded_key = fallback_key.otherwise(surrogate_key(entity.key, timestamp_column))
    return timestamped_df.withColumn(entity.surrogate_key, fallback_key), decoded_key


def _select_wide_columns(silver_df: DataFrame, entity: Entity) -> DataFrame:
    columns = [
        name for name in silver_df.columns if name in (*entity.columns, "processed_at")
    ]
    return silver_df.selectExpr(
        *[f"{name} AS {_qualify_column_name(entity, name)}" for name in columns]
    )


def _qualify_column_name(entity: Entity, name: str) -> str:
    return f"{entity.singular}_{name}" if name in _AMBIGUOUS_COLUMNS else name
