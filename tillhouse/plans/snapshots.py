"""Source snapshots for each dimension's next merge. A refresh never persists these rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    SALES_ENTITIES,
    STORES,
    Entity,
)
from tillhouse.plans import models
from tillhouse.plans.replay import Replay


def master_snapshot(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Return a master table's silver rows with dimension column names and surrogate keys."""
    replay = Replay.of(spark, source, [entity])
    return models.build_snapshot(
        replay.silver(entity), entity, replay.processed_at
    ).drop("loaded_batch")


def customer_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per customer, in the customer dimension's schema."""
    return master_snapshot(spark, source, CUSTOMERS)


def employee_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per employee, in the employee dimension's schema."""
    return master_snapshot(spark, source, EMPLOYEES)


def product_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per product, in the product dimension's schema."""
    return master_snapshot(spark, source, PRODUCTS)


def store_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per store, in the store dimension's schema."""
    return master_snapshot(spark, source, STORES)


def order_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return the wide table deduplicated to one row per order, in the order dimension's schema."""
    replay = Replay.of(spark, source, SALES_ENTITIES)
    silver_tables = {entity: replay.silver(entity) for entity in SALES_ENTITIES}
    wide_df = models.build_wide_table(
        silver_tables, replay.processed_at, replay.hot_sales_keys()
    )
    return models.build_order_snapshot(wide_df, replay.processed_at)
