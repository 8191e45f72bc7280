"""Build individual warehouse tables from a feed directory and read them back from storage."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    FACT_DIMENSIONS,
    FACT_SOURCES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_ENTITIES,
    STORES,
    Entity,
)
from tillhouse.operators.changes import get_current_rows, is_delete
from tillhouse.operators.loads import get_latest_changes_per_run
from tillhouse.operators.scd2 import with_valid_to_as_string
from tillhouse.plans import models
from tillhouse.plans.backfill import create_replayed_runs, store_replay
from tillhouse.plans.replay import Replay
from tillhouse.plans.run import PipelineRun, create_runs_for_new_warehouse
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table


def iter_silver_runs(
    feeds: Feeds, entity: Entity, rebuild_last: bool = False
) -> Iterator[PipelineRun]:
    """Load a new silver table batch by batch, yielding each run after its write.

    Source changes for all batches are computed in a single shuffle, which avoids rewriting a bronze
    table per batch. With ``rebuild_last``, the last run does a full reload of silver.
    """
    runs = create_runs_for_new_warehouse(feeds, [entity])
    changes = feeds.whole_changes(entity)
    hot_keys = feeds.hot_keys(entity, entity.key)
    latest_changes = get_latest_changes_per_run(
        changes, entity.key, "batch_no", hot_keys
    ).filter(~is_delete())
    undeclared_columns = [f"`{name}`" for name in entity.undeclared(changes.columns)]
    upserts = latest_changes.select(*entity.columns, *undeclared_columns, "batch_no")
    upserts_by_batch = materialize(
        upserts, f"{entity.name}-by-delivery", partition_by="batch_no"
    )
    for run in runs:
        source_df = upserts_by_batch.filter(col("batch_no") == run.batch_no)
        if rebuild_last and run is runs[-1]:
            run = replace(run, rebuild=True)
            source_df = get_current_rows(changes, entity.key)
        run.load_silver(entity, source_df)
        yield run


def build_silver(spark: SparkSession, source: str, entity: Entity) -> Table:
    """Load a silver table incrementally, retaining one readable version per batch."""
    *_, last_run = iter_silver_runs(Feeds(spark, source), entity)
    return last_run.warehouse.silver(entity)


def build_dimension(spark: SparkSession, source: str, entity: Entity) -> Table:
    """Build a master data dimension by merging each batch's silver rows in order."""
    runs = create_replayed_runs(Replay.of(spark, source, [entity]))
    for run in runs:
        run.merge_dimension(entity)
    return runs[-1].warehouse.dimension(entity)


def silver_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per customer, with its SCD2 effective timestamp."""
    return build_silver(spark, source, CUSTOMERS).read()


def silver_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per employee, with its SCD2 effective timestamp."""
    return build_silver(spark, source, EMPLOYEES).read()


def silver_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per product, with its SCD2 effective timestamp."""
    return build_silver(spark, source, PRODUCTS).read()


def silver_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per store, with its SCD2 effective timestamp."""
    return build_silver(spark, source, STORES).read()


def silver_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per order."""
    return build_silver(spark, source, ORDERS).read()


def silver_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest loaded row per order item."""
    return build_silver(spark, source, ORDER_ITEMS).read()


def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the SCD2 customer dimension, with a surrogate key per version."""
    return with_valid_to_as_string(build_dimension(spark, source, CUSTOMERS).read())


def dim_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return the SCD2 employee dimension, including title, salary and store history."""
    return with_valid_to_as_string(build_dimension(spark, source, EMPLOYEES).read())


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the SCD2 product dimension, including category and list price history."""
    return with_valid_to_as_string(build_dimension(spark, source, PRODUCTS).read())


def dim_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return the SCD2 store dimension, with a surrogate key per version."""
    return with_valid_to_as_string(build_dimension(spark, source, STORES).read())


def dim_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the SCD2 order dimension, merged from each run's item-level rows."""
    runs = create_replayed_runs(
        Replay.of(spark, source, SALES_ENTITIES), {ORDER_ITEMS: models.LINE_KEY}
    )
    for run in runs:
        run.merge_dimension(ORDERS, run.wide_rows(SALES_ENTITIES))
    return with_valid_to_as_string(runs[-1].warehouse.dimension(ORDERS).read())


def one_big_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the wide table: each item with its order and the latest customer, product and store."""
    replay = Replay.of(spark, source, FACT_SOURCES)
    run = store_replay(replay, Warehouse.scratch(spark), silver=FACT_SOURCES)
    run.build_wide()
    return run.wide()


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the fact table: each item with its customer, product and store keys as of order time.

    The intermediate wide table is written with only the columns the fact table needs.
    """
    replay = Replay.of(spark, source, FACT_SOURCES)
    warehouse = Warehouse.scratch(spark)
    lines = models.select_fact_inputs(replay.lines())
    write_dimensions = partial(
        store_replay, replay, warehouse, dimensions=FACT_DIMENSIONS
    )
    write_lines = partial(warehouse.wide.replace, lines, replay.batches()[-1])
    run, _ = run_concurrently(spark, [write_dimensions, write_lines])
    run.build_fact()
    return run.fact()
