"""Data quality check results for the source data: failing rows and their counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, when

from tillhouse.entities import (
    ENTITIES,
    FACT_DIMENSIONS,
    FACT_SOURCES,
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    SALES_ENTITIES,
)
from tillhouse.frames import prepend_literal_columns, union_all
from tillhouse.operators import checks
from tillhouse.operators.changes import is_delete
from tillhouse.operators.intervals import count_valid_versions
from tillhouse.operators.joins import join_children, lookup
from tillhouse.operators.scd2 import with_valid_to_as_string
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import models
from tillhouse.plans.backfill import store_replay
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import suite
from tillhouse.session import materialize
from tillhouse.sources.feeds import Feeds

log = logging.getLogger(__name__)


def missing_values(state: WarehouseState) -> DataFrame:
    """Return one row for each null value in a required silver column."""
    return union_all(
        checks.find_null_cells(
            state.silver(entity), suite.required_columns(entity)
        ).select(
            lit(entity.silver_name).alias("table_name"),
            "column_name",
            col(entity.key).alias("row_id"),
            "loaded_batch",
        )
        for entity in ENTITIES
    )


def broken_references(state: WarehouseState) -> DataFrame:
    """Return one row for each non-null foreign key value in silver with no silver parent row."""
    return union_all(
        prepend_literal_columns(
            suite.dangling_rows(state, child, parent), table_name=child.silver_name
        )
        for child, parent in FOREIGN_KEYS
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Build the warehouse and run all 34 checks on its stored tables.

    The wide table is fully joined, but columns that no check uses are pruned before writing.
    """
    replay = Replay.of(spark, source, ENTITIES)
    warehouse = Warehouse.scratch(spark)
    run = store_replay(replay, warehouse, ENTITIES, FACT_DIMENSIONS)
    warehouse.wide.replace(
        models.select_fact_inputs(run.wide_rows(), "total_amount"), run.batch_no
    )
    run.build_fact()
    return suite.check_warehouse(run)


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return silver rows with a null primary key, foreign key or effective timestamp."""
    return missing_values(Replay.of(spark, source, ENTITIES))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return ids that an append-only load of the batches would duplicate.

    A ``distinct_changes`` value of 1 means that the same change was redelivered.
    """
    feeds = Feeds(spark, source)
    appended = union_all(
        prepend_literal_columns(feeds.changes(entity), table_name=entity.name)
        .filter(~is_delete())
        .select("table_name", col(entity.key).alias("row_id"), "change_seq")
        for entity in ENTITIES
    )
    key_counts = appended.groupBy("table_name", "row_id").agg(
        F.count("*").alias("row_count"),
        count_distinct("change_seq").alias("distinct_changes"),
    )
    return key_counts.filter(col("row_count") > 1)


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return silver rows whose foreign key has no parent row in silver.

    Any loaded parent counts as a match, even if the source has since deleted it. Null keys pass.
    """
    return broken_references(Replay.of(spark, source, ENTITIES))


def check_wide_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return wide table rows with a null in any of the five id columns.

    These log a warning instead of failing, since an order's items may not have arrived yet.
    """
    lines = Replay.of(spark, source, SALES_ENTITIES).lines()
    incomplete = materialize(suite.incomplete_lines(lines), "incomplete-lines")
    if count := incomplete.count():
        log.warning("%s rows of the wide table lack an id", count)
    return incomplete


def check_wide_grain(spark: SparkSession, source: str) -> DataFrame:
    """Return items that the wide table would duplicate if batches were appended, not merged."""
    feeds = Feeds(spark, source)
    appended = feeds.changes(ORDER_ITEMS).filter(~is_delete())
    return lookup(
        checks.find_duplicate_keys(appended, models.LINE_KEY),
        feeds.current(ORDERS),
        "order_id",
        how="left_semi",
        spread_by="order_item_id",
        hot=feeds.hot_keys(ORDER_ITEMS, "order_id"),
    )


def check_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose header total differs from the sum of their lines by a cent or more.

    An order without a total, or without any line amount, has nothing to compare and passes.
    """
    return suite.unbalanced_orders(Replay.of(spark, source, SALES_ENTITIES).lines())


def check_one_current(spark: SparkSession, source: str) -> DataFrame:
    """Return customers in the legacy history with zero or multiple open versions."""
    history = Feeds(spark, source).table("legacy_customer_versions")
    violation_type = when(col("current_versions") == 0, "none_open").otherwise(
        "several_open"
    )
    violations = checks.find_current_version_violations(
        history, "customer_id", strict=True
    )
    return violations.withColumn("problem", violation_type)


def check_no_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return versions in the legacy history that end after the customer's next version starts.

    A sale made during such an overlap would match both versions and be counted twice.
    """
    history = Feeds(spark, source).table("legacy_customer_versions")
    intervals = history.select("version_id", "customer_id", "valid_from", "valid_to")
    return with_valid_to_as_string(
        checks.find_overlapping_versions(intervals, "customer_id", "version_id")
    )


def check_fact_grain(spark: SparkSession, source: str) -> DataFrame:
    """Return items that overlapping legacy history versions would duplicate in the fact table.

    The join fan-out is counted per order without materializing the duplicate rows.
    """
    feeds = Feeds(spark, source)
    history = feeds.table("legacy_customer_versions")
    customer_ids = union_all(
        df.select("customer_id") for df in (history, feeds.changes(ORDERS))
    )
    orders = count_valid_versions(
        feeds.current(ORDERS).select("order_id", "customer_id", "order_timestamp"),
        history,
        "customer_id",
        "order_timestamp",
        find_hot_keys(customer_ids, "customer_id"),
    )
    lines = join_children(
        orders,
        feeds.current(ORDER_ITEMS),
        "order_id",
        spread_by="order_item_id",
        hot=feeds.hot_keys(ORDER_ITEMS, "order_id"),
    )
    row_count = F.sum(greatest("valid_versions", lit(1))).alias("row_count")
    return lines.groupBy("order_item_id").agg(row_count).filter(col("row_count") > 1)


def check_fact_temporal(spark: SparkSession, source: str) -> DataFrame:
    """Return keys in a fact table built before the last run that differ from a fresh lookup."""
    replay = Replay.of(spark, source, FACT_SOURCES)
    stale_fact = models.fact_rows(replay.before(replay.batches()[-1]).keyed_lines())
    return suite.stale_keys(stale_fact, replay.keyed_lines())
