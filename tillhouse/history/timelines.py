"""Entity history queries: point-in-time lookups, validity intervals and status durations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, struct, when

from tillhouse.entities import EMPLOYEES, ORDERS, PRODUCTS, STORES
from tillhouse.functions.text import normalise_text
from tillhouse.functions.times import seconds_between
from tillhouse.operators import intervals
from tillhouse.operators.changes import is_delete
from tillhouse.operators.ordered import collapse_runs
from tillhouse.operators.scd2 import (
    current_versions,
    is_open,
    versions_as_of,
    with_valid_to_as_string,
)
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState
from tillhouse.sources.feeds import Feeds

# Statuses an order can transition to after it is placed.
MILESTONES = ("shipped", "completed", "cancelled", "returned")


def get_catalogue_as_of(products: DataFrame, as_of: datetime) -> DataFrame:
    """Return the product versions valid at ``as_of``, with each product's current price."""
    output_cols = [
        "product_id",
        "product_sk",
        "product_name",
        "category",
        "brand",
        "price",
        "valid_from",
    ]
    current_prices = current_versions(products).selectExpr(
        "product_id", "price AS current_price"
    )
    catalogue = versions_as_of(products, as_of).join(
        current_prices, "product_id", "left"
    )
    return catalogue.select(
        *output_cols, "current_price", is_open().alias("is_current")
    )


def staff_periods(state: WarehouseState) -> DataFrame:
    """Join employee versions to their store's versions, with one row per overlapping interval."""
    periods = intervals.overlap_join(
        state.dimension(EMPLOYEES),
        state.dimension(STORES),
        "store_id",
        spread_by="employee_id",
        hot=state.hot_keys(EMPLOYEES, "store_id"),
    )
    output_cols = [
        "employee_sk",
        "store_sk",
        "employee_id",
        "store_id",
        "job_title",
        "store_name",
    ]
    return with_valid_to_as_string(
        periods.select(*output_cols, "valid_from", "valid_to")
    )


def build_price_intervals(changes: DataFrame) -> DataFrame:
    """Build constant-price intervals per product, marked ``open``, ``repriced`` or ``deleted``."""
    prices = changes.select(
        "product_id",
        "change_seq",
        is_delete().alias("deleted"),
        "price",
        "updated_timestamp",
    )
    hot_keys = find_hot_keys(changes, "product_id")
    price_runs = collapse_runs(
        prices.distinct(), "product_id", "change_seq", ["deleted", "price"], hot_keys
    )
    end_reason = (
        when(col("next_run").isNull(), "open")
        .when(col("next_run.deleted"), "deleted")
        .otherwise("repriced")
    )
    return price_runs.filter(~col("deleted")).select(
        "product_id",
        col("change_seq").alias("from_seq"),
        col("next_run.change_seq").alias("to_seq"),
        "price",
        col("updated_timestamp").alias("started_at"),
        col("run_length").alias("change_count"),
        end_reason.alias("end_reason"),
    )


def aggregate_status_transitions(changes: DataFrame) -> DataFrame:
    """Count order status transitions and aggregate the time spent in the preceding status.

    A duration is computed only if both statuses have a timestamp and the result is non-negative.
    """
    hot_keys = find_hot_keys(changes, "order_id")
    upserts = changes.filter(~is_delete()).withColumn(
        "status", normalise_text("order_status")
    )
    statuses = upserts.dropna(subset="status").select(
        "order_id", "change_seq", "status", "updated_timestamp"
    )
    if hot_keys:
        # Duplicates don't affect the result, but would all land in one slice and cause skew.
        statuses = statuses.distinct()
    status_runs = collapse_runs(statuses, "order_id", "change_seq", "status", hot_keys)
    start = "updated_timestamp"
    end = "next_run.updated_timestamp"
    duration_seconds = when(col(end) >= col(start), seconds_between(start, end))
    return (
        status_runs.filter(col("next_run").isNotNull())
        .groupBy(
            col("status").alias("from_status"),
            col("next_run.status").alias("to_status"),
        )
        .agg(
            count("*").alias("move_count"),
            count(duration_seconds).alias("timed_moves"),
            avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def get_first_milestones(changes: DataFrame) -> DataFrame:
    """Return each non-deleted order with the earliest timestamp of each milestone.

    Uses the change log because the order dimension misses statuses that occur between refreshes.
    """
    status, exists = col("status"), ~is_delete()
    milestone_timestamps = [
        F.min(when(exists & (status == name), col("updated_timestamp"))).alias(
            f"{name}_at"
        )
        for name in MILESTONES
    ]
    latest_change = max_by(
        struct(exists.alias("exists"), "order_timestamp", status), "change_seq"
    )
    return (
        changes.withColumn("status", normalise_text("order_status"))
        .groupBy("order_id")
        .agg(latest_change.alias("last"), *milestone_timestamps)
        .filter("last.exists")
        .select(
            "order_id",
            "last.order_timestamp",
            "last.status",
            *[f"{m}_at" for m in MILESTONES],
        )
    )


def point_in_time_join(spark: SparkSession, source: str) -> DataFrame:
    """Join each current order to the legacy address that was valid when it was placed.

    A gap in the history gives null address columns, and an overlap gives one row per version.
    """
    feeds = Feeds(spark, source)
    address_cols = ["city", "province", "valid_from"]
    orders_with_address = intervals.point_in_time_join(
        feeds.current(ORDERS).select("order_id", "customer_id", "order_timestamp"),
        feeds.table("legacy_customer_versions"),
        "customer_id",
        "order_timestamp",
        ["version_id", *address_cols],
        spread_by="order_id",
        hot=feeds.hot_keys(ORDERS, "customer_id"),
    )
    return orders_with_address.select(
        "order_id", "version_id", "customer_id", "order_timestamp", *address_cols
    )


def dimension_as_of(
    spark: SparkSession, source: str, as_of: datetime = datetime(2026, 6, 1)
) -> DataFrame:
    """Return the product catalogue at ``as_of``, with each product's current price."""
    return get_catalogue_as_of(
        Replay.of(spark, source, [PRODUCTS]).dimension(PRODUCTS), as_of
    )


def employee_store_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return the intervals in which neither an employee's row nor their store's row changed."""
    return staff_periods(Replay.of(spark, source, [EMPLOYEES, STORES]))


def price_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every list-price interval in the change log, including those between refreshes."""
    return build_price_intervals(Feeds(spark, source).changes(PRODUCTS))


def order_status_flow(spark: SparkSession, source: str) -> DataFrame:
    """Return order status transition counts and the time spent in the preceding status."""
    return aggregate_status_transitions(Feeds(spark, source).changes(ORDERS))


def order_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Return each current order with its status and when it first reached each milestone."""
    return get_first_milestones(Feeds(spark, source).changes(ORDERS))
