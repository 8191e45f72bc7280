"""Streaming aggregations. Each run merges its deltas into the stored aggregates."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.entities import ENTITIES, ORDERS
from tillhouse.frames import prepend_literal_columns, union_all
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.times import truncate_to_hour, seconds_between
from tillhouse.ingest.bronze import merge_changes, get_signed_changes
from tillhouse.operators.changes import is_delete, is_insert
from tillhouse.operators.incremental import add_totals
from tillhouse.sources.tables import Table
from tillhouse.streaming.journal import Journal, new_changes, once_per_change
from tillhouse.streaming.triggered import StreamFolders, feed_stream, play_feeds

# A row that arrives more than this long after its event time is counted as late.
LATE_THRESHOLD = timedelta(hours=24)


def keep_store_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Run one incremental update of the order counts and totals per store and status.

    Each order's latest change is also stored, so it can be retracted when the next one arrives.
    """
    orders = Table(spark, f"{folders.target}/last_order_changes")
    totals = Table(spark, f"{folders.target}/store_totals")
    group_keys = ["store_id", "order_status"]
    changes = feed_stream(spark, folders.landing, ORDERS)
    projected = changes.select(
        "change_seq", "op", "order_id", *group_keys, "total_amount"
    )
    journal = Journal(folders.checkpoint, {"orders": projected})
    journal.catch_up()
    for run_id in journal.pending(totals):
        merge_changes(orders, journal.arrived("orders", run_id), "order_id", run_id)
        signed_changes = get_signed_changes(orders, "order_id", run_id).filter(
            ~is_delete()
        )
        deltas = signed_changes.groupBy(*group_keys).agg(
            F.sum("sign").alias("order_count"),
            sum_or_zero(col("sign") * col("total_amount")).alias("order_total"),
        )
        totals.merge(
            deltas, group_keys, run_id, partial(add_totals, gone_at_zero="order_count")
        )
    return totals.read()


def keep_hourly_orders(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Run one incremental update of new order counts and totals per store and event-time hour.

    Windows never close: an order that arrives months late still counts in the hour it was placed.
    """
    hourly_totals = Table(spark, f"{folders.target}/hourly_orders")
    inserts = feed_stream(spark, folders.landing, ORDERS).filter(is_insert())
    projected = inserts.dropna(subset="order_timestamp").select(
        "change_seq", "arrived_at", "store_id", "order_timestamp", "total_amount"
    )
    journal = Journal(folders.checkpoint, {"orders": projected})
    journal.catch_up()
    is_late = col("arrived_at") > col("order_timestamp") + lit(LATE_THRESHOLD)
    for run_id in journal.pending(hourly_totals):
        new_orders = new_changes(journal.around(run_id)["orders"])
        deltas = new_orders.groupBy(
            "store_id", truncate_to_hour("order_timestamp").alias("window_start")
        ).agg(
            count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("order_total"),
            count_if(is_late).alias("late_orders"),
        )
        hourly_totals.merge(deltas, ["store_id", "window_start"], run_id, add_totals)
    return hourly_totals.read()


def monitor_feeds(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Run one incremental update of each feed's daily health metrics.

    The metrics cover volume, redeliveries, deletes, null timestamps and arrival delay.
    """
    daily_metrics = Table(spark, f"{folders.target}/feed_days")
    columns = ["change_seq", "op", "arrived_at", "updated_timestamp"]
    changes = union_all(
        prepend_literal_columns(
            feed_stream(spark, folders.landing, e).select(*columns), table_name=e.name
        )
        for e in ENTITIES
    )
    journal = Journal(folders.checkpoint, {"changes": changes})
    journal.catch_up()
    is_new = col("is_new")
    is_new_upsert = is_new & ~is_delete()
    delay = when(is_new_upsert, seconds_between("updated_timestamp", "arrived_at"))
    arrival_date = col("arrived_at").cast("date").alias("arrival_date")
    for run_id in journal.pending(daily_metrics):
        delivered = once_per_change(journal.around(run_id)["changes"]).filter(
            "new_copies > 0"
        )
        deltas = delivered.groupBy("table_name", arrival_date).agg(
            F.sum("new_copies").alias("delivered_rows"),
            (F.sum("new_copies") - count_if(is_new)).alias("repeated_rows"),
            count_if(is_new & is_delete()).alias("delete_count"),
            count_if(is_new_upsert & col("updated_timestamp").isNull()).alias(
                "null_stamps"
            ),
            count_if(delay > LATE_THRESHOLD.total_seconds()).alias("late_changes"),
            F.max(delay).alias("max_delay_seconds"),
        )
        merge_fn = partial(add_totals, greatest=["max_delay_seconds"])
        daily_metrics.merge(deltas, ["table_name", "arrival_date"], run_id, merge_fn)
    return daily_metrics.read()


def stream_store_totals(spark: SparkSession, source: str) -> DataFrame:
    """Stream the order feed, with a restart, into running totals per store and status."""
    return play_feeds(spark, source, [ORDERS], keep_store_totals)


def stream_hourly_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stream the order feed, with a restart, into new and late orders per store and hour."""
    return play_feeds(spark, source, [ORDERS], keep_hourly_orders)


def stream_feed_monitor(spark: SparkSession, source: str) -> DataFrame:
    """Stream all six feeds, with a restart, into daily health metrics."""
    return play_feeds(spark, source, ENTITIES, monitor_feeds)
