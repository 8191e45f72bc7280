"""Streams that join and reconcile the order and item feeds, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from tillhouse.entities import ORDER_ITEMS, ORDERS, SALES_ENTITIES
from tillhouse.frames import ColumnNames
from tillhouse.functions.times import period_number
from tillhouse.operators.changes import is_insert
from tillhouse.operators.incremental import replace_keys
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans.totals import (
    LEDGER_ITEM_COLUMNS,
    LEDGER_ORDER_COLUMNS,
    OrderLedger,
)
from tillhouse.session import materialize
from tillhouse.sources.tables import Table
from tillhouse.streaming.journal import Journal, once_per_change
from tillhouse.streaming.triggered import StreamFolders, feed_stream, play_feeds

# Maximum gap between the arrival of an item and its order, in either direction.
MATCH_WINDOW = timedelta(hours=1)

_ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "line_amount")
_ORDER_COLUMNS = ("customer_id", "store_id", "order_timestamp")


def join_order_lines(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Run one incremental join of inserted items and orders that arrived at most an hour apart.

    Matches are final and are appended to ``order_lines``. Unmatched items go to ``lone_items``
    immediately, without waiting for the stream to advance, and are removed if a later run finds
    their order. Returns the union of both tables.
    """
    lines = Table(spark, f"{folders.target}/order_lines")
    unmatched_items = Table(spark, f"{folders.target}/lone_items")
    items, orders = (
        feed_stream(spark, folders.landing, e) for e in (ORDER_ITEMS, ORDERS)
    )
    cdc_columns = ["change_seq", "arrived_at"]
    journal = Journal(
        folders.checkpoint,
        {
            "items": items.filter(is_insert()).select(*cdc_columns, *_ITEM_COLUMNS),
            "orders": orders.filter(is_insert()).select(
                *cdc_columns, "order_id", *_ORDER_COLUMNS
            ),
        },
    )
    journal.catch_up()
    for run_id in journal.pending(lines):
        candidates = journal.around(run_id, MATCH_WINDOW)
        new_lines = materialize(
            _join_new_lines(candidates["items"], candidates["orders"]), "new-lines"
        )
        unmatched_items.merge(
            new_lines.filter("is_correction OR NOT matched"),
            "item_seq",
            run_id,
            _upsert_unmatched_items,
        )
        lines.append(new_lines.filter("matched").drop("is_correction"), run_id)
    return lines.read().unionByName(unmatched_items.read())


def reconcile_orders(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Run one incremental reconciliation and return the orders whose header and items disagree.

    Only orders affected by the new changes are rechecked, and reconciled ones are removed.
    """
    ledger = OrderLedger(spark, folders.target)
    discrepancies = Table(spark, f"{folders.target}/open_problems")
    items, orders = (
        feed_stream(spark, folders.landing, e) for e in (ORDER_ITEMS, ORDERS)
    )
    journal = Journal(
        folders.checkpoint,
        {
            "items": items.select(*LEDGER_ITEM_COLUMNS),
            "orders": orders.select(*LEDGER_ORDER_COLUMNS),
        },
    )
    journal.catch_up()
    for run_id in journal.pending(discrepancies):
        ledger.apply(
            journal.arrived("orders", run_id), journal.arrived("items", run_id), run_id
        )
        affected_orders = ledger.movements(run_id).filter(col("sign") == 1)
        discrepancies.merge(
            _classify_orders(affected_orders),
            "order_id",
            run_id,
            _upsert_unreconciled_orders,
        )
    return discrepancies.read()


def stream_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream both sales feeds, with a restart, into joined lines and flagged unmatched items."""
    return play_feeds(spark, source, SALES_ENTITIES, join_order_lines)


def stream_order_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Stream both sales feeds, with a restart, into a table of unreconciled orders."""
    return play_feeds(spark, source, SALES_ENTITIES, reconcile_orders)


def _join_new_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return matches where the item or the order is new, plus new unmatched items.

    The join key includes an arrival time bucket, so a recurring id is only compared with rows
    close in time. Each order is replicated to the two buckets that its match window overlaps.
    """

    def arrival_bucket(offset: timedelta) -> Column:
        return period_number(col("arrived_at") + lit(offset), 2 * MATCH_WINDOW)

    join_keys = ["order_id", "period"]
    items = items.withColumn("period", arrival_bucket(timedelta(0)))
    bucketed_orders = once_per_change(orders).select(
        "order_id",
        explode(
            sequence(arrival_bucket(-MATCH_WINDOW), arrival_bucket(MATCH_WINDOW))
        ).alias("period"),
        col("change_seq").alias("order_seq"),
        col("arrived_at").alias("order_arrived_at"),
        col("is_new").alias("order_is_new"),
        *_ORDER_COLUMNS,
    )
    joined = lookup(
        once_per_change(items),
        bucketed_orders,
        join_keys,
        where=F.abs(col("arrived_at") - col("order_arrived_at")) <= lit(MATCH_WINDOW),
        spread_by="change_seq",
        hot=find_hot_keys(items, join_keys),
    )
    return joined.filter(col("is_new") | col("order_is_new")).select(
        col("change_seq").alias("item_seq"),
        "order_seq",
        *_ITEM_COLUMNS,
        *_ORDER_COLUMNS,
        col("order_seq").isNotNull().alias("matched"),
        (~col("is_new")).alias("is_correction"),
    )


def _upsert_unmatched_items(
    stored: DataFrame | None, changes: DataFrame, key: ColumnNames
) -> DataFrame:
    return replace_keys(
        stored, changes, key, changes.filter("NOT matched").drop("is_correction")
    )


def _classify_orders(ledger_df: DataFrame) -> DataFrame:
    """Label each order with its discrepancy type in ``problem``, or null if there is none."""
    has_order = coalesce("has_order", lit(False))
    has_items = col("item_count") > 0
    order_total = when(has_order, col("total_amount"))
    item_total = when(col("priced_items") > 0, col("item_total"))
    discrepancy = (
        when(has_items & ~has_order, "no_order")
        .when(has_order & ~has_items, "no_items")
        .when(order_total != item_total, "mismatch")
    )
    return ledger_df.select(
        "order_id",
        discrepancy.alias("problem"),
        order_total.alias("order_total"),
        item_total.alias("item_total"),
        "item_count",
    )


def _upsert_unreconciled_orders(
    stored: DataFrame | None, judged: DataFrame, key: ColumnNames
) -> DataFrame:
    return replace_keys(stored, judged, key, judged.filter(col("problem").isNotNull()))
