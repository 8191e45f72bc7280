"""Sales line extracts and aggregates.

The operators accept any DataFrame of sales lines, such as the stored wide table, and read only the
required columns and time range. The queries apply them to the current orders left-joined to their
current items: an order without items produces one line with null item columns, and orphaned items
are dropped. All order statuses are included.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc_nulls_last

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, Entity
from tillhouse.frames import ColumnNames, names
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.changes import get_current_rows
from tillhouse.operators.joins import JoinStrategy, join_children, can_broadcast, lookup
from tillhouse.operators.skew import HotKeys
from tillhouse.plans.models import LINE_KEY, SALES_INPUTS
from tillhouse.session import materialize
from tillhouse.sources.feeds import Feeds

SALES_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "line_amount",
)


def filter_by_order_date(
    lines: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Filter lines to order dates from ``start`` (inclusive) to the optional ``end`` (exclusive).

    If the input is partitioned by ``order_month``, partitions outside the range are pruned.
    """
    if "order_month" in lines.columns:
        last_day = date.max if end is None else end - timedelta(days=1)
        lines = lines.filter(
            col("order_month").between(f"{start:%Y-%m}", f"{last_day:%Y-%m}")
        )
    ordered_at = col("order_timestamp")
    filtered_lines = lines.filter(ordered_at >= timestamp_literal(start))
    return (
        filtered_lines
        if end is None
        else filtered_lines.filter(ordered_at < timestamp_literal(end))
    )


def newest(
    df: DataFrame, limit: int, tie_break_cols: ColumnNames = LINE_KEY
) -> DataFrame:
    """Return the latest ``limit`` rows by order time, breaking ties by ascending id for determinism."""
    return df.orderBy(desc_nulls_last("order_timestamp"), *names(tie_break_cols)).limit(
        limit
    )


def join_customer_email(
    df: DataFrame,
    customers: DataFrame,
    strategy: JoinStrategy = "auto",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner-join orders or lines to customer emails using the given join ``strategy``."""
    join_key = "customer_id"
    emails = customers.select("customer_id", "email")
    return lookup(
        df,
        emails,
        join_key,
        how="inner",
        spread_by="order_id",
        hot=hot,
        strategy=strategy,
    )


def count_grain(lines: DataFrame) -> DataFrame:
    """Count total rows, distinct items, distinct orders and rows without an item."""
    return lines.select(
        count("*").alias("row_count"),
        count_distinct("order_item_id").alias("distinct_items"),
        count_distinct("order_id").alias("distinct_orders"),
        count_if(col("order_item_id").isNull()).alias("itemless_rows"),
    )


def aggregate_customer_sales(lines: DataFrame) -> DataFrame:
    """Compute the line count and total sales per customer id."""
    return lines.groupBy("customer_id").agg(
        count("*").alias("order_item_count"), F.sum("line_amount").alias("total_sales")
    )


def get_current_lines(
    feeds: Feeds, orders: DataFrame | None = None, items: DataFrame | None = None
) -> DataFrame:
    """Left-join orders to their items. Both inputs default to all current rows in their feed."""
    items = feeds.current(ORDER_ITEMS) if items is None else items
    return join_children(
        feeds.current(ORDERS) if orders is None else orders,
        items.select(*SALES_INPUTS[ORDER_ITEMS]),
        "order_id",
        spread_by="order_item_id",
        hot=feeds.hot_keys(ORDER_ITEMS, "order_id"),
    )


def get_lines_for_orders(feeds: Feeds, orders: DataFrame) -> DataFrame:
    """Return the current lines for a small set of orders, scanning the item feed without shuffling it."""
    orders = materialize(orders, "few-orders")
    item_ids = materialize(_get_historical_item_ids(feeds, orders), "ids")
    return get_current_lines(
        feeds, orders, _get_current_rows_by_id(feeds, ORDER_ITEMS, item_ids)
    )


def get_lines_in_range(feeds: Feeds, start: date, end: date | None = None) -> DataFrame:
    """Return the current lines in a date range, using only changes to orders that were ever in it.

    An update can move an order out of the range, so the filter is reapplied to its current row.
    """
    order_ids = (
        filter_by_order_date(feeds.changes(ORDERS), start, end)
        .select("order_id")
        .distinct()
    )
    orders = filter_by_order_date(
        _get_current_rows_by_id(feeds, ORDERS, order_ids), start, end
    )
    items = _get_current_rows_by_id(
        feeds, ORDER_ITEMS, _get_historical_item_ids(feeds, order_ids)
    )
    return get_current_lines(feeds, orders, items)


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``line_count`` (1 for orders without items) and ``item_total`` to each order.

    Items are aggregated before the join, so use this for reports that need no item-level detail.
    """
    totals = items.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("line_amount").alias("item_total")
    )
    return orders.join(totals, "order_id", "left").fillna({"line_count": 1})


def sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return ``SALES_COLUMNS`` for all current lines."""
    return get_current_lines(Feeds(spark, source)).select(*SALES_COLUMNS)


def sales_since(
    spark: SparkSession, source: str, start: date = date(2026, 6, 1)
) -> DataFrame:
    """Return the lines ordered on or after ``start``."""
    return get_lines_in_range(Feeds(spark, source), start).select(*SALES_COLUMNS)


def sales_between(
    spark: SparkSession,
    source: str,
    start: date = date(2026, 6, 1),
    end: date = date(2026, 7, 1),
) -> DataFrame:
    """Return the lines with an order date in ``[start, end)``, omitting ``order_item_id``."""
    lines = get_lines_in_range(Feeds(spark, source), start, end)
    return lines.select(*SALES_COLUMNS).drop("order_item_id")


def sales_preview(spark: SparkSession, source: str, rows: int = 1000) -> DataFrame:
    """Return a deterministic preview of the latest lines."""
    feeds = Feeds(spark, source)
    # Every order has at least one line, so the latest N lines all belong to the latest N orders.
    lines = get_lines_for_orders(feeds, newest(feeds.current(ORDERS), rows, "order_id"))
    return newest(lines, rows).select(*SALES_COLUMNS, "order_timestamp")


def lines_with_customer(
    spark: SparkSession, source: str, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Return lines inner-joined to customer emails. By default, Spark chooses the join strategy."""
    feeds = Feeds(spark, source)
    hot_keys = feeds.hot_keys(ORDERS, "customer_id")
    orders = join_customer_email(
        feeds.current(ORDERS), feeds.current(CUSTOMERS), strategy, hot_keys
    )
    lines = get_current_lines(feeds, orders)
    return lines.select(
        "order_id", "order_item_id", "customer_id", "line_amount", "email"
    )


def lines_with_customer_broadcast(spark: SparkSession, source: str) -> DataFrame:
    """Run ``lines_with_customer``, broadcasting the customers if their files are small enough."""
    return lines_with_customer(spark, source, "broadcast")


def lines_with_customer_merge(spark: SparkSession, source: str) -> DataFrame:
    """Run ``lines_with_customer`` with a sort-merge join, so neither side has to fit in memory."""
    return lines_with_customer(spark, source, "merge")


def grain_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count lines, distinct items and distinct orders to verify the grain is one row per item."""
    return count_grain(get_current_lines(Feeds(spark, source)))


def customer_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the line count and total sales per customer id, including ids with no customer record."""
    return aggregate_customer_sales(get_current_lines(Feeds(spark, source)))


def _get_historical_item_ids(feeds: Feeds, orders: DataFrame) -> DataFrame:
    """Return the ids of all items that ever belonged to ``orders``, since items can move between orders."""
    return (
        _filter_changes_by_key(feeds, ORDER_ITEMS, orders, "order_id")
        .select("order_item_id")
        .distinct()
    )


def _get_current_rows_by_id(feeds: Feeds, entity: Entity, ids: DataFrame) -> DataFrame:
    changes = _filter_changes_by_key(feeds, entity, ids, entity.key)
    return get_current_rows(changes, entity.key).select(*entity.columns)


def _filter_changes_by_key(
    feeds: Feeds, entity: Entity, keys_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join an entity's change feed to ``keys_df`` on ``key``."""
    changes = feeds.changes(entity)
    hot_keys = feeds.hot_keys(entity, key)
    if not can_broadcast(keys_df):
        # Ids increase over time, so a min/max range filter drops most of the feed before the shuffle.
        changes = changes.filter(
            col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
        )
    return lookup(
        changes, keys_df, key, how="left_semi", spread_by="change_seq", hot=hot_keys
    )
