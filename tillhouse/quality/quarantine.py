"""Quarantine invalid orders with all their items so that valid orders can be published."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES, Entity
from tillhouse.frames import any_of
from tillhouse.operators.joins import lookup
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize, new_scratch_path
from tillhouse.sources.feeds import Feeds

QUARANTINE_FLAGS = (
    "bad_customer",
    "bad_store",
    "no_items",
    "bad_product",
    "total_mismatch",
)


def publish_or_quarantine_orders(feeds: Feeds, warehouse: Warehouse) -> None:
    """Write the current orders and items to the ``published`` and ``quarantine`` layers.

    An order is quarantined if its customer or store is unknown, it has no items, an item's product
    is unknown, or its total differs from the sum of its lines. Items are routed with their order;
    orphaned items go to ``quarantine/items_without_order``.
    """
    items = _flag_missing_parent(
        feeds, feeds.current(ORDER_ITEMS), ORDER_ITEMS, PRODUCTS
    )
    items = materialize(items, "flagged-items")
    orders = materialize(_flag_orders(feeds, items), "flagged-orders")
    routed = lookup(
        items, orders.select("order_id", "held"), "order_id", spread_by="order_item_id"
    )
    routed = materialize(routed, "routed-items", partition_by="held")
    is_invalid = col("held")
    outputs = {
        ("published", "orders"): orders.filter(~is_invalid).select(*ORDERS.columns),
        ("published", "order_items"): routed.filter(~is_invalid).select(
            *ORDER_ITEMS.columns
        ),
        ("quarantine", "orders"): orders.filter(is_invalid).select(
            *ORDERS.columns, *QUARANTINE_FLAGS, "item_count"
        ),
        ("quarantine", "order_items"): routed.filter(is_invalid).select(*items.columns),
        ("quarantine", "items_without_order"): routed.filter(
            is_invalid.isNull()
        ).select(*items.columns),
    }
    writes = [
        partial(warehouse.table(*name).replace, df) for name, df in outputs.items()
    ]
    run_concurrently(feeds.spark, writes)


def order_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish valid orders and return the quarantined orders with their violation flags."""
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "sorted-orders"))
    publish_or_quarantine_orders(Feeds(spark, source), warehouse)
    quarantined = warehouse.table("quarantine", "orders").read()
    return quarantined.select(
        "order_id", *QUARANTINE_FLAGS, "item_count", "total_amount"
    )


def _flag_orders(feeds: Feeds, items: DataFrame) -> DataFrame:
    item_stats = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum("line_amount").alias("item_total"),
        bool_or("bad_product").alias("bad_product"),
    )
    orders = feeds.current(ORDERS).join(item_stats, "order_id", "left")
    for parent in (STORES, CUSTOMERS):
        orders = _flag_missing_parent(feeds, orders, ORDERS, parent)
    flagged = orders.withColumns(
        {
            "no_items": col("item_count").isNull(),
            "total_mismatch": col("total_amount") != col("item_total"),
        }
    ).fillna({"item_count": 0, "bad_product": False, "total_mismatch": False})
    return flagged.withColumn("held", any_of(map(col, QUARANTINE_FLAGS)))


def _flag_missing_parent(
    feeds: Feeds, df: DataFrame, child: Entity, parent: Entity
) -> DataFrame:
    """Add ``bad_<parent>``, true when the foreign key is null or matches no current parent."""
    flag = f"bad_{parent.singular}"
    parent_keys = feeds.current(parent).select(parent.key, lit(False).alias(flag))
    hot_keys = feeds.hot_keys(child, parent.key)
    joined = lookup(df, parent_keys, parent.key, spread_by=child.key, hot=hot_keys)
    return joined.fillna({flag: True}).select(*df.columns, flag)
