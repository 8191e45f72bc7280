"""Store reports over orders and items deduplicated by id, such as current snapshots or silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    unix_date,
)

from tillhouse.analytics.lines import with_item_totals
from tillhouse.entities import ORDER_ITEMS, ORDERS, PRODUCTS, STORES
from tillhouse.functions.money import cast_to_total, sum_or_zero
from tillhouse.operators.changes import get_top_n_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import HotKeys
from tillhouse.sources.feeds import Feeds


def roll_up_stores(
    orders: DataFrame,
    items: DataFrame,
    stores: DataFrame,
    hot_store_keys: HotKeys | None = None,
) -> DataFrame:
    """Aggregate orders, exact distinct buyers and sales per ``rollup_level``, from store to grand total."""
    # Orders and sales are additive, so pre-aggregate and let the rollup expand only store-customer pairs.
    customer_totals = (
        with_item_totals(orders, items)
        .groupBy("store_id", "customer_id")
        .agg(count("*").alias("orders"), F.sum("item_total").alias("sales"))
    )
    locations = stores.select("store_id", "country", "province")
    with_location = lookup(
        customer_totals,
        locations,
        "store_id",
        spread_by="customer_id",
        hot=hot_store_keys,
    )
    levels = lit(["store", "province", "country", "total"])
    totals = with_location.rollup("country", "province", "store_id").agg(
        levels[bit_count(grouping_id())].alias("rollup_level"),
        F.sum("orders").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        cast_to_total(F.sum("sales")).alias("total_sales"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def best_sellers(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    per_store: int = 10,
    hot_order_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each store's top products by revenue. Products no longer in the catalogue have a null name."""
    store_items = lookup(
        items.dropna(subset=["product_id", "line_amount"]),
        orders.select("order_id", "store_id").dropna(),
        "order_id",
        how="inner",
        spread_by="order_item_id",
        hot=hot_order_keys,
    )
    revenue = store_items.groupBy("store_id", "product_id").agg(
        F.sum("line_amount").alias("total_sales"), count("*").alias("line_count")
    )
    sort_order = [desc("total_sales"), "product_id"]
    ranked_products = get_top_n_per_key(
        revenue, "store_id", sort_order, per_store, "sales_rank"
    )
    return ranked_products.join(products, "product_id", "left").select(
        "store_id",
        "sales_rank",
        "product_id",
        "product_name",
        "total_sales",
        "line_count",
    )


def daily_orders(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` and ``day_total`` for each store and ``order_date`` with orders."""
    return (
        orders.dropna(subset=["store_id", "order_timestamp"])
        .groupBy("store_id", col("order_timestamp").cast("date").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("day_total"),
        )
    )


def sales_trend(orders: DataFrame) -> DataFrame:
    """Return daily orders with totals over calendar-day windows, treating days without orders as 0.

    The windows run over one row per store and day, so high-volume stores don't cause skew.
    """
    date_window = Window.partitionBy("store_id").orderBy(unix_date("order_date"))

    def sum_over_days(start_offset: int, end_offset: int) -> Column:
        window_total = F.sum("day_total").over(
            date_window.rangeBetween(start_offset, end_offset)
        )
        return cast_to_total(coalesce(window_total, lit(0)))

    return daily_orders(orders).withColumns(
        {
            "week_total": sum_over_days(-6, 0),
            "running_total": sum_over_days(Window.unboundedPreceding, 0),
            "week_ago_total": sum_over_days(-7, -7),
        }
    )


def store_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return orders, exact distinct buyers and sales per store, with province, country and grand totals."""
    feeds = Feeds(spark, source)
    orders, items, stores = map(feeds.current, (ORDERS, ORDER_ITEMS, STORES))
    return roll_up_stores(orders, items, stores, feeds.hot_keys(ORDERS, "store_id"))


def top_products(spark: SparkSession, source: str, per_store: int = 10) -> DataFrame:
    """Return each store's top products by revenue, breaking ties by ascending product id."""
    feeds = Feeds(spark, source)
    orders, items, products = map(feeds.current, (ORDERS, ORDER_ITEMS, PRODUCTS))
    return best_sellers(
        orders, items, products, per_store, feeds.hot_keys(ORDER_ITEMS, "order_id")
    )


def store_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's daily order value, with rolling seven-day, running and week-ago totals."""
    return sales_trend(Feeds(spark, source).current(ORDERS))
