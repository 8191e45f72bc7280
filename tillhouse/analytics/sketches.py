"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per group instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.functions.times import format_month
from tillhouse.sources.feeds import Feeds

# With this many counters, a count is overestimated by less than 0.1% of all rows.
_SKETCH_COUNTERS = 3000
# Midpoint between the 1% frequency that must be reported and the 0.5% that must not be.
_HEAVY_HITTER_THRESHOLD = 0.0075
# At most this many values can each account for 0.5% of the rows.
_MAX_HEAVY_HITTERS = 200
# 2**14 registers give a standard error of 0.8%, one sixth of the 5% error tolerance.
_HLL_BITS = 14
# A quantile's rank error is at most 1/2000 of its group's row count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find all values in at least 1% of a column's non-null rows. Values below 0.5% are never reported."""
    top_k_args = lit(_MAX_HEAVY_HITTERS), lit(_SKETCH_COUNTERS)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            call_function("approx_top_k", col(name), *top_k_args).alias("top"),
            count(name).alias("total_rows"),
        )
        for name in columns
    ]
    value_counts = df.select(inline(array(*summaries))).select("*", inline("top"))
    is_frequent = col("item").isNotNull() & (
        col("count") >= _HEAVY_HITTER_THRESHOLD * col("total_rows")
    )
    return value_counts.filter(is_frequent).selectExpr(
        "column_name", "item AS key_value", "count AS estimated_rows", "total_rows"
    )


def estimate_buyers(orders: DataFrame) -> DataFrame:
    """Compute exact order counts and approximate distinct buyers, cubed by store and month.

    Totals merge the store-month HLL sketches, so each buyer counts once and orders are scanned once.
    """
    sketches = (
        orders.dropna(subset=["customer_id", "store_id", "order_timestamp"])
        .groupBy("store_id", format_month("order_timestamp").alias("order_month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _HLL_BITS).alias("seen"),
        )
    )
    return sketches.cube("store_id", "order_month").agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("buyers"),
    )


def estimate_order_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of non-null order totals per store, without a full sort."""
    estimates = percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
    priced_orders = orders.dropna(subset="total_amount")
    return priced_orders.groupBy("store_id").agg(
        count("*").alias("order_count"), *quantiles
    )


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find the frequent foreign-key values that cause join skew in the order and item feeds."""
    feeds = Feeds(spark, source)
    order_hot_keys = find_heavy_hitters(
        feeds.changes(ORDERS), ["customer_id", "store_id"]
    )
    item_hot_keys = find_heavy_hitters(
        feeds.changes(ORDER_ITEMS), ["order_id", "product_id"]
    )
    return order_hot_keys.unionByName(item_hot_keys)


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers per store and month to within 5%, with store, month and grand totals."""
    return estimate_buyers(Feeds(spark, source).current(ORDERS))


def approx_order_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each store's order values."""
    return estimate_order_quantiles(Feeds(spark, source).current(ORDERS))
