"""Market basket analysis: find sets of products that are frequently bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    flatten,
    size,
    sort_array,
)

from tillhouse.entities import ORDER_ITEMS
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.sources.feeds import Feeds

# Maximum number of products in a prefix's projected database for it to be mined in one task.
_MAX_PRODUCTS_PER_TASK = 1_000_000


def mine_frequent_itemsets(
    order_items: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all frequent itemsets of up to ``max_size`` products, with exact counts.

    Infrequent products are filtered out before baskets are aggregated. At most (mean basket size /
    ``min_support``) products remain, which bounds even an order containing the whole catalogue.
    """
    basket_items = materialize(
        order_items.select("order_id", "product_id").dropna().distinct(), "baskets"
    )
    total_baskets = basket_items.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    frequent_products = (
        basket_items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    itemsets = frequent_products.select(array("product_id").alias("products"), "count")
    baskets = materialize(
        lookup(
            basket_items,
            frequent_products,
            "product_id",
            how="left_semi",
            spread_by="order_id",
        )
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("products"))
        .filter(size("products") > 1)
        .select(array("products").alias("sequence")),
        "frequent-baskets",
    )
    remaining_count = baskets.count()
    if remaining_count >= min_count:
        # PrefixSpan rounds the count threshold up, so subtract 0.5 to get exactly min_count.
        itemsets = itemsets.unionByName(
            _mine_multi_product_itemsets(
                baskets, (min_count - 0.5) / remaining_count, max_size
            )
        )
    return itemsets.select(
        array_join(col("products").cast("array<string>"), ",").alias("product_ids"),
        size("products").alias("set_size"),
        col("count").alias("basket_count"),
        (col("count") / total_baskets).alias("support"),
    )


def frequent_product_sets(spark: SparkSession, source: str) -> DataFrame:
    """Return sets of up to four products found in at least five orders and 0.1% of all orders."""
    return mine_frequent_itemsets(Feeds(spark, source).current(ORDER_ITEMS))


def _mine_multi_product_itemsets(
    baskets: DataFrame, min_support: float, max_size: int
) -> DataFrame:
    """Return the frequent itemsets of two or more ``products``, with their ``count``.

    Each basket is mined as a single-itemset sequence because PrefixSpan can limit the itemset size.
    FP-growth cannot, so a few large, similar orders would make it enumerate all their subsets.
    """
    prefix_span = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=max_size,
        maxLocalProjDBSize=_MAX_PRODUCTS_PER_TASK,
    )
    itemsets = prefix_span.findFrequentSequentialPatterns(baskets).select(
        sort_array(flatten("sequence")).alias("products"), col("freq").alias("count")
    )
    return itemsets.filter(size("products") > 1)
