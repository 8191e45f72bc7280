"""Allocate the difference between an order's header and line totals to its lines, to the cent.

With these adjustments, sales by product reconcile with sales by order even when the source data
is inconsistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit

from tillhouse.entities import ORDER_ITEMS, ORDERS, SALES_ENTITIES
from tillhouse.functions.money import cast_to_total, to_cents
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_total
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState
from tillhouse.session import materialize


def adjust_lines(state: WarehouseState) -> DataFrame:
    """Prorate each unbalanced order's difference across its priced lines by absolute amount.

    Rounding each share separately would lose cents, so the cumulative allocation is rounded instead
    and each line gets the increment over the previous line. Zero-amount lines have a weight of one
    cent.
    """
    lines = materialize(_get_unbalanced_lines(state), "unbalanced-lines")
    running_totals = with_running_total(lines, "order_id", "order_item_id", "weight")

    def allocate_cents(weight: Column) -> Column:
        return call_function(
            "div", col("gap").cast("decimal(19,0)") * weight, col("weights")
        )

    running_weight = col("running_weight")
    adjustment = cast_to_total(
        cast_to_total(
            allocate_cents(running_weight)
            - allocate_cents(running_weight - col("weight"))
        )
        / 100
    )
    return running_totals.select(
        "order_id",
        "order_item_id",
        "line_amount",
        adjustment.alias("adjustment"),
        cast_to_total(col("line_amount") + adjustment).alias("adjusted_amount"),
    )


def order_total_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Return the line adjustments that reconcile each unbalanced order with its header total."""
    return adjust_lines(Replay.of(spark, source, SALES_ENTITIES))


def _get_unbalanced_lines(state: WarehouseState) -> DataFrame:
    """Return the priced lines of unbalanced orders.

    Each line has its ``weight`` and its order's ``weights`` and ``gap``, all in cents.
    """
    items = (
        state.silver(ORDER_ITEMS)
        .select("order_id", "order_item_id", "line_amount")
        .dropna()
        .withColumn("weight", greatest(F.abs(to_cents("line_amount")), lit(1)))
    )
    totals = items.groupBy("order_id").agg(
        F.sum("line_amount").alias("item_total"), F.sum("weight").alias("weights")
    )
    diff_cents = (to_cents("total_amount") - to_cents("item_total")).alias("gap")
    order_diffs = (
        state.silver(ORDERS)
        .join(totals, "order_id")
        .select("order_id", "weights", diff_cents)
    )
    return lookup(
        items,
        order_diffs.filter(col("gap") != 0),
        "order_id",
        how="inner",
        spread_by="order_item_id",
        hot=state.hot_keys(ORDER_ITEMS, "order_id"),
    )
