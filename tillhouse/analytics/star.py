"""Point-in-time reports that use the dimension versions valid at the time of each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from tillhouse.analytics.lines import with_item_totals
from tillhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_ENTITIES,
    STORES,
)
from tillhouse.functions.keys import attribute_or_unknown
from tillhouse.functions.money import cast_to_total, sum_or_zero
from tillhouse.functions.text import normalise_text
from tillhouse.functions.times import month_start, format_month
from tillhouse.operators.intervals import valid_at
from tillhouse.operators.scd2 import current_versions, is_open
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState

# Order statuses that count towards the backlog.
OPEN_STATUSES = ("pending", "shipped")


def sales_by_category(state: WarehouseState) -> DataFrame:
    """Aggregate lines, orders, units and sales by month, product category and store country.

    Category and country are as of the sale, so recategorising a product doesn't restate past sales.
    Sales with no valid dimension version are grouped under ``UNKNOWN``, so totals match the fact table.
    """
    orders = state.as_ordered(
        state.silver(ORDERS), STORES, ["store_country"]
    ).withColumn("store_country", attribute_or_unknown("store_sk", "store_country"))
    items = state.lines(orders).filter(col("order_item_id").isNotNull())
    return (
        state.as_ordered(items, PRODUCTS, ["category"])
        .groupBy(
            format_month("order_timestamp").alias("order_month"),
            attribute_or_unknown("product_sk", "category").alias("category"),
            "store_country",
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_amount").alias("total_sales"),
        )
    )


def sales_by_province_move(state: WarehouseState) -> DataFrame:
    """Aggregate lines, customers and sales by the customer's order-time and current province.

    Rows where the provinces differ explain discrepancies between wide table and fact table reports.
    """
    orders = with_item_totals(state.silver(ORDERS), state.silver(ORDER_ITEMS))
    province = attribute_or_unknown("customer_sk", "customer_province")
    historical_sales = (
        state.as_ordered(orders, CUSTOMERS, ["customer_province"])
        .groupBy("customer_id", province.alias("province_then"))
        .agg(F.sum("line_count").alias("lines"), F.sum("item_total").alias("sales"))
    )
    return (
        historical_sales.join(
            current_versions(state.dimension(CUSTOMERS)), "customer_id", "left"
        )
        .groupBy("province_then", province.alias("province_now"))
        .agg(
            F.sum("lines").alias("fact_rows"),
            count("customer_id").alias("customer_count"),
            cast_to_total(F.sum("sales")).alias("total_sales"),
        )
    )


def paid_against_list_price(state: WarehouseState) -> DataFrame:
    """Count lines sold below and above list price and sum the discount for each product version.

    The discount is negative where buyers paid more than the list price.
    """
    unit_price = col("unit_price")
    list_price = col("price")
    priced_lines = state.as_ordered(state.lines(), PRODUCTS, ["price"]).filter(
        col("quantity").isNotNull() & unit_price.isNotNull() & list_price.isNotNull()
    )
    return priced_lines.groupBy(
        "product_sk", "product_id", list_price.alias("list_price")
    ).agg(
        count("*").alias("line_count"),
        count_if(unit_price < list_price).alias("lines_below"),
        count_if(unit_price > list_price).alias("lines_above"),
        F.sum("quantity").alias("units"),
        F.sum(col("quantity") * (list_price - unit_price)).alias("discount_total"),
    )


def payroll_against_orders(state: WarehouseState) -> DataFrame:
    """Compute headcount, payroll and order totals per store for each month with orders at any store.

    Employee history is read as of the first of the month, so a transfer only counts from the next month.
    """
    key_cols = ["store_id", "month_start"]
    monthly_orders = (
        state.silver(ORDERS)
        .dropna(subset="order_timestamp")
        .groupBy("store_id", month_start("order_timestamp").alias("month_start"))
        .agg(
            count("*").alias("order_count"), F.sum("total_amount").alias("order_total")
        )
    )
    # Safe to collect: there is at most one row per calendar month, regardless of order volume.
    months = [
        month for (month,) in monthly_orders.select("month_start").distinct().collect()
    ]
    first_month, last_month = (
        lit(agg_fn(months, default=None)).cast("date") for agg_fn in (min, max)
    )
    range_start = greatest(month_start("valid_from"), first_month)
    max_offset = months_between(
        least(month_start("valid_to"), last_month), range_start
    ).cast("int")
    payroll = (
        state.dimension(EMPLOYEES)
        .filter(first_month.isNotNull() & (max_offset >= 0))
        .withColumn("month_no", explode(sequence(lit(0), max_offset)))
        .withColumn("month_start", add_months(range_start, "month_no"))
        .filter(col("month_start").isin(months))
        .filter(valid_at(col("month_start").cast("timestamp_ntz")))
        .groupBy(*key_cols)
        .agg(count("*").alias("headcount"), F.sum("salary").alias("yearly_payroll"))
    )
    joined = (
        payroll.join(monthly_orders, key_cols, "full")
        .dropna(subset="store_id")
        .fillna(0)
    )
    return joined.withColumn("yearly_payroll", cast_to_total(col("yearly_payroll")))


def backlog_by_day(state: WarehouseState) -> DataFrame:
    """Compute each store's end-of-day open order count and value for the days on which either changed.

    Each order version emits a positive delta when it starts and a negative delta when it ends, so
    an order that stays pending for years produces two rows rather than one per day.
    """
    boundary_events = array(
        struct(col("valid_from").alias("at"), lit(1).alias("sign")),
        struct(when(~is_open(), col("valid_to")).alias("at"), lit(-1).alias("sign")),
    )
    daily_deltas = (
        state.dimension(ORDERS)
        .filter(normalise_text("order_status").isin(*OPEN_STATUSES))
        .select("store_id", "total_amount", inline(boundary_events))
        .dropna(subset="at")
        .groupBy("store_id", col("at").cast("date").alias("backlog_date"))
        .agg(
            F.sum("sign").alias("orders"),
            sum_or_zero(col("sign") * col("total_amount")).alias("value"),
        )
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("backlog_date")
    return daily_deltas.filter("orders != 0 OR value != 0").select(
        "store_id",
        "backlog_date",
        F.sum("orders").over(cumulative_window).alias("open_orders"),
        cast_to_total(F.sum("value").over(cumulative_window)).alias("open_value"),
    )


def category_sales_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales by product category and store country as of the time of sale."""
    return sales_by_category(
        Replay.of(spark, source, [*SALES_ENTITIES, PRODUCTS, STORES])
    )


def sales_then_and_now(spark: SparkSession, source: str) -> DataFrame:
    """Return sales by the customer's order-time province and current province."""
    return sales_by_province_move(
        Replay.of(spark, source, [*SALES_ENTITIES, CUSTOMERS])
    )


def price_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare the prices paid with the list price for each product version."""
    return paid_against_list_price(
        Replay.of(spark, source, [*SALES_ENTITIES, PRODUCTS])
    )


def store_payroll_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's start-of-month headcount and payroll with that month's order totals."""
    return payroll_against_orders(Replay.of(spark, source, [ORDERS, EMPLOYEES]))


def order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's daily backlog of pending or shipped orders, derived from order history."""
    return backlog_by_day(Replay.of(spark, source, [ORDERS]))
