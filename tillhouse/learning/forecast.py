"""Daily order count forecasting per store.

A single store's daily counts are too noisy to fit on their own, so the trend and weekly seasonality
are fitted at chain level, and the chain forecast is allocated to stores by their share of orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillhouse.analytics.stores import daily_orders
from tillhouse.entities import ORDERS
from tillhouse.session import materialize
from tillhouse.sources.feeds import Feeds

# Training uses the full history, with weights that decay exponentially at this half-life.
_HALF_LIFE_DAYS = 112
# Ridge penalty on the trend slope. It halves a slope fitted on about eight weeks of data.
_SLOPE_PENALTY = 56**3 / 12


def forecast_orders(orders: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day``, training only on earlier orders.

    The result also includes the actual order count and a seasonal naive baseline: the count for
    the same weekday in the week before ``first_day``.
    """
    calendar = materialize(_build_store_calendar(orders, first_day, days), "store-days")
    day = col("day")
    order_count = col("order_count")
    # Small enough to broadcast: one row per calendar day.
    chain_forecast = broadcast(_forecast_chain_orders(calendar))
    weight = _recency_weight(day)
    by_store = Window.partitionBy("store_id")
    store_share = try_divide(
        F.sum(weight * order_count).over(by_store),
        F.sum(weight * col("expected")).over(by_store),
    )
    last_week_orders = when(day.between(-7, -1), order_count).otherwise(0)
    baseline = F.sum(last_week_orders).over(Window.partitionBy("store_id", "weekday"))
    forecast = calendar.join(chain_forecast, "day").select(
        "store_id",
        "order_date",
        order_count.alias("actual_orders"),
        baseline.alias("baseline_orders"),
        coalesce(store_share * col("expected"), lit(0.0)).alias("forecast_orders"),
    )
    return forecast.filter(col("order_date") >= first_day)


def demand_forecast(
    spark: SparkSession,
    source: str,
    first_day: date = date(2026, 10, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast every store's daily orders four weeks ahead and compare with actuals.

    Training uses only orders before ``first_day``. The baseline repeats the last observed week.
    """
    return forecast_orders(Feeds(spark, source).current(ORDERS), first_day, days)


def _build_store_calendar(orders: DataFrame, first_day: date, days: int) -> DataFrame:
    """Build zero-filled daily order counts since each store opened. ``day`` 0 is ``first_day``."""
    daily_counts = daily_orders(orders).drop("day_total")
    stores = daily_counts.groupBy("store_id").agg(F.min("order_date").alias("opened"))
    dates = explode(sequence("opened", lit(first_day + timedelta(days - 1))))
    return (
        stores.filter(col("opened") < first_day)
        .select("store_id", dates.alias("order_date"))
        .join(daily_counts, ["store_id", "order_date"], "left")
        .fillna({"order_count": 0})
        .withColumn("day", datediff("order_date", lit(first_day)))
        .withColumn("weekday", weekday("order_date"))
    )


def _recency_weight(day: Column) -> Column:
    """Return the exponential decay weight for a training day, or null for a forecast day."""
    return when(day < 0, F.pow(2, day / _HALF_LIFE_DAYS))


def _forecast_chain_orders(calendar: DataFrame) -> DataFrame:
    """Forecast chain-wide ``expected`` orders as a weighted ridge trend times a weekday factor."""
    day = col("day")
    order_count = col("order_count")
    totals = calendar.groupBy("day", "weekday").agg(
        F.sum(order_count).alias("order_count")
    )
    weight = _recency_weight(day)
    means = [
        try_divide(F.sum(weight * value), F.sum(weight)) for value in (order_count, day)
    ]
    mean_orders, mean_day = (
        lit(value or 0.0) for value in totals.select(*means).first()
    )
    offset = day - mean_day
    slope = F.sum(weight * offset * order_count) / (
        F.sum(weight * offset * offset) + _SLOPE_PENALTY
    )
    trend = greatest(
        mean_orders + (totals.select(slope).first()[0] or 0.0) * offset, lit(0.0)
    )
    by_weekday = Window.partitionBy("weekday")
    seasonality = try_divide(
        F.sum(weight * order_count).over(by_weekday),
        F.sum(weight * trend).over(by_weekday),
    )
    return totals.select(
        "day", (trend * coalesce(seasonality, lit(1.0))).alias("expected")
    )
