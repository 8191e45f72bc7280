"""Customer reports over the current source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between

from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.text import extract_digits, normalise_text
from tillhouse.functions.times import month_start, format_month
from tillhouse.operators.components import cluster_by_shared_values
from tillhouse.sources.feeds import Feeds


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and spend by first-order month and months since then."""
    orders = orders.dropna(subset=["customer_id", "order_timestamp"])
    # Pre-aggregate by customer and month to keep window partitions small, even for the walk-in customer.
    monthly_spend = orders.groupBy(
        "customer_id", month_start("order_timestamp").alias("month")
    ).agg(F.sum("total_amount").alias("spent"))
    with_cohort = monthly_spend.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_activity = with_cohort.groupBy(
        format_month("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
    ).agg(
        count("*").alias("active_customers"), sum_or_zero("spent").alias("order_total")
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "order_total",
    )


def linked_accounts(customers: DataFrame) -> DataFrame:
    """Cluster accounts by shared email or phone, labelling each with its cluster's minimum id and size.

    Emails are matched ignoring surrounding whitespace and case, and phones on digits only. A
    placeholder value shared by many accounts links them all into one very large cluster.
    """
    contacts = customers.withColumns(
        {"email": normalise_text("email"), "phone": extract_digits("phone")}
    )
    return cluster_by_shared_values(contacts, "customer_id", ["email", "phone"])


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first-order month."""
    return compute_cohort_retention(Feeds(spark, source).current(ORDERS))


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into connected components linked by shared email addresses or phone numbers."""
    return linked_accounts(Feeds(spark, source).current(CUSTOMERS))
