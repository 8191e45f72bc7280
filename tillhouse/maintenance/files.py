"""File layout reporting and small-file compaction for large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tillhouse.analytics.lines import SALES_COLUMNS, get_current_lines
from tillhouse.entities import ORDER_ITEMS
from tillhouse.functions.money import cast_to_total
from tillhouse.functions.times import format_month
from tillhouse.operators.layout import (
    compact,
    describe_files,
    describe_layout,
    write_partitioned,
)
from tillhouse.session import materialize, new_scratch_path, get_shuffle_partitions
from tillhouse.sources.feeds import Feeds


def with_order_month(lines: DataFrame) -> DataFrame:
    """Add ``order_month``: the order timestamp as ``yyyy-MM``, or ``unknown`` if it is null."""
    month = coalesce(format_month("order_timestamp"), lit("unknown"))
    return lines.withColumn("order_month", month)


def write_partitioned_by_month(lines: DataFrame, output_path: str) -> DataFrame:
    """Write a compacted copy of stored lines, partitioned by month and sorted by order time."""
    return compact(
        with_order_month(lines), output_path, "order_month", "order_timestamp"
    )


def layout_report(spark: SparkSession, source: str) -> DataFrame:
    """Write the item feed partitioned by arrival month and report file statistics per partition.

    Each small file costs every reader a request, so two or more flag a partition for compaction.
    """
    changes = Feeds(spark, source).changes(ORDER_ITEMS)
    by_month = changes.withColumn("arrival_month", format_month("arrived_at"))
    partitioned = write_partitioned(
        by_month, new_scratch_path(spark, "item-changes"), "arrival_month"
    )
    return describe_layout(partitioned, "arrival_month")


def compact_sales_lines(
    spark: SparkSession, source: str, files_per_task: int = 4
) -> DataFrame:
    """Write the sales lines as many small files, compact them by month, and compare the layouts."""
    lines = get_current_lines(Feeds(spark, source)).select(
        *SALES_COLUMNS, "order_timestamp"
    )
    num_files = files_per_task * get_shuffle_partitions(lines)
    fragmented = materialize(
        lines.repartition(num_files, "order_id", "order_item_id"), "fragments"
    )
    compacted = write_partitioned_by_month(
        fragmented, new_scratch_path(spark, "sales-lines")
    )

    old_files = describe_files(with_order_month(fragmented), "order_month")
    old_file_counts = old_files.groupBy("order_month").count()
    new_files = describe_files(
        compacted,
        "order_month",
        F.sum("line_amount").alias("amount"),
        F.min("order_timestamp").alias("first"),
        F.max("order_timestamp").alias("last"),
    )
    return (
        new_files.join(old_file_counts, "order_month")
        .groupBy("order_month")
        .agg(
            F.sum("rows").alias("row_count"),
            cast_to_total(F.sum("amount")).alias("line_total"),
            F.min("first").alias("first_order_at"),
            F.max("last").alias("last_order_at"),
            F.max("count").alias("files_before"),
            count("*").alias("files_after"),
        )
    )
