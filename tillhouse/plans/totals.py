"""Incremental aggregates over the order and item change feeds, maintained with signed deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, when

from tillhouse.entities import ORDER_ITEMS, ORDERS, SALES_ENTITIES
from tillhouse.frames import ColumnNames, names, union_all
from tillhouse.functions.money import cast_to_total, sum_or_zero
from tillhouse.ingest.bronze import merge_changes, get_signed_changes
from tillhouse.ingest.receipts import roll_back_grown_deliveries, record_receipts
from tillhouse.operators.changes import is_delete
from tillhouse.session import new_scratch_path
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table

# Change feed columns required by the ledger.
LEDGER_ORDER_COLUMNS = ("change_seq", "op", "order_id", "customer_id", "total_amount")
LEDGER_ITEM_COLUMNS = ("change_seq", "op", "order_item_id", "order_id", "line_amount")


class OrderLedger:
    """State table with one row per order id, holding its current header and item totals.

    Item changes are applied to the order's totals as deltas, so the order's other items are never
    rescanned. ``has_order`` is true while the header exists, and ``priced_items`` counts the items
    with a non-null amount.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.items = Table(spark, f"{base_path}/last_item_changes")
        self.orders = Table(spark, f"{base_path}/order_ledger")

    def apply(
        self, order_changes: DataFrame, item_changes: DataFrame, version: int
    ) -> None:
        """Merge changes from both feeds, tolerating out-of-order and duplicate records."""
        item_changes = item_changes.select(*LEDGER_ITEM_COLUMNS)
        merge_changes(self.items, item_changes, "order_item_id", version)
        sign, amount = col("sign"), col("line_amount")
        item_deltas = (
            get_signed_changes(self.items, "order_item_id", version)
            .filter(~is_delete() & col("order_id").isNotNull())
            .select(
                "order_id",
                sign.alias("item_count"),
                when(amount.isNotNull(), sign).alias("priced_items"),
                cast_to_total(sign * amount).alias("item_total"),
            )
        )
        headers = order_changes.select(
            *LEDGER_ORDER_COLUMNS, (~is_delete()).alias("has_order")
        )
        entries = headers.drop("op").unionByName(item_deltas, allowMissingColumns=True)
        versioned_entries = entries.withColumn("written_in", lit(version))
        self.orders.merge(versioned_entries, "order_id", version, _merge_ledger_entries)

    def movements(self, version: int) -> DataFrame:
        """Return the ledger rows that a version wrote (``sign`` 1) and replaced (``sign`` -1)."""
        return get_signed_changes(self.orders, "order_id", version)


def update_customer_sales(totals: Table, ledger: OrderLedger, version: int) -> None:
    """Merge the deltas from one ledger version into the per-customer totals.

    Each row also stores its latest delta, with the version that produced it in ``batch_no``.
    """
    sign = col("sign")
    line_count = greatest("item_count", lit(1))
    count_change = F.sum(sign * line_count)
    sales_change = sum_or_zero(sign * col("item_total"))
    deltas = (
        ledger.movements(version)
        .filter("has_order")
        .groupBy(lit(version).alias("batch_no"), "customer_id")
        .agg(
            count_change.alias("order_item_count"),
            sales_change.alias("total_sales"),
            count_change.alias("count_change"),
            sales_change.alias("sales_change"),
        )
        .filter((col("count_change") != 0) | (col("sales_change") != 0))
    )
    totals.merge(deltas, "customer_id", version, _apply_deltas)


def customer_sales_incremental(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update per-customer sales totals batch by batch and return every change to them.

    A rerun on the same ``target`` resumes from the first batch that is new or has gained data.
    """
    feeds = Feeds(spark, source)
    base_path = target or new_scratch_path(spark, "customer-sales")
    ledger = OrderLedger(spark, base_path)
    totals = Table(spark, f"{base_path}/customer_sales")
    batches = feeds.batches(SALES_ENTITIES) or [0]
    tables_by_entity = {ORDERS: ledger.orders, ORDER_ITEMS: ledger.items}
    roll_back_grown_deliveries(feeds, tables_by_entity, [totals])
    for batch_no in batches:
        for entity, table in tables_by_entity.items():
            record_receipts(table, feeds, entity, batch_no)
        in_batch = col("batch_no") == batch_no
        orders, items = (
            feeds.changes(e).filter(in_batch) for e in (ORDERS, ORDER_ITEMS)
        )
        ledger.apply(orders, items, batch_no)
        update_customer_sales(totals, ledger, batch_no)
    return union_all(
        totals.read(batch).filter(col("batch_no") == batch) for batch in batches
    )


def _merge_ledger_entries(
    ledger: DataFrame | None, entries: DataFrame, key: ColumnNames
) -> DataFrame:
    """Keep the latest header and sum the item deltas for each key."""
    combined = entries if ledger is None else ledger.unionByName(entries)
    return combined.groupBy(*names(key)).agg(
        F.max("change_seq").alias("change_seq"),
        *[
            max_by(c, "change_seq").alias(c)
            for c in ("has_order", "customer_id", "total_amount")
        ],
        *[coalesce(F.sum(c), lit(0)).alias(c) for c in ("item_count", "priced_items")],
        sum_or_zero("item_total").alias("item_total"),
        F.max("written_in").alias("written_in"),
    )


def _apply_deltas(
    totals: DataFrame | None, differences: DataFrame, key: ColumnNames
) -> DataFrame:
    if totals is None:
        return differences
    combined = totals.unionByName(differences)
    merged = combined.groupBy(*names(key)).agg(
        F.max("batch_no").alias("batch_no"),
        F.sum("order_item_count").alias("order_item_count"),
        sum_or_zero("total_sales").alias("total_sales"),
        *[max_by(c, "batch_no").alias(c) for c in ("count_change", "sales_change")],
    )
    return merged.select(*differences.columns)
