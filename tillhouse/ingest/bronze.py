"""Bronze tables: the source's current state, loaded incrementally from its change feeds.

A bronze table holds the latest change per key. Deletes are kept as tombstones so that an older,
late-arriving change cannot restore a deleted row. ``written_in`` is the version that stored the
change. New source columns are preserved even if they are not in the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tillhouse.entities import ORDERS, Entity
from tillhouse.ingest.receipts import roll_back_grown_deliveries, record_receipts
from tillhouse.operators.changes import apply_changes, is_delete
from tillhouse.session import new_scratch_path
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table


def merge_changes(table: Table, changes: DataFrame, key: str, version: int) -> None:
    """Merge upserts and deletes into a bronze table. Changes may be duplicated or out of order."""
    versioned_changes = changes.drop("batch_no", "arrived_at").withColumn(
        "written_in", lit(version)
    )
    table.merge(versioned_changes, key, version, apply_changes)


def ingest_batch(table: Table, feeds: Feeds, entity: Entity, batch_no: int) -> None:
    """Merge pending batches into a bronze table, up to and including ``batch_no``."""
    record_receipts(table, feeds, entity, batch_no)
    changes = feeds.whole_changes(entity).filter(col("batch_no") <= batch_no)
    last_ingested_batch = table.latest()
    if last_ingested_batch is not None:
        changes = changes.filter(col("batch_no") > last_ingested_batch)
    merge_changes(table, changes, entity.key, batch_no)


def read_live_rows(table: Table, as_of: int | None = None) -> DataFrame:
    """Read a bronze table, excluding tombstones."""
    return table.read(as_of).filter(~is_delete())


def get_signed_changes(table: Table, key: str, version: int) -> DataFrame:
    """Return the rows a version wrote (``sign`` 1) and the rows they replaced (``sign`` -1).

    Summing a measure multiplied by ``sign`` gives the version's net change to that measure.
    """
    written = table.read(version).filter(col("written_in") == version)
    added = written.withColumn("sign", lit(1))
    previous_snapshot = table.read_if_any(version - 1)
    if previous_snapshot is None:
        return added
    replaced = previous_snapshot.join(written.select(key), key, "left_semi")
    return added.unionByName(replaced.withColumn("sign", lit(-1)))


def bronze_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the order feed into a bronze table batch by batch and return the current orders.

    A rerun on the same ``target`` picks up new batches and batches with late-arriving rows.
    """
    feeds = Feeds(spark, source)
    table = Table(spark, target or new_scratch_path(spark, "bronze-orders"))
    roll_back_grown_deliveries(feeds, {ORDERS: table})
    for batch_no in feeds.batches([ORDERS]) or [0]:
        ingest_batch(table, feeds, ORDERS, batch_no)
    return read_live_rows(table).select(*ORDERS.columns, "change_seq")


def latest_order_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's latest row by update timestamp, flagged if it is also the last change.

    Where ``is_last_change`` is false, deduplicating by timestamp keeps the wrong row.
    """
    sort_key = when(~is_delete(), struct("updated_timestamp", "change_seq"))
    latest_row = max_by(struct(*ORDERS.columns, "change_seq"), sort_key)
    latest_per_order = (
        Feeds(spark, source)
        .changes(ORDERS)
        .groupBy("order_id")
        .agg(latest_row.alias("newest"), F.max("change_seq").alias("last_seq"))
    )
    is_last_change = col("newest.change_seq") == col("last_seq")
    return latest_per_order.filter(col("newest").isNotNull()).select(
        "newest.*", is_last_change.alias("is_last_change")
    )
