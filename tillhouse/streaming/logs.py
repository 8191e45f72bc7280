"""Append-only streams: each change is written once and never updated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, ORDERS, STORES
from tillhouse.functions.keys import key_or_unknown
from tillhouse.operators.changes import is_delete
from tillhouse.plans import models
from tillhouse.plans.backfill import store_replay
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.journal import Journal, new_changes
from tillhouse.streaming.triggered import StreamFolders, feed_stream, play_feeds

_LOOKUP_ENTITIES = (CUSTOMERS, STORES)
_FACT_COLUMNS = (
    "change_seq",
    "order_id",
    "customer_id",
    "store_id",
    "order_timestamp",
    "total_amount",
)


def log_order_changes(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Append each available order change to a durable log exactly once, however late it arrives."""
    change_log = Table(spark, f"{folders.target}/order_log")
    journal = Journal(
        folders.checkpoint, {"orders": feed_stream(spark, folders.landing, ORDERS)}
    )
    journal.catch_up()
    for run_id in journal.pending(change_log):
        change_log.append(new_changes(journal.around(run_id)["orders"]), run_id)
    return change_log.read()


def key_order_changes(
    spark: SparkSession, folders: StreamFolders, state: WarehouseState
) -> DataFrame:
    """Enrich available order changes with customer and store surrogate keys as of order time.

    The keys come from the dimensions of ``state``. Later changes never retract a stored row.
    """
    enriched_changes = Table(spark, f"{folders.target}/keyed_order_changes")
    dimensions = {entity: state.dimension(entity) for entity in _LOOKUP_ENTITIES}
    surrogate_keys = [
        key_or_unknown(entity.surrogate_key).alias(entity.surrogate_key)
        for entity in _LOOKUP_ENTITIES
    ]
    changes = feed_stream(spark, folders.landing, ORDERS).filter(~is_delete())
    journal = Journal(
        folders.checkpoint, {"orders": changes.select(*_FACT_COLUMNS, "arrived_at")}
    )
    journal.catch_up()
    for run_id in journal.pending(enriched_changes):
        orders = journal.around(run_id)["orders"]
        enriched_df = models.with_surrogate_keys(
            new_changes(orders), dimensions, state.most_versions(), orders
        )
        enriched_changes.append(
            enriched_df.select(*_FACT_COLUMNS, *surrogate_keys), run_id
        )
    return enriched_changes.read()


def stream_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Stream the order feed, with a restart, into a log that holds each change exactly once."""
    return play_feeds(spark, source, [ORDERS], log_order_changes)


def stream_fact_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Write the customer and store dimensions, then look up keys for the streamed order changes."""
    replay = Replay.of(spark, source, _LOOKUP_ENTITIES)
    state = store_replay(replay, Warehouse.scratch(spark), dimensions=_LOOKUP_ENTITIES)
    return play_feeds(spark, source, [ORDERS], partial(key_order_changes, state=state))
