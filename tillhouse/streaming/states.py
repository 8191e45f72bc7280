"""Streams that incrementally maintain a table's current state or history from CDC feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.entities import CUSTOMERS, ENTITIES, Entity
from tillhouse.frames import union_all
from tillhouse.ingest.bronze import read_live_rows, merge_changes
from tillhouse.operators.changes import is_delete, get_latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_next
from tillhouse.operators.scd2 import derive_valid_to, with_valid_to_as_string
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans.models import derive_surrogate_key
from tillhouse.session import map_concurrently, materialize
from tillhouse.sources.tables import Table
from tillhouse.streaming.journal import Journal
from tillhouse.streaming.triggered import StreamFolders, feed_stream, play_feeds

_TRACKED_COLUMNS = ("email", "city", "province", "country", "is_active")


def ingest_landed_changes(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Merge all six CDC feeds into their bronze tables in one triggered run.

    Returns the ID and latest change of every live row after the merge.
    """

    def ingest_entity(entity: Entity) -> DataFrame:
        bronze_table = Table(spark, f"{folders.target}/{entity.name}")
        changes = feed_stream(spark, folders.landing, entity)
        journal = Journal(f"{folders.checkpoint}/{entity.name}", {"changes": changes})
        journal.catch_up()
        for run_id in journal.pending(bronze_table):
            merge_changes(
                bronze_table, journal.arrived("changes", run_id), entity.key, run_id
            )
        return read_live_rows(bronze_table).select(
            lit(entity.name).alias("table_name"),
            col(entity.key).alias("row_id"),
            "change_seq",
            "updated_timestamp",
            "is_active",
        )

    return union_all(map_concurrently(spark, ENTITIES, ingest_entity))


def keep_customer_history(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Update the SCD2 history in one triggered run, with one version per customer and update timestamp.

    A late or backdated change splits the validity interval it falls into, regardless of age.
    """
    history_table = Table(spark, f"{folders.target}/customer_history")
    versions = (
        feed_stream(spark, folders.landing, CUSTOMERS)
        .filter(~is_delete() & col("updated_timestamp").isNotNull())
        .select(
            "customer_id",
            col("updated_timestamp").alias("valid_from"),
            derive_surrogate_key(CUSTOMERS).alias("customer_sk"),
            *_TRACKED_COLUMNS,
            "change_seq",
        )
    )
    journal = Journal(folders.checkpoint, {"versions": versions})
    journal.catch_up()
    for run_id in journal.pending(history_table):
        history_table.merge(
            journal.arrived("versions", run_id), "customer_id", run_id, _merge_history
        )
    history_df = history_table.read().select(
        "customer_id", "valid_from", "valid_to", "customer_sk", *_TRACKED_COLUMNS
    )
    return with_valid_to_as_string(history_df)


def cdc_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream all six CDC feeds into bronze, with a restart, and return the live rows."""
    return play_feeds(spark, source, ENTITIES, ingest_landed_changes)


def stream_customer_history(spark: SparkSession, source: str) -> DataFrame:
    """Stream the customer feed, with a restart, into an SCD2 history of every timestamped version."""
    return play_feeds(spark, source, [CUSTOMERS], keep_customer_history)


def _merge_history(
    history: DataFrame | None, arrived: DataFrame, key: str
) -> DataFrame:
    """Merge new versions into the affected customers' history, leaving all other rows unchanged."""
    if history is None:
        return _build_validity_intervals(arrived, key)
    changed_keys = materialize(arrived.select(key).distinct(), "changed-customers")
    hot_keys = find_hot_keys(history, key)
    join_history = partial(
        lookup, history, changed_keys, key, spread_by="valid_from", hot=hot_keys
    )
    affected_versions = (
        join_history(how="left_semi").drop("valid_to").unionByName(arrived)
    )
    return join_history(how="left_anti").unionByName(
        _build_validity_intervals(affected_versions, key)
    )


def _build_validity_intervals(changes: DataFrame, key: str) -> DataFrame:
    """Keep the latest change per key and `valid_from`, ending each version where the next starts."""
    versions = get_latest_per_key(changes, [key, "valid_from"], "change_seq")
    versions_with_next = with_next(
        versions, key, "valid_from", "valid_from", find_hot_keys(changes, key)
    )
    return versions_with_next.withColumn(
        "valid_to", derive_valid_to("next_valid_from")
    ).drop("next_valid_from")
