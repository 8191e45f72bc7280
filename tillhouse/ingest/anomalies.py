"""Detect change log anomalies that cause errors in downstream loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillhouse.entities import ENTITIES, Entity
from tillhouse.frames import prepend_literal_columns, union_all
from tillhouse.operators.changes import is_delete, is_insert
from tillhouse.operators.checks import explode_violations
from tillhouse.operators.ordered import with_previous
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import Feeds


def find_anomalies(changes: DataFrame, key: str) -> DataFrame:
    """Compare each change with the previous one for its key and return one row per ``anomaly``.

    ``no_insert``: the key's log starts with an update or delete. ``revived``: the change follows a
    delete. ``overtook``: it arrived before its predecessor. ``stamp_unchanged`` and
    ``stamp_backdated``: its update timestamp didn't advance, so a high-water mark can miss it.
    """
    change_log = changes.select(
        key, "change_seq", "batch_no", "op", "arrived_at", "updated_timestamp"
    )
    hot_keys = find_hot_keys(changes, key)
    if hot_keys:
        # Deduplicate to avoid skew: all duplicates of a change would land in one slice.
        change_log = change_log.distinct()
    updated_at = when(~is_delete(), col("updated_timestamp"))
    change = struct(
        "change_seq", "arrived_at", is_delete().alias("ends"), updated_at.alias("stamp")
    )
    change_pairs = with_previous(
        change_log.withColumn("change", change), key, "change_seq", "change", hot_keys
    )

    previous = col("previous_change")
    anomaly_conditions = {
        "no_insert": previous.isNull() & ~is_insert(),
        "revived": previous["ends"] & ~is_delete(),
        "overtook": col("arrived_at") < previous["arrived_at"],
        "stamp_unchanged": updated_at == previous["stamp"],
        "stamp_backdated": updated_at < previous["stamp"],
    }
    deduplicated = change_pairs.filter(
        ~col("change_seq").eqNullSafe(previous["change_seq"])
    )
    anomalies = explode_violations(deduplicated, anomaly_conditions, "anomaly")
    return anomalies.select(
        col(key).alias("row_id"), "change_seq", "batch_no", "anomaly"
    )


def change_log_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Report missing inserts, out-of-order changes and non-advancing timestamps in all feeds."""
    feeds = Feeds(spark, source)

    def find_entity_anomalies(entity: Entity) -> DataFrame:
        return prepend_literal_columns(
            find_anomalies(feeds.changes(entity), entity.key), table_name=entity.name
        )

    return union_all(map_concurrently(spark, ENTITIES, find_entity_anomalies))
