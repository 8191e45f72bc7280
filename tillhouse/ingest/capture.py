"""Snapshot-based change data capture (CDC) for sources without a change log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.operators.changes import derive_change_log
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table


def read_snapshots(spark: SparkSession, snapshot_dir: str) -> dict[Entity, DataFrame]:
    """Read the six table snapshots written by a CSV load or a database extract."""
    return {
        entity: Table(spark, f"{snapshot_dir}/{entity.name}").read()
        for entity in ENTITIES
    }


def capture_delivery(
    spark: SparkSession, snapshots: Mapping[Entity, DataFrame], source: str
) -> int:
    """Diff snapshots against the ``source`` feeds, append the changes and return the batch number.

    Missing feeds are created. Rerunning completes an interrupted capture. No rows are appended
    if nothing has changed.
    """
    feeds = Feeds(spark, source)
    for entity in ENTITIES:
        files.make_folder(spark, feeds.path(entity.feed_name))
    batch_no = max(feeds.batches(ENTITIES), default=0) + 1
    batch_metadata = {
        "batch_no": lit(batch_no),
        "arrived_at": timestamp_literal(utc_now()),
    }

    def append_changes(entity: Entity) -> None:
        (last_seq,) = feeds.changes(entity).select(F.max("change_seq")).first()
        changes = derive_change_log(
            feeds.current(entity), snapshots[entity], entity.key, last_seq or 0
        )
        feed_rows = changes.withColumns(batch_metadata).to(entity.feed_schema)
        feed_rows.write.parquet(feeds.path(entity.feed_name), mode="append")

    map_concurrently(spark, snapshots, append_changes)
    return batch_no
