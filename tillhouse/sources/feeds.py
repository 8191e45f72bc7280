"""Readers for the six input change feeds and the auxiliary tables stored alongside them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from itertools import accumulate
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tillhouse.entities import ENTITIES, Entity, foreign_keys
from tillhouse.frames import prepend_literal_columns, union_all
from tillhouse.operators.changes import get_current_rows
from tillhouse.operators.skew import HotKeys, find_hot_keys_by_column


class Delivery(NamedTuple):
    """Row count (including duplicates) and latest arrival time for one batch of one feed."""

    rows: int
    last_arrival: datetime


class Feeds:
    """Reader for a directory with one Parquet dataset per input, e.g. ``order_changes.parquet``.

    Each dataset is a file or a directory. A feed's files are listed once, so all steps of a job
    see the same batches. Batches listed in ``withdrawn`` are excluded.
    """

    def __init__(self, spark: SparkSession, folder: str, withdrawn: Iterable[int] = ()):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.withdrawn = frozenset(withdrawn)
        self._changes: dict[Entity, DataFrame] = {}
        self._whole_changes: dict[Entity, DataFrame] = {}
        self._deliveries: dict[Entity, dict[int, Delivery]] = {}
        self._hot_keys: dict[Entity, dict[str, HotKeys]] = {}
        self._locks = {entity: Lock() for entity in ENTITIES}

    def without(self, batches: Iterable[int]) -> Feeds:
        """Return these feeds with the given batches excluded."""
        withdrawn = self.withdrawn.union(batches)
        return (
            self
            if withdrawn == self.withdrawn
            else Feeds(self.spark, self.folder, withdrawn)
        )

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an auxiliary table using the schema stored in its files."""
        return self.spark.read.parquet(self.path(name))

    def changes(self, entity: Entity) -> DataFrame:
        """Return an entity's change records in the declared feed schema, including duplicates."""
        if entity not in self._changes:
            self._changes[entity] = self._read(entity, entity.feed_schema)
        return self._changes[entity]

    def whole_changes(self, entity: Entity) -> DataFrame:
        """Return :meth:`changes` with any undeclared columns found by schema merging appended."""
        if entity not in self._whole_changes:
            df = self.changes(entity)
            if self.deliveries(entity):
                merged_df = self.spark.read.parquet(
                    self.path(entity.feed_name), mergeSchema=True
                )
                if extra_fields := [
                    merged_df.schema[name]
                    for name in entity.undeclared(merged_df.columns)
                ]:
                    df = self._read(
                        entity, StructType([*entity.feed_schema, *extra_fields])
                    )
            self._whole_changes[entity] = df
        return self._whole_changes[entity]

    def current(self, entity: Entity) -> DataFrame:
        """Return the current state of the source table after applying all changes."""
        return get_current_rows(self.changes(entity), entity.key).select(
            *entity.columns
        )

    def deliveries(self, entity: Entity) -> dict[int, Delivery]:
        """Return statistics for each batch with rows for the entity, keyed by batch number."""
        self._count_deliveries([entity])
        return self._deliveries[entity]

    def batches(self, entities: Iterable[Entity]) -> list[int]:
        """Return the batch numbers with rows for any of the entities, in ascending order."""
        return list(self.closing_times(entities))

    def closing_times(self, entities: Iterable[Entity]) -> dict[int, datetime]:
        """Map each batch number to the latest arrival time up to and including that batch."""
        entities = list(entities)
        self._count_deliveries(entities)
        arrivals = [
            (n, d.last_arrival)
            for e in entities
            for n, d in self._deliveries[e].items()
        ]
        latest_by_batch = dict(sorted(arrivals))
        return dict(
            zip(latest_by_batch, accumulate(latest_by_batch.values(), max), strict=True)
        )

    def hot_keys(self, entity: Entity, column: str) -> HotKeys:
        """Return the hot keys of a feed's primary or foreign key, which also skew derived tables.

        All of the feed's key columns are profiled in a single scan and the results are cached.
        """
        with self._locks[entity]:
            if entity not in self._hot_keys:
                key_cols = [entity.key, *foreign_keys(entity)]
                self._hot_keys[entity] = find_hot_keys_by_column(
                    self.changes(entity), key_cols
                )
        return self._hot_keys[entity][column]

    def _read(self, entity: Entity, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(entity.feed_name))
        return (
            df.filter(~col("batch_no").isin(*self.withdrawn)) if self.withdrawn else df
        )

    def _arrivals(self, entity: Entity) -> DataFrame:
        return self.changes(entity).select("batch_no", "arrived_at")

    def _count_deliveries(self, entities: list[Entity]) -> None:
        """Compute and cache any missing batch statistics for these entities in a single scan."""
        uncached = {
            entity.name: entity for entity in entities if entity not in self._deliveries
        }
        if not uncached:
            return
        arrivals_df = union_all(
            prepend_literal_columns(self._arrivals(e), feed=n)
            for n, e in uncached.items()
        )
        stats_df = arrivals_df.groupBy("feed", "batch_no").agg(
            count("*"), F.max("arrived_at")
        )
        batch_stats: dict[Entity, dict[int, Delivery]] = {
            entity: {} for entity in uncached.values()
        }
        for name, batch_no, *metrics in stats_df.collect():
            batch_stats[uncached[name]][batch_no] = Delivery(*metrics)
        self._deliveries |= batch_stats
