"""Derive, directly from the feeds, the tables that one pipeline run per batch would produce.

History depends on the sequence of runs, so it cannot be derived from the source's final state.
A replay produces the same rows as running each batch in turn, but in a fixed number of passes
regardless of the batch count. Reports and backfills are built on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead

from tillhouse.entities import Entity
from tillhouse.functions.times import utc_now
from tillhouse.operators.loads import IncrementalLoads, compute_incremental_loads
from tillhouse.operators.scd2 import build_history_from_snapshots
from tillhouse.operators.skew import HotKeys
from tillhouse.plans import models
from tillhouse.plans.state import WarehouseState
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import Feeds


@dataclass(frozen=True)
class Replay(WarehouseState):
    """Lazily evaluated silver, dimension and fact tables as of the last batch."""

    feeds: Feeds
    loads: Mapping[Entity, IncrementalLoads]
    processed_at: datetime = field(default_factory=utc_now)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: str,
        entities: Sequence[Entity],
        all_columns: bool = False,
    ) -> Replay:
        """Create a replay of the entities' loads, including undeclared columns if ``all_columns``."""
        feeds = Feeds(spark, source)
        read_changes = feeds.whole_changes if all_columns else feeds.changes

        def compute_loads(entity: Entity) -> IncrementalLoads:
            changes = read_changes(entity)
            hot_keys = feeds.hot_keys(entity, entity.key)
            return compute_incremental_loads(
                changes, entity.key, "batch_no", "updated_timestamp", hot=hot_keys
            )

        return cls(
            feeds,
            dict(
                zip(
                    entities,
                    map_concurrently(spark, entities, compute_loads),
                    strict=True,
                )
            ),
        )

    def batches(self) -> list[int]:
        """Return the batch numbers in ascending order, or ``[0]`` if there are none."""
        return sorted(
            {batch_no for loads in self.loads.values() for batch_no in loads.marks}
        ) or [0]

    def before(self, batch_no: int) -> Replay:
        """Return a replay limited to the batches before ``batch_no``."""
        return replace(
            self, loads={e: loads.before(batch_no) for e, loads in self.loads.items()}
        )

    def silver_log(self, entity: Entity) -> DataFrame:
        """Return every row loaded into silver, with the batch that supersedes it as ``replaced_in``."""
        key_window = Window.partitionBy(entity.key).orderBy("loaded_batch")
        return self._loaded(entity).withColumn(
            "replaced_in", lead("loaded_batch").over(key_window)
        )

    def silver(self, entity: Entity) -> DataFrame:
        return self.silver_log(entity).filter("replaced_in IS NULL").drop("replaced_in")

    def dimension(self, entity: Entity) -> DataFrame:
        snapshots = models.build_snapshot(
            self._loaded(entity), entity, self.processed_at
        )
        effective_column = models.get_effective_time_column(entity)
        history = build_history_from_snapshots(
            snapshots, entity.key, "loaded_batch", effective_column
        )
        return history.drop("loaded_batch")

    def hot_keys(self, entity: Entity, column: str) -> HotKeys:
        return self.feeds.hot_keys(entity, column)

    def most_versions(self) -> int:
        return len(self.batches())

    def _loaded(self, entity: Entity) -> DataFrame:
        loads = self.loads[entity]
        return models.silver_rows(
            loads.taken(), entity, loads.is_first(), col("batch_no"), self.processed_at
        )
