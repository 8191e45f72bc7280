"""A single pipeline run: the steps that refresh each warehouse table up to a given batch.

Each step reads only stored tables and writes one table. Steps are idempotent: a table that
already has the run's version is skipped, so an interrupted run is resumed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.entities import FACT_SOURCES, ORDERS, Entity
from tillhouse.functions.times import MIN_WATERMARK, utc_now
from tillhouse.ingest.bronze import ingest_batch, read_live_rows
from tillhouse.operators.incremental import (
    high_water_mark,
    filter_after_watermark,
    upsert,
)
from tillhouse.operators.scd2 import apply_snapshot
from tillhouse.operators.skew import HotKeys
from tillhouse.plans import models
from tillhouse.plans.state import StoredState
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineRun(StoredState):
    """A warehouse refresh up to batch ``batch_no`` of ``feeds``.

    With ``rebuild``, silver is fully reloaded while the dimensions are preserved. With
    ``merge_fact``, only changed fact rows are written. The silver tables in ``change_feeds``
    publish their row-level changes. The ``before_write`` hook is called with each table's name
    before it is written, and can abort the run by raising.
    """

    feeds: Feeds
    rebuild: bool = False
    merge_fact: bool = False
    change_feeds: Sequence[Entity] = ()
    processed_at: datetime = field(default_factory=utc_now)
    before_write: Callable[[str], None] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def hot_keys(self, entity: Entity, column: str) -> HotKeys:
        return self.feeds.hot_keys(entity, column)

    def earlier_silver(self, entity: Entity) -> DataFrame | None:
        """Return the silver table as of the previous batch, or None if it did not exist."""
        return self.warehouse.silver(entity).read_if_any(self.batch_no - 1)

    def ingest(self, entity: Entity) -> None:
        """Merge the batch's changes into the bronze table."""
        bronze_table = self.warehouse.bronze(entity)
        if self.is_due(bronze_table):
            ingest_batch(bronze_table, self.feeds, entity, self.batch_no)

    def load_silver(self, entity: Entity, source_df: DataFrame | None = None) -> None:
        """Upsert source rows updated after the silver watermark, or all rows on the initial load.

        Rows are read from bronze unless ``source_df`` supplies those changed since the last load.
        """
        silver_table = self.warehouse.silver(entity)
        if not self.is_due(silver_table):
            return
        watermark = self._mark_to_pass(entity)
        if source_df is None:
            source_df = read_live_rows(self.warehouse.bronze(entity), self.batch_no)
            if watermark is not None:
                source_df = source_df.filter(col("written_in") > silver_table.latest())
            source_df = source_df.drop("written_in")
        incoming_df = (
            source_df
            if watermark is None
            else filter_after_watermark(source_df, "updated_timestamp", watermark)
        )
        silver_df = models.silver_rows(
            incoming_df,
            entity,
            lit(watermark is None),
            lit(self.batch_no),
            self.processed_at,
        )
        if self.rebuild:
            silver_table.replace(silver_df, self.batch_no)
        else:
            silver_table.merge(silver_df, entity.key, self.batch_no, upsert)

    def wide_rows(self, entities: Sequence[Entity] = FACT_SOURCES) -> DataFrame:
        """Join silver tables into the wide table. ``entities`` must include orders and items."""
        silver_tables = {entity: self.silver(entity) for entity in entities}
        return models.build_wide_table(
            silver_tables, self.processed_at, self.hot_sales_keys()
        )

    def build_wide(self) -> None:
        """Rebuild the wide table from the five silver tables."""
        if self.is_due(self.warehouse.wide):
            self.warehouse.wide.replace(self.wide_rows(), self.batch_no)

    def merge_dimension(self, entity: Entity, lines: DataFrame | None = None) -> None:
        """Apply an SCD2 merge of the silver rows loaded since the dimension's last merge.

        Orders are derived from item-level ``lines``, which defaults to the stored wide table.
        """
        dimension = self.warehouse.dimension(entity)
        if not self.is_due(dimension):
            return
        silver_df = self.silver(entity)
        last_merged_batch = dimension.latest()
        if last_merged_batch is not None:
            silver_df = silver_df.filter(col("loaded_batch") > last_merged_batch)
        if entity == ORDERS:
            lines = self.wide() if lines is None else lines
            recent_lines = (
                lines
                if last_merged_batch is None
                else _filter_by_order_timestamps(lines, silver_df)
            )
            snapshot = models.build_order_snapshot(recent_lines, self.processed_at)
        else:
            snapshot = models.build_snapshot(silver_df, entity, self.processed_at).drop(
                "loaded_batch"
            )
        merge_fn = partial(
            apply_snapshot, effective=models.get_effective_time_column(entity)
        )
        dimension.merge(snapshot, entity.key, self.batch_no, merge_fn)

    def build_fact(self) -> None:
        """Rebuild the fact table from the wide table and its three dimensions."""
        if self.is_due(self.warehouse.fact):
            self.warehouse.fact.replace(
                models.fact_rows(self.keyed_wide()), self.batch_no
            )

    def is_due(self, table: Table) -> bool:
        """Return whether this run must still write the table; if so, log and call ``before_write``."""
        if table.has_reached(self.batch_no):
            return False
        log.info("batch %s: writing %s", self.batch_no, table.path)
        if self.before_write:
            self.before_write(table.name)
        return True

    def _mark_to_pass(self, entity: Entity) -> datetime | None:
        """Return the silver table's watermark, or None for a full load (initial load or rebuild)."""
        previous_df = self.earlier_silver(entity)
        if self.rebuild or previous_df is None:
            return None
        watermark = high_water_mark(previous_df, "updated_timestamp")
        if watermark == MIN_WATERMARK and previous_df.isEmpty():
            # Runs before the feed's first batch write an empty table but don't count as loads.
            last_loaded_batch = self.warehouse.silver(entity).latest()
            if (
                self.feeds.changes(entity)
                .filter(col("batch_no") <= last_loaded_batch)
                .isEmpty()
            ):
                return None
        return watermark


def make_parallel_step(
    step: Callable[[PipelineRun, Entity], object], entities: Sequence[Entity]
) -> Callable[[PipelineRun], object]:
    """Return a pipeline step that runs ``step`` concurrently for the given entities."""
    return lambda run: map_concurrently(run.spark, entities, partial(step, run))


def create_runs_for_new_warehouse(
    feeds: Feeds, entities: Iterable[Entity]
) -> list[PipelineRun]:
    """Create one run per batch of the entities' feeds, all targeting one new scratch warehouse.

    Empty feeds get a single run for batch 0, which creates empty tables.
    """
    warehouse = Warehouse.scratch(feeds.spark)
    return [
        PipelineRun(warehouse, batch_no, feeds)
        for batch_no in feeds.batches(entities) or [0]
    ]


def _filter_by_order_timestamps(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter to lines that may belong to ``orders``, by update timestamp to allow predicate pushdown.

    Any other orders that pass the filter are already in the dimension, so merging them is a no-op.
    """
    updated_at = col("order_updated_timestamp")
    return lines.filter(
        updated_at.isNull()
        | (updated_at >= orders.agg(F.min("updated_timestamp")).scalar())
    )
