"""Backfill many runs at once, to initialize a warehouse or recover from a long outage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    greatest,
    lit,
    make_dt_interval,
)

from tillhouse.entities import ENTITIES, ORDERS, Entity
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.loads import compute_incremental_loads
from tillhouse.operators.scd2 import (
    build_history_from_snapshots,
    with_valid_to_as_string,
)
from tillhouse.plans.replay import Replay
from tillhouse.plans.run import PipelineRun
from tillhouse.plans.warehouse import DIMENSIONS, Warehouse
from tillhouse.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    new_scratch_path,
)
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table

DAILY_RUN_TIME = time(13, 0)


@dataclass(frozen=True)
class ReplayedRun(PipelineRun):
    """A run that reads silver tables as of any batch from stored logs instead of loading them."""

    logs: Mapping[Entity, DataFrame] = field(default_factory=dict)

    def silver(self, entity: Entity) -> DataFrame:
        return self._silver_after(entity, self.batch_no)

    def earlier_silver(self, entity: Entity) -> DataFrame:
        return self._silver_after(entity, self.batch_no - 1)

    def _silver_after(self, entity: Entity, batch_no: int) -> DataFrame:
        replaced_in = col("replaced_in")
        loaded = self.logs[entity].filter(col("loaded_batch") <= batch_no)
        return loaded.filter(replaced_in.isNull() | (replaced_in > batch_no)).drop(
            "replaced_in"
        )


def create_replayed_runs(
    replay: Replay, columns_by_entity: Mapping[Entity, Sequence[str]] | None = None
) -> list[PipelineRun]:
    """Create one run per batch in a new scratch warehouse, for the steps downstream of silver.

    Each loaded row is written once, regardless of the number of runs. ``columns_by_entity`` prunes
    the given tables to the columns those steps need.
    """
    spark = replay.feeds.spark

    def materialize_log(entity: Entity) -> DataFrame:
        log_df = replay.silver_log(entity)
        if columns_by_entity and entity in columns_by_entity:
            log_df = log_df.select(
                *columns_by_entity[entity], "loaded_batch", "replaced_in"
            )
        label = f"{entity.silver_name}-log"
        return materialize(log_df, label, partition_by="loaded_batch", dense=True)

    logs = dict(
        zip(
            replay.loads,
            map_concurrently(spark, replay.loads, materialize_log),
            strict=True,
        )
    )
    warehouse = Warehouse.scratch(spark)
    return [
        ReplayedRun(warehouse, batch_no, replay.feeds, logs=logs)
        for batch_no in replay.batches()
    ]


def store_replay(
    replay: Replay,
    warehouse: Warehouse,
    silver: Iterable[Entity] = (),
    dimensions: Iterable[Entity] = (),
) -> PipelineRun:
    """Write the given silver tables and dimensions as of the last batch.

    These are the tables that depend on earlier runs. The returned run builds all the others.
    """
    batch_no = replay.batches()[-1]

    def write_silver(entity: Entity) -> None:
        warehouse.silver(entity).replace(replay.silver(entity), batch_no)

    def write_dimension(entity: Entity) -> None:
        warehouse.dimension(entity).replace(replay.dimension(entity), batch_no)

    writes = [partial(write_silver, entity) for entity in silver]
    run_concurrently(
        warehouse.spark, writes + [partial(write_dimension, e) for e in dimensions]
    )
    return PipelineRun(
        warehouse, batch_no, replay.feeds, processed_at=replay.processed_at
    )


def backfill(warehouse: Warehouse, source: str) -> PipelineRun:
    """Backfill a new warehouse from all batches received so far.

    Refresh the returned run to complete the backfill; later batches then load incrementally.
    """
    replay = Replay.of(warehouse.spark, source, ENTITIES, all_columns=True)
    return store_replay(replay, warehouse, ENTITIES, DIMENSIONS)


def backfill_orders(
    feeds: Feeds,
    target: Table,
    start_date: date,
    end_date: date,
    run_time: time = DAILY_RUN_TIME,
) -> None:
    """Write the order history that daily runs would have produced, without executing each run.

    Each run sees the changes that arrived by ``run_time`` that day; the first is a full load.
    """
    if end_date < start_date:
        raise ValueError(f"the last day {end_date} is before the first, {start_date}")
    first_run_ts = timestamp_literal(datetime.combine(start_date, run_time))
    last_run_ts = timestamp_literal(datetime.combine(end_date, run_time))
    arrived_at = col("arrived_at")
    day_offset = datediff(arrived_at.cast("date"), lit(start_date))
    is_after_cutoff = arrived_at > first_run_ts + make_dt_interval(day_offset)
    day_no = greatest(day_offset + is_after_cutoff.cast("int"), lit(0))
    changes = (
        feeds.changes(ORDERS)
        .filter(arrived_at <= last_run_ts)
        .withColumn("day_no", day_no)
    )

    loaded = compute_incremental_loads(
        changes, "order_id", "day_no", "updated_timestamp", first_run=0
    ).taken()
    history = build_history_from_snapshots(
        loaded, "order_id", "day_no", "updated_timestamp"
    )
    run_date = date_add(lit(start_date), "day_no").alias("run_date")
    target.replace(history.select(*ORDERS.columns, run_date, "valid_from", "valid_to"))


def daily_catch_up(
    spark: SparkSession,
    source: str,
    start_date: date = date(2026, 10, 1),
    end_date: date = date(2026, 10, 31),
) -> DataFrame:
    """Backfill a range of daily runs and return each order version with the date it was loaded.

    A single run after an outage would see only each order's latest state and miss intermediate ones.
    """
    dimension = Table(spark, new_scratch_path(spark, "daily-orders"))
    backfill_orders(Feeds(spark, source), dimension, start_date, end_date)
    return with_valid_to_as_string(dimension.read()).select(
        "order_id", "run_date", "order_status", "total_amount", "valid_from", "valid_to"
    )
