"""Load audits: skipped changes, source reconciliation and unresolved dimension keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    make_dt_interval,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.entities import (
    ENTITIES,
    FACT_DIMENSIONS,
    FACT_SOURCES,
    ORDER_ITEMS,
    ORDERS,
    SALES_ENTITIES,
    Entity,
)
from tillhouse.frames import prepend_literal_columns, union_all
from tillhouse.functions.money import cast_to_total, sum_or_zero
from tillhouse.operators.changes import change_type, is_delete
from tillhouse.operators.joins import lookup
from tillhouse.operators.loads import IncrementalLoads
from tillhouse.operators.scd2 import is_open, derive_valid_to
from tillhouse.operators.skew import add_null_hot_key
from tillhouse.plans.backfill import create_replayed_runs
from tillhouse.plans.models import LINE_KEY
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState
from tillhouse.plans.warehouse import DIMENSIONS
from tillhouse.session import map_concurrently


def skipped_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return source changes that silver's high-water mark silently skipped, with the reason."""
    replay = Replay.of(spark, source, ENTITIES)
    skipped = union_all(
        loads.winners.filter(~is_delete() & ~loads.is_taken()).select(
            lit(entity.silver_name).alias("table_name"),
            "batch_no",
            col(entity.key).alias("row_id"),
            "change_seq",
            "updated_timestamp",
            loads.mark().alias("high_water_mark"),
        )
        for entity, loads in replay.loads.items()
    )
    updated_at = col("updated_timestamp")
    reason = (
        when(updated_at.isNull(), "null_stamp")
        .when(updated_at == col("high_water_mark"), "at_mark")
        .otherwise("before_mark")
    )
    return skipped.withColumn("reason", reason)


def silver_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return rows where silver differs from the source: missing, stale or deleted at source."""
    replay = Replay.of(spark, source, ENTITIES)
    drift = (
        when(change_type() == "insert", "missing")
        .when(change_type() == "delete", "deleted_at_source")
        .otherwise("stale")
    )
    return union_all(
        join_silver_to_source(entity, loads, entity.columns)
        .filter(change_type().isNotNull())
        .select(
            lit(entity.silver_name).alias("table_name"),
            col(entity.key).alias("row_id"),
            drift.alias("drift"),
            col("after.updated_timestamp").alias("source_updated_at"),
            col("before.updated_timestamp").alias("silver_updated_at"),
        )
        for entity, loads in replay.loads.items()
    )


def join_silver_to_source(
    entity: Entity, loads: IncrementalLoads, columns: Sequence[str]
) -> DataFrame:
    """Return each id with its silver row (``before``) and source row (``after``), null if absent.

    Silver holds an id's latest loaded change and the source holds its latest change, so one window
    over the changes yields both without a join.
    """
    key_window = Window.partitionBy(entity.key).orderBy("batch_no")
    row = struct(*columns)
    last_loaded = last(when(loads.is_taken(), row), ignorenulls=True)
    row_images = loads.winners.select(
        entity.key,
        last_loaded.over(key_window.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "before"
        ),
        when(~is_delete(), row).alias("after"),
        lead("batch_no").over(key_window).isNull().alias("is_last"),
    )
    return row_images.filter("is_last").drop("is_last")


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile source revenue to fact table revenue, breaking down the difference by cause.

    The amounts of all preceding steps sum to the ``in_fact`` amount. Null amounts count as 0.
    """
    replay = Replay.of(spark, source, SALES_ENTITIES)
    row_images = join_silver_to_source(
        ORDER_ITEMS, replay.loads[ORDER_ITEMS], ["order_id", "line_amount"]
    )
    items = lookup(
        row_images.withColumn("order_id", col("before.order_id")),
        replay.silver(ORDERS).select("order_id", lit(True).alias("has_order")),
        "order_id",
        spread_by="order_item_id",
        hot=add_null_hot_key(replay.hot_keys(ORDER_ITEMS, "order_id"), row_images),
    )
    in_silver, at_source, in_fact = (
        isnotnull(name) for name in ("before", "after", "has_order")
    )
    loaded, actual = (
        zeroifnull(f"{image}.line_amount") for image in ("before", "after")
    )
    steps = {
        "at_source": (at_source, actual),
        "never_loaded": (at_source & ~in_silver, -actual),
        "stale_amount": (at_source & in_silver & (loaded != actual), loaded - actual),
        "deleted_at_source": (in_silver & ~at_source, loaded),
        "without_order": (in_silver & ~in_fact, -loaded),
        "in_fact": (in_fact, loaded),
    }
    totals = [
        struct(
            lit(step_no).alias("step_no"),
            lit(name).alias("step"),
            count_if(condition).alias("items"),
            sum_or_zero(when(condition, amount)).alias("amount"),
        )
        for step_no, (name, (condition, amount)) in enumerate(steps.items(), start=1)
    ]
    return items.select(inline(array(*totals)))


def unknown_member_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the fact row counts and sales that reference the unknown member, by cause."""
    return explain_unknown_keys(Replay.of(spark, source, FACT_SOURCES))


def explain_unknown_keys(state: WarehouseState) -> DataFrame:
    """Group each dimension's unknown keys by the first matching cause, to show who owns the fix.

    ``null_id`` and ``null_order_time`` are missing values in the sale itself, ``no_member`` is an
    id that was never loaded, and ``not_valid_then`` is a member with no version valid at order
    time.
    """
    references = [
        struct(
            lit(entity.singular).alias("dimension"),
            col(entity.key).alias("id"),
            col(entity.surrogate_key).isNull().alias("is_unknown"),
        )
        for entity in FACT_DIMENSIONS
    ]
    unknown_key_totals = (
        state.keyed_lines()
        .select("order_timestamp", "line_amount", inline(array(*references)))
        .filter("is_unknown")
        .groupBy("dimension", "id", col("order_timestamp").isNull().alias("untimed"))
        .agg(count("*").alias("rows"), F.sum("line_amount").alias("amount"))
    )
    ids = {e: state.silver(e).selectExpr(f"{e.key} AS id") for e in FACT_DIMENSIONS}
    members = union_all(
        prepend_literal_columns(df, dimension=e.singular, known=True)
        for e, df in ids.items()
    )
    cause = (
        when(col("id").isNull(), "null_id")
        .when(col("known").isNull(), "no_member")
        .when(col("untimed"), "null_order_time")
        .otherwise("not_valid_then")
    )
    return (
        unknown_key_totals.join(members, ["dimension", "id"], "left")
        .groupBy("dimension", cause.alias("cause"))
        .agg(
            F.sum("rows").alias("fact_rows"),
            count_distinct("id").alias("member_ids"),
            cast_to_total(F.sum("amount")).alias("line_total"),
        )
    )


def lookback_recovery(
    spark: SparkSession,
    source: str,
    lookback_hours: Sequence[int] = (0, 1, 24, 168, 720),
) -> DataFrame:
    """Count the skipped changes that each lookback window would recover, per table.

    A 0-hour lookback recovers changes whose timestamp equals the high-water mark. Changes with a
    null timestamp are never recovered.
    """
    lateness = col("high_water_mark") - col("updated_timestamp")
    recovered_count = count_if(
        lateness <= make_dt_interval(hours=col("lookback_hours"))
    )
    return (
        skipped_changes(spark, source)
        .withColumn("lookback_hours", explode(lit(list(lookback_hours))))
        .groupBy("table_name", "lookback_hours")
        .agg(
            count("*").alias("skipped_changes"),
            recovered_count.alias("recovered_changes"),
        )
    )


def layer_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count delivered rows, distinct delivered ids, source rows and silver rows per table.

    Retained deleted rows raise the silver count relative to the source; skipped inserts lower it.
    """
    replay = Replay.of(spark, source, ENTITIES)

    def count_rows(entity: Entity, loads: IncrementalLoads) -> DataFrame:
        ids = loads.winners.groupBy(entity.key).agg(
            max_by(~is_delete(), "batch_no").alias("at_source"),
            bool_or(loads.is_taken()).alias("in_silver"),
        )
        delivered_count = replay.feeds.changes(entity).agg(count("*")).scalar()
        totals = ids.agg(
            count("*").alias("delivered_ids"),
            count_if("at_source").alias("source_rows"),
            count_if("in_silver").alias("silver_rows"),
        )
        table_name = lit(entity.name).alias("table_name")
        return totals.select(table_name, delivered_count.alias("delivered_rows"), "*")

    return union_all(
        count_rows(entity, loads) for entity, loads in replay.loads.items()
    )


def dimension_health(spark: SparkSession, source: str) -> DataFrame:
    """Merge and write the five dimensions run by run, then count their SCD2 violations."""
    runs = create_replayed_runs(
        Replay.of(spark, source, ENTITIES), {ORDER_ITEMS: LINE_KEY}
    )

    def merge_runs_sequentially(entity: Entity) -> None:
        for run in runs:
            run.merge_dimension(
                entity, run.wide_rows(SALES_ENTITIES) if entity == ORDERS else None
            )

    map_concurrently(spark, DIMENSIONS, merge_runs_sequentially)
    return examine_histories(runs[-1])


def examine_histories(state: WarehouseState) -> DataFrame:
    """Count the members, versions and SCD2 violations in every dimension.

    The quality gate only covers customers. ``broken_members`` have a gap, an overlap or not exactly
    one open version. ``undated_members`` have no ``valid_from``, so no sale can ever match them.
    """

    def summarize_members(entity: Entity) -> DataFrame:
        next_start = lead("valid_from").over(
            Window.partitionBy(entity.key).orderBy("valid_from")
        )
        is_contiguous = col("valid_to") == derive_valid_to(next_start)
        versions = state.dimension(entity).withColumn("joins", is_contiguous)
        member_stats = versions.groupBy(entity.key).agg(
            count("*").alias("versions"),
            (count("valid_from") == 0).alias("undated"),
            (~bool_and("joins") | (count_if(is_open()) != 1)).alias("broken"),
        )
        return prepend_literal_columns(
            member_stats.drop(entity.key), dimension=entity.dimension_name
        )

    return (
        union_all(map(summarize_members, DIMENSIONS))
        .groupBy("dimension")
        .agg(
            count("*").alias("members"),
            F.sum("versions").alias("versions"),
            F.max("versions").alias("longest_history"),
            count_if("undated").alias("undated_members"),
            count_if("broken").alias("broken_members"),
        )
    )
