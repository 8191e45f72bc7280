"""Table repairs: invalid SCD2 histories, unknown keys, full rebuilds and schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from tillhouse.entities import CUSTOMERS, FACT_DIMENSIONS, FACT_SOURCES, Entity
from tillhouse.frames import join_null_safe, union_all
from tillhouse.functions.keys import UNKNOWN, surrogate_key
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.incremental import upsert_evolving
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import collapse_runs
from tillhouse.operators.scd2 import is_open, derive_valid_to, with_valid_to_as_string
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import models
from tillhouse.plans.builds import iter_silver_runs
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import materialize, new_scratch_path
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table


def repair_history(
    history: DataFrame, key: str, version_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Rebuild an SCD2 history from ``valid_from``, removing gaps, overlaps and no-op versions.

    Versions with a null key or ``valid_from`` are dropped, and ties on ``valid_from`` keep the
    highest version id. ``merged_versions`` counts the consecutive identical versions collapsed into
    each row.
    """
    dedup_key = [key, "valid_from"]
    versions = history.select(version_col, key, *attributes, "valid_from").dropna(
        subset=dedup_key
    )
    deduplicated = get_latest_per_key(versions, dedup_key, version_col)
    hot_keys = find_hot_keys(versions, key)
    merged = collapse_runs(deduplicated, key, "valid_from", attributes, hot_keys)
    return merged.select(
        *versions.columns,
        derive_valid_to("next_run.valid_from").alias("valid_to"),
        col("run_length").alias("merged_versions"),
    )


def find_early_arriving_sales(
    fact: DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Find sales with an unknown key that predate their dimension member's first version.

    ``repaired_sk`` is that version's surrogate key. ``fact`` must include ``order_timestamp``.
    """

    def find_for_dimension(entity: Entity, history: DataFrame) -> DataFrame:
        first_versions = history.groupBy(entity.key).agg(
            F.min("valid_from").alias("first_valid_from"),
            min_by(entity.surrogate_key, "valid_from").alias("repaired_sk"),
        )
        unresolved = fact.filter(col(entity.surrogate_key) == UNKNOWN)
        matched = lookup(
            unresolved,
            first_versions,
            entity.key,
            how="inner",
            spread_by=models.LINE_KEY,
        )
        return matched.filter(col("order_timestamp") < col("first_valid_from")).select(
            *models.LINE_KEY,
            lit(entity.singular).alias("dimension"),
            col(entity.key).alias("business_id"),
            "order_timestamp",
            "first_valid_from",
            "repaired_sk",
        )

    return union_all(
        find_for_dimension(entity, history) for entity, history in dimensions.items()
    )


def rekey_fact(fact: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply repaired surrogate keys to the fact. Rows without an unknown key bypass the join."""
    dimensions = [entity.singular for entity in FACT_DIMENSIONS]
    by_line = repairs.groupBy(*models.LINE_KEY)
    new_keys = by_line.pivot("dimension", dimensions).agg(F.max("repaired_sk"))
    key_exprs = {
        e.surrogate_key: coalesce(e.singular, e.surrogate_key) for e in FACT_DIMENSIONS
    }
    fact = fact.select(*models.FACT_COLUMNS)
    is_unknown = models.has_unknown_key()
    rekeyed = join_null_safe(fact.filter(is_unknown), new_keys, models.LINE_KEY, "left")
    return fact.filter(~is_unknown).unionByName(
        rekeyed.withColumns(key_exprs).drop(*dimensions)
    )


def repair_fact(state: WarehouseState, warehouse: Warehouse) -> DataFrame:
    """Rekey early-arriving sales to their member's first version and return the repairs.

    The repaired fact is written to a separate table, ``gold/fact_orders_repaired``, because the
    refresh checks would flag its keys as stale.
    """
    fact = materialize(
        models.fact_rows(state.keyed_lines(), "order_timestamp"), "timed-fact"
    )
    repairs = warehouse.audit("key_repairs")
    repairs.replace(find_early_arriving_sales(fact, state.fact_dimensions()))
    warehouse.table("gold", "fact_orders_repaired").replace(
        rekey_fact(fact, repairs.read())
    )
    return repairs.read()


def history_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the legacy customer history with exactly one version valid at any time."""
    legacy = Feeds(spark, source).table("legacy_customer_versions")
    attributes = ["city", "province", "country", "is_active"]
    repaired = Table(spark, target or new_scratch_path(spark, "repaired-history"))
    repaired.replace(repair_history(legacy, "customer_id", "version_id", attributes))
    return with_valid_to_as_string(repaired.read())


def late_dimension_repair(spark: SparkSession, source: str) -> DataFrame:
    """Rekey sales that predate the first version of their customer, product or store."""
    return repair_fact(Replay.of(spark, source, FACT_SOURCES), Warehouse.scratch(spark))


def inferred_members(spark: SparkSession, source: str) -> DataFrame:
    """Return inferred dimension members for ids that sales reference but no run loaded."""
    return stand_in_members(Replay.of(spark, source, FACT_SOURCES))


def stand_in_members(state: WarehouseState) -> DataFrame:
    """Infer a member for each customer, product or store id in sales that is missing from silver.

    Each member is valid from its first sale, so its sales stay distinguishable instead of mapping
    to the unknown member. Its surrogate key is the one it would get with a null update timestamp.
    """
    foreign_keys = [
        col(entity.key).alias(entity.singular) for entity in FACT_DIMENSIONS
    ]
    member_key = ["dimension", "business_id"]
    referenced_members = (
        state.lines()
        .unpivot(["order_timestamp", "line_amount"], foreign_keys, *member_key)
        .dropna(subset="business_id")
        .groupBy(*member_key)
        .agg(
            F.min("order_timestamp").alias("valid_from"),
            count("*").alias("fact_rows"),
            F.sum("line_amount").alias("line_total"),
        )
    )
    loaded_members = union_all(
        state.silver(entity).select(lit(entity.singular), entity.key).toDF(*member_key)
        for entity in FACT_DIMENSIONS
    )
    missing_members = referenced_members.join(loaded_members, member_key, "left_anti")
    return missing_members.withColumn("surrogate_key", surrogate_key("business_id"))


def silver_rebuild(spark: SparkSession, source: str) -> DataFrame:
    """Run the last customer load as a full rebuild and report the changes the dimension misses.

    A rebuild backdates every row to its creation time, which is never later than the ``valid_from``
    of its open version.
    """
    for run in iter_silver_runs(Feeds(spark, source), CUSTOMERS, rebuild_last=True):
        run.merge_dimension(CUSTOMERS)
    history_summary = (
        run.warehouse.dimension(CUSTOMERS)
        .read()
        .groupBy("customer_id")
        .agg(
            count("*").alias("version_count"),
            F.max(when(is_open(), col("customer_sk"))).alias("open_sk"),
            F.max(when(is_open(), col("valid_from"))).alias("open_valid_from"),
        )
    )
    rebuilt = run.silver(CUSTOMERS).select(
        "customer_id", models.derive_surrogate_key(CUSTOMERS).alias("silver_sk")
    )
    status = (
        when(col("silver_sk").isNull(), "gone")
        .when(col("silver_sk") == col("open_sk"), "in_step")
        .otherwise("change_missed")
    )
    return history_summary.join(rebuilt, "customer_id", "left").withColumn(
        "status", status
    )


def schema_evolving_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the current customers, then upsert an extract that adds two columns and omits one.

    If ``target`` is already loaded, only the extract is merged, as the next table version.
    """
    feeds = Feeds(spark, source)
    customers = Table(spark, target or new_scratch_path(spark, "customers"))
    customers.replace(feeds.current(CUSTOMERS), version=1)
    extract = feeds.table("customer_extract")
    customers.merge(extract, "customer_id", customers.next_version(), upsert_evolving)
    return customers.read()
