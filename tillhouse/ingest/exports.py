"""Validate and reconcile archived CSV exports, stored one line per row in ``csv_records``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest

from tillhouse.entities import EMPLOYEES, ENTITIES, Entity
from tillhouse.frames import prepend_literal_columns, create_literal_df, union_all
from tillhouse.operators.changes import diff_snapshots, get_current_rows
from tillhouse.operators.constraints import (
    is_valid,
    mark_duplicates,
    get_valid_unique_rows,
)
from tillhouse.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    new_scratch_path,
)
from tillhouse.sources.csv import parse_records
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table

_RECORD_COLUMNS = ("record_id", "export_name", "table_name", "file_name", "line_no")


def get_valid_records(archive: DataFrame, entity: Entity) -> DataFrame:
    """Return one table's valid records as typed rows, with ``record_id`` and ``export_name``."""
    parsed = _parse_entity_records(archive, entity).select(
        "record_id", "export_name", *entity.columns, "reason"
    )
    return get_valid_unique_rows(parsed, ["export_name", entity.key])


def validate_and_route_records(archive: DataFrame, target: str) -> Table:
    """Write valid records to ``accepted/<table>`` and the rest to the returned quarantine table."""
    spark = archive.sparkSession

    def validate_records(entity: Entity) -> DataFrame:
        parsed = materialize(
            _parse_entity_records(archive, entity), f"{entity.name}-records"
        )
        return mark_duplicates(
            parsed, ["export_name", entity.key], spread_by="record_id"
        )

    def write_valid_records(entity: Entity, records: DataFrame) -> None:
        valid_records = records.filter(is_valid()).select(
            "record_id", "export_name", *entity.columns
        )
        Table(spark, f"{target}/accepted/{entity.name}").replace(valid_records)

    validated_dfs = map_concurrently(spark, ENTITIES, validate_records)
    quarantine = Table(spark, f"{target}/quarantine")
    all_records = union_all(
        records.select(*_RECORD_COLUMNS, "reason", "line_text")
        for records in validated_dfs
    )
    write_tasks = [
        partial(write_valid_records, *pair)
        for pair in zip(ENTITIES, validated_dfs, strict=True)
    ]
    run_concurrently(
        spark,
        [partial(quarantine.replace, all_records.filter(~is_valid())), *write_tasks],
    )
    return quarantine


def reconcile_tables(
    origin: Mapping[Entity, DataFrame], target: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Compare each origin table with its target by row count, key and content."""
    differences = union_all(
        prepend_literal_columns(
            diff_snapshots(
                origin_df, target[entity], entity.key, entity.columns
            ).select("change_type"),
            table_name=entity.name,
        )
        for entity, origin_df in origin.items()
    )
    insert_count, delete_count, update_count = (
        count_if(col("change_type") == change_type)
        for change_type in ("insert", "delete", "update")
    )
    counts = differences.groupBy("table_name").agg(
        (count("*") - insert_count).alias("origin_rows"),
        (count("*") - delete_count).alias("target_rows"),
        delete_count.alias("only_in_origin"),
        insert_count.alias("only_in_target"),
        update_count.alias("differing_rows"),
    )
    table_names = create_literal_df(
        counts.sparkSession, [(e.name,) for e in origin], "table_name string"
    )
    match_flags = {
        "counts_match": col("origin_rows") == col("target_rows"),
        "identical": greatest("only_in_origin", "only_in_target", "differing_rows")
        == 0,
    }
    return (
        table_names.join(counts, "table_name", "left")
        .fillna(0)
        .withColumns(match_flags)
    )


def csv_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate archived CSV records, store the valid ones and return the quarantined ones."""
    archive = Feeds(spark, source).table("csv_records")
    return validate_and_route_records(
        archive, target or new_scratch_path(spark, "csv-records")
    ).read()


def csv_typed_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return the valid employee records from every export as typed rows."""
    return get_valid_records(Feeds(spark, source).table("csv_records"), EMPLOYEES)


def migration_audit(
    spark: SparkSession,
    source: str,
    export_name: str = "origin",
    migration_batch_no: int = 1,
) -> DataFrame:
    """Reconcile the old database's dump with the new database's state after the migration.

    A missing and an extra row cancel out in the row count, so keys and contents are compared too.
    """
    feeds = Feeds(spark, source)
    dump = feeds.table("csv_records").filter(col("export_name") == export_name)
    is_migrated = col("batch_no") <= migration_batch_no

    def read_dumped_table(entity: Entity) -> DataFrame:
        records = _parse_entity_records(dump, entity).select(*entity.columns, "reason")
        return get_valid_unique_rows(records, entity.key)

    return reconcile_tables(
        dict(
            zip(
                ENTITIES,
                map_concurrently(spark, ENTITIES, read_dumped_table),
                strict=True,
            )
        ),
        {
            e: get_current_rows(feeds.changes(e).filter(is_migrated), e.key)
            for e in ENTITIES
        },
    )


def _parse_entity_records(archive: DataFrame, entity: Entity) -> DataFrame:
    is_entity_record = (col("table_name") == entity.name) & (col("line_no") != 1)
    return parse_records(archive.filter(is_entity_record), entity)
