"""Initial load of a CSV export into typed raw tables."""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from tillhouse.entities import ENTITIES, TOTAL, Entity
from tillhouse.frames import prepend_literal_columns, create_literal_df, union_all
from tillhouse.operators.constraints import count_faults
from tillhouse.sources import files
from tillhouse.sources.csv import parse_records, read_records
from tillhouse.sources.tables import ViolationCounts, Table


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one exported table. ``faults`` counts invalid records by reason."""

    entity: Entity
    table: Table
    status: Literal["loaded", "failed", "missing", "skipped"]
    faults: ViolationCounts = field(default_factory=dict)


def load_export(
    spark: SparkSession,
    export_dir: str,
    target: str,
    *,
    multiline: bool = False,
    limit_lengths: bool = True,
) -> list[TableLoadResult]:
    """Load the six tables of an export, parent tables first, stopping at the first failure.

    Each table is read from ``<table>.csv``, ``<table>-<part>.csv`` or a directory named
    ``<table>`` or ``table_name=<table>``. Files must have a header. Each table is written
    atomically under ``target``, and a failure doesn't roll back earlier tables. Reruns overwrite
    the tables, so the load is idempotent.

    ``multiline`` allows line breaks inside quoted fields, at the cost of a shuffle.
    """
    entry_names = files.list_names(spark, export_dir)
    results: list[TableLoadResult] = []
    for entity in ENTITIES:
        table = Table(spark, f"{target}/{entity.name}")
        name_pattern = re.compile(rf"(table_name=)?{entity.name}((-.*)?\.csv)?")
        paths = [
            f"{export_dir}/{name}"
            for name in entry_names
            if name_pattern.fullmatch(name)
        ]
        if results and results[-1].status != "loaded":
            results.append(TableLoadResult(entity, table, "skipped"))
        elif not paths:
            results.append(TableLoadResult(entity, table, "missing"))
        else:
            lines = read_records(spark, paths, multiline)
            records = parse_records(
                lines, entity if limit_lengths else _remove_length_limits(entity)
            )
            results.append(_load_table(records, entity, table))
    return results


def audit_load(spark: SparkSession, results: list[TableLoadResult]) -> DataFrame:
    """Return each table's load status, row count, total amount and latest update timestamp."""
    statuses = create_literal_df(
        spark,
        [(r.entity.name, r.status) for r in results],
        "table_name string, status string",
    )
    empty_df = create_literal_df(
        spark, [], "table_name string, amount decimal(12,2), stamp timestamp_ntz"
    )
    loaded_rows = union_all(
        [empty_df, *[_select_audit_columns(r) for r in results if r.status == "loaded"]]
    )
    metrics = loaded_rows.groupBy("table_name").agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("amount_total"),
        F.max("stamp").alias("newest_update"),
    )
    return statuses.join(metrics, "table_name", "left").fillna({"row_count": 0})


def _remove_length_limits(entity: Entity) -> Entity:
    return replace(
        entity, fields=tuple(replace(f, max_length=None) for f in entity.fields)
    )


def _load_table(parsed: DataFrame, entity: Entity, table: Table) -> TableLoadResult:
    records = parsed.select(*entity.columns, "reason")
    violations = table.replace_if_sound(
        records, entity.columns, partial(count_faults, key=entity.key)
    )
    return TableLoadResult(
        entity, table, "failed" if violations else "loaded", violations
    )


def _select_audit_columns(result: TableLoadResult) -> DataFrame:
    """Select a loaded table's update timestamp and amount (its last decimal column, if any)."""
    decimal_cols = [
        column.name
        for column in result.entity.fields
        if isinstance(column.type, DecimalType)
    ]
    amount = col(decimal_cols[-1]) if decimal_cols else lit(None)
    audit_rows = result.table.read().select(
        amount.cast(TOTAL).alias("amount"), col("updated_timestamp").alias("stamp")
    )
    return prepend_literal_columns(audit_rows, table_name=result.entity.name)
