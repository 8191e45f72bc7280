"""Dump the source tables to CSV files and restore them losslessly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.ingest.initial_load import load_export
from tillhouse.session import map_concurrently
from tillhouse.sources.csv import write_records


def dump_tables(
    spark: SparkSession, tables: Mapping[Entity, DataFrame], dump_dir: str
) -> dict[Entity, int]:
    """Write each table's source columns as CSV to a new subdirectory and return the row counts."""

    def dump_table(entity: Entity) -> int:
        write_records(
            tables[entity].select(*entity.columns), f"{dump_dir}/{entity.name}"
        )
        return tables[entity].count()

    return dict(zip(tables, map_concurrently(spark, tables, dump_table), strict=True))


def restore_tables(
    spark: SparkSession,
    dump_dir: str,
    target: str,
    expected_counts: Mapping[Entity, int],
) -> dict[Entity, DataFrame]:
    """Load a dump of all six tables into ``target``, allowing multiline text of any length.

    Raises ``ValueError`` if a table fails to load or its row count doesn't match
    ``expected_counts``.
    """
    restored = {}
    for result in load_export(
        spark, dump_dir, target, multiline=True, limit_lengths=False
    ):
        name = result.entity.name
        expected = expected_counts[result.entity]
        if result.status != "loaded":
            raise ValueError(
                f"{name} was not restored: {result.status} {dict(result.faults)}"
            )
        restored[result.entity] = result.table.read()
        if (actual := restored[result.entity].count()) != expected:
            raise ValueError(
                f"{name} was dumped with {expected} rows but restored with {actual}"
            )
    return restored
