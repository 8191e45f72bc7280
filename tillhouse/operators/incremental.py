"""Incremental load operators: watermarks, upserts and additive aggregates.

The merge operators take ``(stored, changes, key)``; ``stored`` is None on the initial load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillhouse.frames import ColumnNames, join_null_safe, names
from tillhouse.functions.times import MIN_WATERMARK, timestamp_literal


def high_water_mark(df: DataFrame, timestamp_col: str) -> datetime:
    """Return the maximum timestamp, or ``MIN_WATERMARK`` if there is none."""
    return df.agg(F.max(timestamp_col)).first()[0] or MIN_WATERMARK


def filter_after_watermark(
    source: DataFrame, timestamp_col: str, watermark: datetime
) -> DataFrame:
    """Return rows strictly after the watermark, excluding those with a null timestamp."""
    return source.filter(col(timestamp_col) > timestamp_literal(watermark))


def upsert(stored: DataFrame | None, changes: DataFrame, key: ColumnNames) -> DataFrame:
    """Replace stored rows that match a changed key, insert new rows and keep the rest.

    As in a SQL MERGE, null keys never match. Columns missing from either side are null-filled.
    """
    if stored is None:
        return changes
    unchanged = stored.join(changes.select(*names(key)), names(key), "left_anti")
    return unchanged.select(*stored.columns).unionByName(
        changes, allowMissingColumns=True
    )


def replace_keys(
    stored: DataFrame | None,
    changed_keys: DataFrame,
    key: ColumnNames,
    new_rows: DataFrame,
) -> DataFrame:
    """Replace the rows for ``changed_keys`` with ``new_rows``, deleting keys with no new row.

    Key matching is null-safe.
    """
    if stored is None:
        return new_rows
    unchanged = join_null_safe(
        stored, changed_keys.select(*names(key)), key, "left_anti"
    )
    return unchanged.unionByName(new_rows)


def upsert_evolving(
    stored: DataFrame | None, changes: DataFrame, key: ColumnNames
) -> DataFrame:
    """Upsert with schema evolution, matching columns by name.

    New columns are appended to the schema and are null in unchanged rows. Columns missing from
    ``changes`` keep their stored value.
    """
    if stored is None:
        return changes
    incoming = changes.select(*names(key), struct(*changes.columns).alias("_new"))
    new_row = col("_new")
    merged_columns = {
        name: (
            when(new_row.isNull(), col(name)).otherwise(new_row[name])
            if name in stored.columns
            else new_row[name]
        )
        for name in changes.columns
    }
    return (
        join_null_safe(stored, incoming, key, "full")
        .withColumns(merged_columns)
        .drop("_new")
    )


def add_totals(
    stored: DataFrame | None,
    changes: DataFrame,
    key: ColumnNames,
    greatest: ColumnNames = (),
    gone_at_zero: str | None = None,
) -> DataFrame:
    """Add deltas, one row per key, to the stored totals.

    The ``greatest`` columns are aggregated with max instead of sum. A key is dropped when its
    count in the ``gone_at_zero`` column reaches zero.
    """
    totals = changes
    if stored is not None:
        measures = [
            (F.max if field.name in names(greatest) else F.sum)(field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in stored.schema
            if field.name not in names(key)
        ]
        totals = stored.unionByName(changes).groupBy(*names(key)).agg(*measures)
    return totals if gone_at_zero is None else totals.filter(col(gone_at_zero) != 0)
