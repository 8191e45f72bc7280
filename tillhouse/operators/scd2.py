"""SCD Type 2 history tables: one row per key and version, valid over ``[valid_from, valid_to)``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from tillhouse.frames import ColumnNames, names
from tillhouse.functions.times import OPEN_END, timestamp_literal, format_timestamp
from tillhouse.operators.intervals import valid_at


def is_open() -> Column:
    """Return whether a row is the current version of its key."""
    return col("valid_to") == timestamp_literal(OPEN_END)


def derive_valid_to(next_start: Column | str) -> Column:
    """Return the next version's start time, or ``OPEN_END`` if there is none."""
    return coalesce(next_start, timestamp_literal(OPEN_END))


def current_versions(history: DataFrame) -> DataFrame:
    """Return the current (open-ended) versions."""
    return history.where(is_open())


def versions_as_of(history: DataFrame, timestamp: datetime | str) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    return history.where(valid_at(timestamp_literal(timestamp)))


def with_valid_to_as_string(history: DataFrame) -> DataFrame:
    """Format ``valid_to`` as a string, since ``OPEN_END`` overflows pandas timestamps."""
    return history.withColumn("valid_to", format_timestamp("valid_to"))


def apply_snapshot(
    history: DataFrame | None, snapshot: DataFrame, key: ColumnNames, effective: str
) -> DataFrame:
    """Merge a snapshot with one row per key into an SCD Type 2 history.

    A new key opens a version at its ``effective`` time, even if that is null. A row effective
    after the current version's start closes that version and opens a new one. Other rows are
    ignored, and keys missing from the snapshot stay open. Closed versions are not shuffled, so
    each window partition has at most two rows.
    """
    start = col("valid_from")
    incoming = snapshot.withColumns(
        {"valid_from": col(effective), "valid_to": timestamp_literal(OPEN_END)}
    )
    if history is None:
        return incoming
    candidates = current_versions(history).unionByName(
        incoming.withColumn("_offered", lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*names(key)).orderBy(asc_nulls_first("_offered"))
    is_first = row_number().over(window) == 1
    incoming_start = lead(start).over(window)
    merged = candidates.withColumns(
        {
            "_kept": is_first | (start > lag(start).over(window)),
            "valid_to": derive_valid_to(when(incoming_start > start, incoming_start)),
        }
    )
    closed = history.where(~is_open())
    return closed.unionByName(merged.where("_kept").drop("_offered", "_kept"))


def build_history_from_snapshots(
    snapshots: DataFrame, key: ColumnNames, run_col: str, effective: str
) -> DataFrame:
    """Build the history in one pass, equivalent to calling :func:`apply_snapshot` for each run.

    ``snapshots`` must have at most one row per key and run, which bounds the window size.
    """
    start = col(effective)
    window = Window.partitionBy(*names(key)).orderBy(run_col)
    prior_runs = window.rowsBetween(Window.unboundedPreceding, -1)
    # No timestamp compares greater than null, so a first version with a null start never closes.
    current_start = when(
        first(start).over(prior_runs).isNotNull(), F.max(start).over(prior_runs)
    )
    is_new_version = (row_number().over(window) == 1) | (start > current_start)
    versions = (
        snapshots.withColumn("_opens", is_new_version).where("_opens").drop("_opens")
    )
    return versions.withColumns(
        {"valid_from": start, "valid_to": derive_valid_to(lead(start).over(window))}
    )
