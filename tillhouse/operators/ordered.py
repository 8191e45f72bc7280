"""Skew-aware window operators that do not require all rows of a key to fit in one task.

Non-skewed keys use a regular window. Hot keys are range-partitioned into consecutive slices;
each slice is windowed independently, and values that cross slice boundaries come from a summary
with one row per slice. ``order_by`` is ascending with nulls first, and null keys form a group of
their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tillhouse.frames import ColumnNames, join_null_safe, names
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.session import materialize

_SLICE_COLUMN = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_next(
    rows: DataFrame,
    key: str,
    order_by: ColumnNames,
    column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``next_<column>``, the lead of ``column`` within each key (null in the last row)."""
    transform = partial(_with_offset_value, column, f"next_{column}", 1)
    return _apply_ordered_window(rows, key, names(order_by), hot, transform)


def with_previous(
    rows: DataFrame,
    key: str,
    order_by: ColumnNames,
    column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``previous_<column>``, the lag of ``column`` within each key (null in the first row)."""
    transform = partial(_with_offset_value, column, f"previous_{column}", -1)
    return _apply_ordered_window(rows, key, names(order_by), hot, transform)


def with_running_total(
    rows: DataFrame,
    key: str,
    order_by: ColumnNames,
    column: str,
    hot: HotKeys | None = None,
    sliced_by: ColumnNames = (),
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum of a non-null column within each key.

    ``sliced_by`` names columns that already partition each key into consecutive slices, ascending
    and few enough to broadcast. This avoids sampling, shuffling and materializing to create slices.
    """

    def add_running_total(df: DataFrame, order: _UnslicedWindowOps) -> DataFrame:
        summed = order.sums(df, col(column))
        return summed.withColumnRenamed("_so_far", f"running_{column}").drop("_in_all")

    return _apply_ordered_window(
        rows, key, names(order_by), hot, add_running_total, sliced_by
    )


def with_row_number(
    rows: DataFrame, key: str, order_by: ColumnNames, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    counted = with_running_total(
        rows.withColumn("_one", lit(1)), key, order_by, "_one", hot
    )
    return counted.withColumnRenamed("running__one", "position").drop("_one")


def collapse_runs(
    rows: DataFrame,
    key: str,
    order_by: ColumnNames,
    compare_cols: ColumnNames,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``compare_cols`` to its first row.

    The comparison is null-safe. Adds ``run_length`` and ``next_run``, a struct holding the first
    row of the key's next run (null for the last run).
    """
    columns = rows.columns
    values = struct(*names(compare_cols))

    def collapse(df: DataFrame, order: _UnslicedWindowOps) -> DataFrame:
        numbered = order.neighbour(order.sums(df, lit(1)), "_previous", values, -1)
        run_starts = numbered.filter(~values.eqNullSafe(col("_previous")))
        start = struct("_so_far", struct(*columns).alias("row"))
        end = coalesce("_next._so_far", col("_in_all") + 1)
        return order.neighbour(run_starts, "_next", start, 1).select(
            *columns,
            (end - col("_so_far")).alias("run_length"),
            col("_next.row").alias("next_run"),
        )

    return _apply_ordered_window(rows, key, names(order_by), hot, collapse)


class _UnslicedWindowOps:
    """Window operations for keys that fit in a single task."""

    def __init__(self, key: list[str], order_by: list[str]):
        self.window = Window.partitionBy(*key).orderBy(*order_by)

    def neighbour(
        self, rows: DataFrame, name: str, value: Column, offset: int
    ) -> DataFrame:
        """Add the struct ``value`` from the next row (offset 1) or the previous row (-1)."""
        return rows.withColumn(name, lead(value, offset).over(self.window))

    def sums(self, rows: DataFrame, value: Column) -> DataFrame:
        """Add the running total (``_so_far``) and per-key total (``_in_all``) of ``value``."""
        return rows.withColumns(
            {
                "_so_far": F.sum(value).over(
                    self.window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
                "_in_all": F.sum(value).over(
                    self.window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
        )


class _SlicedWindowOps(_UnslicedWindowOps):
    """Window operations for keys that are partitioned into slices."""

    def __init__(
        self, key: str, order_by: list[str], sliced_by: ColumnNames = _SLICE_COLUMN
    ):
        self.slice_key = [key, *names(sliced_by)]
        self.position = struct(*order_by)
        self.slices = Window.partitionBy(key).orderBy(*names(sliced_by))
        super().__init__(self.slice_key, order_by)

    def neighbour(
        self, rows: DataFrame, name: str, value: Column, offset: int
    ) -> DataFrame:
        boundary_value = (min_by if offset > 0 else max_by)(value, self.position)
        cross_slice_cols = {"_across": lead("_summary", offset).over(self.slices)}
        windowed = super().neighbour(
            self._carry(rows, boundary_value, cross_slice_cols), name, value, offset
        )
        return windowed.withColumn(name, coalesce(name, "_across")).drop(
            *cross_slice_cols
        )

    def sums(self, rows: DataFrame, value: Column) -> DataFrame:
        running_total = F.sum("_summary").over(
            self.slices.rowsBetween(*_CUMULATIVE_FRAME)
        )
        cross_slice_cols = {
            "_earlier_slices": running_total - col("_summary"),
            "_all_slices": F.sum("_summary").over(
                self.slices.rowsBetween(*_UNBOUNDED_FRAME)
            ),
        }
        windowed = super().sums(
            self._carry(rows, F.sum(value), cross_slice_cols), value
        )
        key_totals = {
            "_so_far": col("_so_far") + col("_earlier_slices"),
            "_in_all": col("_all_slices"),
        }
        return windowed.withColumns(key_totals).drop(*cross_slice_cols)

    def _carry(
        self, rows: DataFrame, summary: Column, cross_slice_cols: dict[str, Column]
    ) -> DataFrame:
        """Add ``cross_slice_cols`` to each row, computed from one ``_summary`` per slice."""
        summaries = rows.groupBy(*self.slice_key).agg(summary.alias("_summary"))
        # Safe to broadcast: slices and hot keys are both bounded by the shuffle partition count.
        slice_lookup = broadcast(
            summaries.withColumns(cross_slice_cols).drop("_summary")
        )
        return join_null_safe(rows, slice_lookup, self.slice_key, "left")


def _with_offset_value(
    column: str, name: str, offset: int, rows: DataFrame, order: _UnslicedWindowOps
) -> DataFrame:
    # Wrap in a struct to distinguish a null value in the adjacent row from a missing row.
    wrapped = order.neighbour(rows, name, struct(column), offset)
    return wrapped.withColumn(name, col(name)[column])


def _apply_ordered_window(
    rows: DataFrame,
    key: str,
    order_by: list[str],
    hot: HotKeys | None,
    transform: Callable[[DataFrame, _UnslicedWindowOps], DataFrame],
    sliced_by: ColumnNames = (),
) -> DataFrame:
    hot = find_hot_keys(rows, key) if hot is None else hot
    unsliced_ops = _UnslicedWindowOps([key], order_by)
    if not hot:
        return transform(rows, unsliced_ops)
    if sliced_by:
        return transform(rows, _SlicedWindowOps(key, order_by, sliced_by))
    is_hot = hot.holds([key])
    partitioned = rows.filter(is_hot).repartitionByRange(
        sum(hot.pieces.values()), key, *order_by
    )
    # Range boundaries can change between evaluations, so materialize the slice assignments.
    sliced = materialize(
        partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
    )
    hot_result = transform(sliced, _SlicedWindowOps(key, order_by)).drop(_SLICE_COLUMN)
    return transform(rows.filter(~is_hot), unsliced_ops).unionByName(hot_result)
