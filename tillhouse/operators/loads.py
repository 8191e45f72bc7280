"""Compute which change log rows a series of watermark loads would ingest, without running them.

A change can only be loaded by the run it arrives in: a superseded change stays superseded, and a
change behind the watermark stays behind it because the watermark never decreases. The watermarks
depend only on each run's maximum timestamp, so any number of runs costs one shuffle of the log.

Pass ``hot`` if the log's hot keys are already known.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, when

from tillhouse.functions.times import MIN_WATERMARK, lookup_timestamp
from tillhouse.operators.changes import is_delete, get_latest_per_key
from tillhouse.operators.skew import HotKeys, find_hot_keys, fits_in_one_task


def get_latest_changes_per_run(
    changes: DataFrame, key: str, run_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return changes that are the latest for their key as of their own run, including deletes.

    The result has at most one row per key and run, and is partitioned by key.
    """
    hot = find_hot_keys(changes, key) if hot is None else hot
    return _with_latest_flag(changes, key, run_col, hot).filter("_wins").drop("_wins")


@dataclass(frozen=True)
class IncrementalLoads:
    """Each run's latest changes (``winners``) and starting watermark (None for the first run)."""

    winners: DataFrame
    marks: Mapping[int, datetime | None]
    run: str
    stamp: str

    def mark(self) -> Column:
        """Return the starting watermark of a row's run."""
        return lookup_timestamp(self.marks, self.run)

    def is_first(self) -> Column:
        """Return whether a row belongs to the initial load, which has no watermark filter."""
        return col(self.run) == min(self.marks, default=None)

    def is_taken(self) -> Column:
        """Return whether a row of ``winners`` is loaded by its run. Never null."""
        is_newer = coalesce(col(self.stamp) > self.mark(), lit(False))
        return ~is_delete() & (self.is_first() | is_newer)

    def taken(self) -> DataFrame:
        """Return the rows loaded across all runs."""
        return self.winners.filter(self.is_taken())

    def before(self, run_no: int) -> IncrementalLoads:
        """Return a copy restricted to the runs before ``run_no``."""
        watermarks = {
            prior_run: watermark
            for prior_run, watermark in self.marks.items()
            if prior_run < run_no
        }
        return IncrementalLoads(
            self.winners.filter(col(self.run) < run_no),
            watermarks,
            self.run,
            self.stamp,
        )


def compute_incremental_loads(
    changes: DataFrame,
    key: str,
    run_col: str,
    timestamp_col: str,
    *,
    first_run: int | None = None,
    hot: HotKeys | None = None,
) -> IncrementalLoads:
    """Simulate one load per distinct ``run_col``. Pass ``first_run`` if that run may be empty."""
    hot = find_hot_keys(changes, key) if hot is None else hot
    max_timestamps = _get_max_timestamp_per_run(
        changes, key, run_col, timestamp_col, hot
    )
    if first_run is not None:
        max_timestamps.setdefault(first_run, None)
    watermarks, watermark = {}, None
    for run_no in sorted(max_timestamps):
        watermarks[run_no] = watermark
        if watermark is None:
            watermark = max_timestamps[run_no] or MIN_WATERMARK
        elif max_timestamps[run_no] is not None:
            watermark = max(watermark, max_timestamps[run_no])
    return IncrementalLoads(
        get_latest_changes_per_run(changes, key, run_col, hot),
        watermarks,
        run_col,
        timestamp_col,
    )


def _with_latest_flag(
    changes: DataFrame, key: str, run_col: str, hot: HotKeys
) -> DataFrame:
    if hot:
        changes = get_latest_per_key(changes, [key, run_col], "change_seq")
    window = Window.partitionBy(key).orderBy(run_col, desc("change_seq"))
    max_prior_seq = F.max("change_seq").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return changes.withColumn(
        "_wins", coalesce(col("change_seq") > max_prior_seq, lit(True))
    )


def _get_max_timestamp_per_run(
    changes: DataFrame, key: str, run_col: str, timestamp_col: str, hot: HotKeys
) -> dict[int, datetime | None]:
    """Return the maximum timestamp among each run's latest changes, ignoring deletes.

    The change with a run's maximum timestamp is rarely superseded, and checking that only needs
    the changes for its key. The full log is shuffled only if the check fails.
    """
    non_delete_ts = when(~is_delete(), col(timestamp_col))

    def collect_max_timestamps(df: DataFrame) -> dict[int, datetime | None]:
        per_run = _with_latest_flag(df, key, run_col, hot).groupBy(run_col)
        return dict(per_run.agg(F.max(when(col("_wins"), non_delete_ts))).collect())

    if not fits_in_one_task(changes):
        candidates = (
            changes.groupBy(run_col)
            .agg(F.max(non_delete_ts), max_by(key, non_delete_ts))
            .collect()
        )
        confirmed = collect_max_timestamps(
            changes.filter(col(key).isin([id_ for _, _, id_ in candidates]))
        )
        if all(confirmed.get(run_no) == max_ts for run_no, max_ts, _ in candidates):
            return {run_no: max_ts for run_no, max_ts, _ in candidates}
    return collect_max_timestamps(changes)
