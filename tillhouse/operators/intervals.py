"""Temporal joins against history tables with ``[valid_from, valid_to)`` validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
)

from tillhouse.frames import ColumnNames
from tillhouse.functions.times import epoch_micros
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_total
from tillhouse.operators.skew import HotKeys
from tillhouse.session import SHORT_HISTORY_VERSIONS, materialize

_VALIDITY_COLUMNS = ("valid_from", "valid_to")
# Each level of the time grid has cells 2**4 times as wide as the level below.
_BITS_PER_LEVEL = 4


def valid_at(timestamp: Column) -> Column:
    """Return whether a version is valid at ``timestamp`` (start inclusive, end exclusive)."""
    return (col("valid_from") <= timestamp) & (timestamp < col("valid_to"))


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Sequence[str],
    *,
    spread_by: ColumnNames,
    hot: HotKeys | None = None,
    most_versions: int | None = None,
) -> DataFrame:
    """Add ``columns`` from the version of each row's key that was valid at ``timestamp_col``.

    Unmatched rows get nulls, and overlapping versions produce one row each. Keys with short
    histories are compared against every version; long histories use a range join binned on a
    time grid. ``most_versions`` is a known upper bound on the number of versions per key,
    which can avoid counting them.
    """
    extra_cols = [name for name in _VALIDITY_COLUMNS if name not in columns]
    versions = versions.select(key, *columns, *extra_cols).filter(
        _is_joinable_version(key)
    )
    long_keys = _find_long_histories(versions, key, most_versions)
    if long_keys is None:
        joined = lookup(
            df,
            versions,
            key,
            where=valid_at(col(timestamp_col)),
            spread_by=spread_by,
            hot=hot,
        )
        return joined.drop(*extra_cols)

    with_levels = materialize(
        lookup(df, long_keys, key, spread_by=spread_by, hot=hot), "timed-rows"
    )
    has_short_history = col("_levels").isNull()
    short_histories = lookup(
        versions, long_keys, key, how="left_anti", spread_by=_VALIDITY_COLUMNS
    )
    long_histories = lookup(
        versions, long_keys, key, how="left_semi", spread_by=_VALIDITY_COLUMNS
    )
    short_joined = lookup(
        with_levels.filter(has_short_history),
        short_histories,
        key,
        where=valid_at(col(timestamp_col)),
        spread_by=spread_by,
        hot=hot,
    )
    long_history_rows = with_levels.filter(~has_short_history)
    matches = _join_on_time_grid(long_history_rows, long_histories, key, timestamp_col)
    long_joined = lookup(
        long_history_rows,
        matches,
        [key, timestamp_col],
        spread_by=spread_by,
        strategy="auto",
    )
    return short_joined.unionByName(long_joined).drop("_levels", *extra_cols)


def count_valid_versions(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    timestamp_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``valid_versions``, the number of versions of the row's key valid at ``timestamp_col``.

    Uses a sweep line over interval starts and ends, so overlaps add no extra cost.
    """
    boundaries = array(
        struct(col("valid_from").alias(timestamp_col), lit(1).alias("step")),
        struct(col("valid_to").alias(timestamp_col), lit(-1).alias("step")),
    )
    deltas = (
        versions.filter(_is_joinable_version(key))
        .select(key, inline(boundaries))
        .groupBy(key, timestamp_col)
        .agg(F.sum("step").alias("step"), lit(False).alias("_is_row"))
    )
    probes = df.withColumns({"step": lit(0), "_is_row": lit(True)})
    timeline = probes.unionByName(deltas, allowMissingColumns=True)
    # Break ties on the remaining columns so rows sharing a timestamp can span partitions.
    order_by = [
        timestamp_col,
        "_is_row",
        *[name for name in df.columns if name not in (key, timestamp_col)],
    ]
    counted = with_running_total(timeline, key, order_by, "step", hot)
    return counted.filter("_is_row").select(
        *df.columns, col("running_step").alias("valid_versions")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    spread_by: ColumnNames,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join two histories on ``key`` and return the intersections of their validity intervals.

    ``right`` should have few versions per key. Adjacent intervals do not count as overlapping.
    """
    right_versions = right.filter(_is_joinable_version(key)).withColumnsRenamed(
        {"valid_from": "_other_from", "valid_to": "_other_to"}
    )
    start = greatest("valid_from", "_other_from")
    end = least("valid_to", "_other_to")
    left_versions = left.filter(_is_joinable_version(key))
    overlaps = lookup(
        left_versions,
        right_versions,
        key,
        how="inner",
        where=start < end,
        spread_by=spread_by,
        hot=hot,
    )
    intersections = overlaps.withColumns({"valid_from": start, "valid_to": end})
    return intersections.drop("_other_from", "_other_to")


def _is_joinable_version(key: str) -> Column:
    return col(key).isNotNull() & (col("valid_from") < col("valid_to"))


def _find_long_histories(
    versions: DataFrame, key: str, most_versions: int | None
) -> DataFrame | None:
    """Return keys with long histories and their grid levels (at most 17), or None if none exist."""
    threshold = SHORT_HISTORY_VERSIONS.of(versions.sparkSession)
    if most_versions is not None and most_versions <= threshold:
        return None
    key_stats = versions.groupBy(key).agg(
        count("*").alias("_versions"), collect_set(_level()).alias("_levels")
    )
    long_keys = key_stats.filter(col("_versions") > threshold).drop("_versions")
    return None if long_keys.isEmpty() else materialize(long_keys, "long-histories")


def _join_on_time_grid(
    df: DataFrame, versions: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each distinct key and timestamp in ``df`` to the versions valid at that time.

    Each version is assigned to the finest level with cells at least as wide as its interval, so it
    spans one or two cells, and a cell holds few versions unless they overlap. Each timestamp
    probes one cell per level.
    """
    cell_range = sequence(
        _cell(epoch_micros("valid_from")), _cell(epoch_micros("valid_to") - 1)
    )
    cells = versions.withColumn("_level", _level()).withColumn(
        "_cell", explode(cell_range)
    )
    timestamps = df.select(key, timestamp_col, "_levels").distinct()
    probes = timestamps.select(
        key, timestamp_col, explode("_levels").alias("_level")
    ).withColumn("_cell", _cell(epoch_micros(timestamp_col)))
    cell_key = [key, "_level", "_cell"]
    matches = lookup(
        probes,
        cells,
        cell_key,
        how="inner",
        where=valid_at(col(timestamp_col)),
        spread_by=timestamp_col,
    )
    return matches.drop("_level", "_cell")


def _level() -> Column:
    """Return a version's grid level: the base-2 logarithm of its cell width in microseconds."""
    duration = epoch_micros("valid_to") - epoch_micros("valid_from")
    return (ceil(log2(duration) / _BITS_PER_LEVEL) * _BITS_PER_LEVEL).cast("int")


def _cell(micros: Column) -> Column:
    return call_function("shiftright", micros, col("_level"))
