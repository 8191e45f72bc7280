"""Size-balanced sharding by range partitioning, with bounds drawn from a size-weighted sample.

The key space is partitioned into many more ranges than shards. Actual range sizes are then
measured, and oversized ranges are resampled and split, within a single key if necessary. Each shard
consists of consecutive ranges. A range fits in a small task, so a shard can be numbered and written
without moving it to one partition. All per-row work uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.rows import (
    as_column,
    collection_literal,
    materialize_with_salt,
    get_unused_column_name,
)
from tillhouse.session import get_shuffle_partitions

_RANGES_PER_SHARD = 128
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 8
# Split a range if its weight, excluding its largest record, exceeds this multiple of the target.
_MAX_RANGE_SKEW_FACTOR = 2.5
# A key is not split across shards as long as it takes up at most this fraction of a shard.
_MAX_UNSPLIT_KEY_FRACTION = 0.04


class SortPosition(NamedTuple):
    """A position in (key, ticket) order. A null ticket sorts before all records of the key."""

    key: int | str | None
    ticket: int | None = None


@dataclass(frozen=True)
class RangeBounds:
    """Range boundaries in ascending order. Each position starts a new range."""

    positions: list[SortPosition]
    data_type: str

    def range_of(self, position: Column) -> Column:
        """Return the range index (the number of bounds <= ``position``) using binary search."""
        bounds = collection_literal(
            [position._asdict() for position in self.positions], self.data_type
        )
        strides = [1 << bit for bit in range(len(self.positions).bit_length())]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(bounds, index + stride - 1) <= position
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(
            collection_literal(strides[::-1], "array<int>"), lit(0), advance
        )

    def plus(self, new_positions: Iterable[SortPosition]) -> RangeBounds:
        """Return these bounds merged with ``new_positions``, sorted nulls first to match Spark."""
        merged = {*self.positions, *new_positions}
        ordered = sorted(
            merged, key=lambda position: [(v is not None, v) for v in position]
        )
        return RangeBounds(ordered, self.data_type)

    def key_starts(self) -> list[int]:
        """Map each range to the nearest range at or before it that starts on a key boundary."""
        starts = [0]
        for range_index, position in enumerate(self.positions, 1):
            starts.append(range_index if position.ticket is None else starts[-1])
        return starts


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column | str,
    size: Column | str,
    record_id: str = "doc_id",
    payload: Column | str | None = None,
) -> DataFrame:
    """Return each row's id and ``size`` with its zero-based ``shard`` and ``slot``.

    Shards and their contiguous slots are ordered by ``key`` (integer or string), nulls first.
    Shard sizes differ by a few percent or by individual large records. Rows with the same key share
    a shard unless they make up a significant fraction of one. Null sizes and sizes below 1 count
    as 1. Duplicate rows and rows with a null id each get their own slot, and empty input yields
    empty output. If given, ``payload`` is passed through under that name; other columns are dropped.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    payload_cols = {} if payload is None else {"payload": as_column(payload)}
    projected_df = df.select(
        col(record_id).alias("id"),
        as_column(key).alias("key"),
        greatest(as_column(size).cast("long"), lit(1)).alias("size"),
        *[column.alias(name) for name, column in payload_cols.items()],
    )
    salted_df = materialize_with_salt(projected_df, "sizes").withColumn(
        "position", struct("key", "ticket")
    )
    num_ranges = max(
        _RANGES_PER_SHARD * num_shards, _RANGES_PER_TASK * get_shuffle_partitions(df)
    )
    bounds, range_stats = compute_range_bounds(salted_df, num_ranges)

    bucketed_df = salted_df.withColumn("range", bounds.range_of(col("position")))
    range_start = collection_literal(
        _assign_ranges_to_shards(range_stats, bounds, num_shards), "array<array<long>>"
    )[col("range")]
    row_offset = (
        row_number().over(Window.partitionBy("range").orderBy("key", "ticket", "size"))
        - 1
    )
    return bucketed_df.select(
        col("id").alias(record_id),
        "size",
        range_start[0].cast("int").alias("shard"),
        (range_start[1] + row_offset).alias("slot"),
        *payload_cols,
    )


def write_shards(
    df: DataFrame,
    output_path: str,
    num_shards: int,
    *,
    key: Column | str,
    size: Column | str,
    record_id: str = "doc_id",
) -> None:
    """Write the rows and their ``slot`` to a new Parquet directory partitioned by ``shard``.

    Underscores are appended to either column name if it collides with an input column.
    """
    sharded_df = assign_shards(
        df, num_shards, key=key, size=size, record_id=record_id, payload=struct("*")
    )
    shard_col = get_unused_column_name(df, "shard")
    slot_col = get_unused_column_name(df, "slot")
    output_df = sharded_df.select(
        "payload.*", col("shard").alias(shard_col), col("slot").alias(slot_col)
    )
    output_df.sortWithinPartitions(shard_col, slot_col).write.partitionBy(
        shard_col
    ).parquet(output_path)


def compute_range_bounds(
    df: DataFrame, num_ranges: int
) -> tuple[RangeBounds, list[Row]]:
    """Compute bounds that split a materialized DataFrame into about ``num_ranges`` ranges.

    Return the bounds together with statistics for each non-empty range.
    """
    bounds = RangeBounds([], f"array<{df.schema['position'].dataType.simpleString()}>")
    (mean_size,) = df.agg(avg("size")).first()
    # Apply a minimum weight so that millions of tiny records don't end up in a single range.
    weighted_df = df.withColumn(
        "weight", greatest("size", lit(int(mean_size or 0) // 4))
    )
    range_stats = _collect_range_stats(weighted_df, bounds)
    target_weight = sum(row["weight"] for row in range_stats) / num_ranges
    iteration = 0
    while oversized_ranges := [
        row["range"] for row in range_stats if _is_oversized(row, target_weight)
    ]:
        bucketed_df = weighted_df.withColumn("range", bounds.range_of(col("position")))
        sample_df = _weighted_sample(
            bucketed_df, target_weight / _SAMPLES_PER_RANGE, seed=iteration
        )
        oversized_sample_df = sample_df.filter(
            array_contains(
                collection_literal(oversized_ranges, "array<int>"), col("range")
            )
        )
        refined_bounds = bounds.plus(
            _compute_weighted_quantiles(
                oversized_sample_df, target_weight, divide_keys=iteration > 0
            )
        )
        if iteration and refined_bounds == bounds:
            break
        bounds, range_stats, iteration = (
            refined_bounds,
            _collect_range_stats(weighted_df, refined_bounds),
            iteration + 1,
        )
    return bounds, range_stats


def _collect_range_stats(df: DataFrame, bounds: RangeBounds) -> list[Row]:
    by_range = df.groupBy(bounds.range_of(col("position")).alias("range"))
    stats_df = by_range.agg(
        count("*").alias("records"),
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("weight").alias("largest"),
    )
    return sorted(stats_df.collect())


def _is_oversized(stats: Row, target_weight: float) -> bool:
    return stats["weight"] - stats["largest"] > _MAX_RANGE_SKEW_FACTOR * target_weight


def _weighted_sample(df: DataFrame, interval: float, seed: int) -> DataFrame:
    """Sample about one record per ``interval`` of weight, raising its weight to at least that."""
    uniform_draw = xxhash64("key", "ticket", lit(seed)) / 2.0**64 + 0.5
    sample_df = df.filter(uniform_draw * interval < col("weight"))
    return sample_df.withColumn("weight", greatest("weight", lit(interval)))


def _compute_weighted_quantiles(
    sample_df: DataFrame, target_weight: float, divide_keys: bool
) -> Iterator[SortPosition]:
    """Yield positions where a range's cumulative weight crosses a multiple of ``target_weight``.

    The collected sample has only a few records per target range, regardless of the input size.
    """
    weights_df = sample_df.groupBy(
        "range", col("key").isNotNull(), "key", "ticket"
    ).sum("weight")
    for _, range_rows in groupby(
        sorted(weights_df.collect()), lambda row: row["range"]
    ):
        cumulative_weight = 0.0
        for *_, key, id_hash, weight in range_rows:
            if (
                cumulative_weight + weight
            ) // target_weight > cumulative_weight // target_weight:
                yield SortPosition(key)
                if divide_keys:
                    yield SortPosition(key, id_hash)
            cumulative_weight += weight


def _assign_ranges_to_shards(
    range_stats: list[Row], bounds: RangeBounds, num_shards: int
) -> list[tuple[int, int] | None]:
    """Return each range's shard and first slot, choosing the shard that contains its midpoint."""
    shard_size = sum(row["size"] for row in range_stats) / num_shards
    key_starts = bounds.key_starts()
    assignments: list[tuple[int, int] | None] = [None] * len(key_starts)
    shard_row_counts = [0] * num_shards
    cumulative_size = 0
    for _, key_ranges in groupby(range_stats, lambda row: key_starts[row["range"]]):
        key_ranges = list(key_ranges)
        size_without_largest = sum(row["size"] for row in key_ranges) - max(
            row["largest"] for row in key_ranges
        )
        keep_together = size_without_largest <= _MAX_UNSPLIT_KEY_FRACTION * shard_size
        for range_group in (
            [key_ranges] if keep_together else [[row] for row in key_ranges]
        ):
            size = sum(row["size"] for row in range_group)
            shard = min(num_shards - 1, int((cumulative_size + size / 2) / shard_size))
            cumulative_size += size
            for row in range_group:
                assignments[row["range"]] = shard, shard_row_counts[shard]
                shard_row_counts[shard] += row["records"]
    return assignments
