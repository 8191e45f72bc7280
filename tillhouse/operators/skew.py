"""Detect hot keys: key values with too many rows for a single task.

Adaptive query execution handles some skewed joins, but not the null-supplying side of an outer
join, joins that reuse an earlier shuffle, or windows. The join and window operators in this
package therefore check for hot keys first. Detection only affects how rows are distributed
across tasks; it never changes the results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tillhouse.frames import ColumnNames, names
from tillhouse.session import HOT_KEY_ROWS, get_shuffle_partitions
from tillhouse.sources.files import input_bytes, is_input_within_limit

# Expected sample count for a key that fills one task, giving a sampling error of about 3%.
_SAMPLES_AT_THRESHOLD = 1000
# Keep salt buckets well below the average partition size, so a few in one task do not cause skew.
_SALT_BUCKETS_PER_PARTITION = 8
# Typical on-disk size of a row.
_STORED_BYTES_PER_ROW = 32
# The ``xxhash64`` of null is the function's seed.
_NULL_KEY_HASH = 42


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for hot keys, indexed by the ``xxhash64`` of the key value."""

    pieces: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds(self, key: Sequence[Column | str]) -> Column:
        """Return whether a row's key is hot."""
        return xxhash64(*key).isin(list(self.pieces))

    def piece_count(self, key: Sequence[Column | str]) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if it is not hot."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_count[count].append(key_hash)
        result = lit(1)
        for count, key_hashes in hashes_by_count.items():
            result = when(xxhash64(*key).isin(key_hashes), count).otherwise(result)
        return result

    def piece(self, key: Sequence[Column | str], spread_by: ColumnNames) -> Column:
        """Return a row's salt bucket, which is deterministic across task retries."""
        return pmod(xxhash64(*names(spread_by)), self.piece_count(key)).cast("int")


def fits_in_one_task(df: DataFrame, num_splits: int = 1) -> bool:
    """Return whether the input, or each of its ``num_splits`` parts, is too small for a hot key."""
    return is_input_within_limit(
        df, num_splits * HOT_KEY_ROWS.of(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def add_null_hot_key(hot: HotKeys, df: DataFrame) -> HotKeys:
    """Mark null as a hot key, since an outer join can leave the key null in any number of rows."""
    if fits_in_one_task(df):
        return hot
    return HotKeys(
        {
            **hot.pieces,
            _NULL_KEY_HASH: _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df),
        }
    )


def find_hot_keys(df: DataFrame, key: ColumnNames) -> HotKeys:
    """Estimate which ``key`` values, including null, exceed the average shuffle partition size."""
    return find_hot_keys_multi(df, [key])[0]


def find_hot_keys_by_column(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, HotKeys]:
    """Find the hot keys of each column in a single scan."""
    return dict(zip(columns, find_hot_keys_multi(df, columns), strict=True))


def find_hot_keys_multi(df: DataFrame, keys: Sequence[ColumnNames]) -> list[HotKeys]:
    """Find the hot values of several keys in a single scan. See :func:`find_hot_keys`.

    The result is bounded: each key has fewer hot values than there are shuffle partitions.
    """
    if not keys or fits_in_one_task(df):
        return [HotKeys() for _ in keys]
    min_rows = HOT_KEY_ROWS.of(df.sparkSession)
    num_partitions = get_shuffle_partitions(df)
    rows_per_task = (input_bytes(df) or 0) / _STORED_BYTES_PER_ROW / num_partitions
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / max(min_rows, rows_per_task))

    # Append a constant as an extra key; its count gives the sample size.
    key_hashes = array(*[xxhash64(*names(key)) for key in keys], lit(0))
    sampled = df.select(*sorted({name for key in keys for name in names(key)})).sample(
        fraction, seed=0
    )
    counts = sampled.select(posexplode(key_hashes)).groupBy("pos", "col").count()
    frequent = counts.filter(col("count") > min_rows * fraction).orderBy(desc("count"))
    top_counts = frequent.limit(len(keys) * num_partitions + 1).collect()

    threshold = max(
        min_rows * fraction, *(count / num_partitions for _, _, count in top_counts), 1
    )
    return [
        HotKeys(
            {
                key_hash: _SALT_BUCKETS_PER_PARTITION
                * 2 ** math.ceil(math.log2(count / threshold))
                for position, key_hash, count in top_counts
                if position == key_index and count > threshold
            }
        )
        for key_index in range(len(keys))
    ]
