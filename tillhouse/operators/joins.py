"""Skew-aware equi-joins.

Each join takes ``spread_by``, the columns hashed to salt a hot key (normally the row ID), and
detects hot keys automatically. Pass ``hot`` when they are cheaper to detect upstream.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence
from pyspark.sql.types import IntegralType

from tillhouse.frames import ColumnNames, all_of, names
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.session import BROADCAST_BYTES
from tillhouse.sources.files import is_input_within_limit

JoinStrategy = Literal["auto", "broadcast", "merge"]

_SALT_COLUMN = "_piece"
# Each bitmap row holds a 64-bit word and its index.
_BYTES_PER_WORD = 16


def lookup(
    rows: DataFrame,
    members: DataFrame,
    key: ColumnNames,
    *,
    spread_by: ColumnNames,
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    where: Column | None = None,
    hot: HotKeys | None = None,
    strategy: JoinStrategy = "broadcast",
) -> DataFrame:
    """Join ``rows`` to ``members``, a lookup table with one or a few rows per key.

    Null keys never match, and ``where`` is an additional join condition. The lookup table is
    broadcast if its input files are small; pass ``strategy="auto"`` if it can have far more rows
    than those files. Otherwise hot keys are salted, and only their lookup rows are replicated to
    each salt bucket.
    """
    key = names(key)
    if strategy == "broadcast" and can_broadcast(members):
        return _join(rows, broadcast(members), key, how, where)
    members = with_join_hint(members, strategy)
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return _join(rows, members, key, how, where)
    # Equal values of different types hash differently.
    typed_key = [col(name).try_cast(rows.schema[name].dataType) for name in key]
    salts = explode(sequence(lit(0), hot.piece_count(typed_key) - 1))
    salted = rows.withColumn(_SALT_COLUMN, hot.piece(key, spread_by))
    replicated = members.withColumn(_SALT_COLUMN, salts)
    return _join(salted, replicated, [*key, _SALT_COLUMN], how, where).drop(
        _SALT_COLUMN
    )


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    *,
    spread_by: ColumnNames,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join parents to children (one-to-many). A parent with no children produces one row.

    A parent with a hot key is replicated only to salt buckets that contain its children, since a
    replica in an empty bucket would produce a spurious unmatched row.
    """
    hot = find_hot_keys(children, key) if hot is None else hot
    if not hot:
        return parents.join(children, key, "left")
    salted = children.withColumn(_SALT_COLUMN, hot.piece([key], spread_by))
    # Safe to broadcast: at most one row per salt bucket, bounded by the shuffle partition count.
    nonempty_buckets = broadcast(
        salted.filter(hot.holds([key])).select(key, _SALT_COLUMN).distinct()
    )
    replicated = parents.join(nonempty_buckets, key, "left").fillna({_SALT_COLUMN: 0})
    return replicated.join(salted, [key, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def denormalize(
    base: DataFrame,
    lookups: Iterable[tuple[DataFrame, str]],
    *,
    spread_by: ColumnNames,
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Left-join each ``(lookup_df, key)`` in order. A join key may come from an earlier lookup."""
    joined = base
    for lookup_df, key in lookups:
        hot_keys = (
            hot[key]
            if hot
            else find_hot_keys(base if key in base.columns else joined, key)
        )
        joined = lookup(joined, lookup_df, key, spread_by=spread_by, hot=hot_keys)
    return joined


def split_by_key_bitmap(
    rows: DataFrame, target_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible ``target_keys`` matches and the rest.

    The target keys, including null, are broadcast as a bitmap that wraps around at the broadcast
    size limit. Collisions only add false positives to the first result, so an exact match must
    follow. IDs above the maximum in ``rows``, which includes most new IDs, do not set a bit.
    """
    key_types = {df.schema[key].dataType for df in (rows, target_keys)}
    if all(isinstance(data_type, IntegralType) for data_type in key_types):
        numeric_key = f"coalesce(bigint(`{key}`), 0)"
    elif len(key_types) == 1:
        numeric_key = f"xxhash64(`{key}`)"
    else:
        return rows, rows.limit(0)
    num_words = max(1, BROADCAST_BYTES.of(rows.sparkSession) // _BYTES_PER_WORD)
    word_index = f"pmod({numeric_key} >> 6, {num_words})"
    bit_mask = f"shiftleft(1L, int({numeric_key} & 63))"
    keys_in_range = target_keys.filter(
        expr(numeric_key) <= rows.selectExpr(f"max({numeric_key})").scalar()
    )
    bitmap = keys_in_range.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = rows.join(broadcast(bitmap), expr(f"{word_index} = _word"), "left")
    is_set = expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def can_broadcast(members: DataFrame) -> bool:
    """Return whether a stored table, or a subset of one, is small enough to broadcast."""
    return is_input_within_limit(members, BROADCAST_BYTES.of(members.sparkSession))


def with_join_hint(members: DataFrame, strategy: JoinStrategy) -> DataFrame:
    """Apply a join strategy hint to a stored table or a subset of one.

    ``auto`` lets Spark choose from its size statistics. ``broadcast`` applies only if the
    table's input files are small, and otherwise falls back to ``auto``.
    """
    if strategy == "merge":
        return members.hint("merge")
    if strategy == "broadcast":
        return broadcast(members) if can_broadcast(members) else members
    if strategy == "auto":
        return members
    raise ValueError(f"unknown join strategy {strategy!r}")


def _join(
    left: DataFrame, right: DataFrame, key: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return left.join(right, key, how)
    aliases = {name: f"_member_{name}" for name in key}
    keys_match = all_of(col(name) == col(alias) for name, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), keys_match & where, how).drop(
        *aliases.values()
    )
