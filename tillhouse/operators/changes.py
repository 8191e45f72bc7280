"""Change data capture (CDC) operators: apply change logs to table state and diff snapshots.

A change log has a ``change_seq`` column, which orders the changes for a key, and an ``op`` column,
which is ``D`` for a delete. Every other change contains the full new row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.frames import ColumnNames, join_null_safe, names


def is_delete() -> Column:
    """Return a predicate that matches delete operations."""
    return col("op") == "D"


def is_insert() -> Column:
    """Return a predicate that matches insert operations."""
    return col("op") == "I"


def get_top_n_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles few rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*names(key)).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank lowest."""
    descending_order = [desc(name) for name in names(order_by)]
    return get_top_n_per_key(df, key, descending_order, 1, "_rank").drop("_rank")


def get_current_rows(changes: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the latest change per key from a full change log, excluding deleted keys."""
    return get_latest_per_key(changes, key, "change_seq").filter(~is_delete())


def apply_changes(
    state: DataFrame | None, changes: DataFrame, key: ColumnNames
) -> DataFrame:
    """Merge new changes into a state that holds the latest change per key.

    Deletes are retained as tombstones so that a late-arriving older change cannot restore the row.
    If a change is already in the state, the stored copy is kept.
    """
    if state is None:
        return get_latest_per_key(changes, key, "change_seq")
    combined = state.withColumn("_stored", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    return get_latest_per_key(combined, key, ["change_seq", "_stored"]).drop("_stored")


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    key: ColumnNames,
    columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return one row per key in either snapshot, with ``before``, ``after`` and ``change_type``.

    The before and after images are structs of ``columns``, null where the key is absent. With
    ``null_safe``, null keys match each other, at the cost of reshuffling snapshots that are already
    partitioned by key.
    """
    old = before.select(*names(key), struct(*columns).alias("before"))
    new = after.select(*names(key), struct(*columns).alias("after"))
    joined = (
        join_null_safe(old, new, key, "full")
        if null_safe
        else old.join(new, names(key), "full")
    )
    return joined.withColumn("change_type", change_type())


def change_type() -> Column:
    """Classify ``before`` to ``after`` as ``insert``, ``delete`` or ``update``; null if equal."""
    before, after = col("before"), col("after")
    return (
        when(before.eqNullSafe(after), None)
        .when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of columns that differ between ``before`` and ``after``."""
    before, after = col("before"), col("after")
    return concat_ws(",", *[when(~before[c].eqNullSafe(after[c]), c) for c in columns])


def change_feed(
    before: DataFrame, after: DataFrame, key: ColumnNames, columns: Sequence[str]
) -> DataFrame:
    """Return the row-level changes between two snapshots, as ``change_type`` and ``columns``.

    An update produces two rows, ``update_preimage`` and ``update_postimage``.
    """
    change_type_col = col("change_type")

    def build_image(image_col: str, update_label: str) -> Column:
        label = when(change_type_col == "update", update_label).otherwise(
            change_type_col
        )
        return struct(label.alias("change_type"), col(image_col).alias("row"))

    changed = diff_snapshots(before, after, key, columns).filter(
        change_type_col.isNotNull()
    )
    images = array(
        build_image("before", "update_preimage"),
        build_image("after", "update_postimage"),
    )
    non_null_images = changed.select(inline(images)).filter(col("row").isNotNull())
    return non_null_images.select("change_type", "row.*")


def derive_change_log(
    before: DataFrame, after: DataFrame, key: ColumnNames, last_seq: int
) -> DataFrame:
    """Diff two snapshots into a change log, sequenced above ``last_seq`` with possible gaps."""
    value_cols = [name for name in after.columns if name not in names(key)]
    changed = diff_snapshots(before, after, key, value_cols).dropna(
        subset="change_type"
    )
    op = (
        when(col("before").isNull(), "I")
        .when(col("after").isNull(), "D")
        .otherwise("U")
    )
    change_seq = monotonically_increasing_id() + last_seq + 1
    return changed.select(
        change_seq.alias("change_seq"), op.alias("op"), *names(key), "after.*"
    )
