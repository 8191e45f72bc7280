"""Validate a DataFrame against the constraints that a relational table enforces on load.

A row's violation is recorded in the ``reason`` column, which is null for valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    struct,
    when,
)

from tillhouse.entities import Entity
from tillhouse.frames import ColumnNames, any_of, names
from tillhouse.operators.checks import find_duplicate_keys
from tillhouse.operators.joins import lookup


def is_valid() -> Column:
    """Return a predicate that matches rows with no recorded violation."""
    return col("reason").isNull()


def get_violation_reason(entity: Entity) -> Column:
    """Return ``length`` if any string is too long, else ``null_key`` for a null key, else null."""
    bounded_fields = [field for field in entity.fields if field.max_length]
    too_long_sql = " OR ".join(
        f"length({field.name}) > {field.max_length}" for field in bounded_fields
    )
    return when(expr(too_long_sql or "false"), "length").when(
        isnull(entity.key), "null_key"
    )


def mark_duplicates(
    rows: DataFrame, key: ColumnNames, *, spread_by: ColumnNames
) -> DataFrame:
    """Set ``reason`` to ``duplicate_key`` on all otherwise valid rows that share a key."""
    duplicate_keys = find_duplicate_keys(rows.filter(is_valid()), key)
    joined = lookup(rows, duplicate_keys, key, spread_by=spread_by)
    duplicate_reason = when(col("row_count").isNotNull(), "duplicate_key")
    return joined.withColumn("reason", coalesce("reason", duplicate_reason)).select(
        *rows.columns
    )


def get_valid_unique_rows(rows: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows that would remain valid after :func:`mark_duplicates`, in a single pass."""
    valid_rows = rows.filter(is_valid()).drop("reason")
    value_cols = [name for name in valid_rows.columns if name not in names(key)]
    grouped = valid_rows.groupBy(*names(key)).agg(
        count("*").alias("_copies"), first(struct(*value_cols)).alias("_row")
    )
    unique_rows = grouped.filter(col("_copies") == 1).select(*names(key), "_row.*")
    return unique_rows.select(*valid_rows.columns)


def count_faults(rows: DataFrame, key: str) -> dict[str, int]:
    """Count rows per violation reason, including those :func:`mark_duplicates` would flag."""
    group_counts = rows.groupBy("reason", when(is_valid(), col(key))).count()
    reason = coalesce("reason", when(col("count") > 1, "duplicate_key")).alias("reason")
    return dict(group_counts.groupBy(reason).agg(F.sum("count")).dropna().collect())


def find_constraint_violations(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return rows that violate the entity's constraints, each with its first ``reason``.

    Input columns may have wider types than the table schema. A value that cannot be cast gets the
    reason ``type``.
    """
    has_cast_failure = any_of(
        col(field.name).isNotNull() & col(field.name).try_cast(field.type).isNull()
        for field in entity.fields
    )
    validated = rows.withColumn(
        "reason", when(has_cast_failure, "type").otherwise(get_violation_reason(entity))
    )
    return mark_duplicates(validated, entity.key, spread_by=entity.columns).filter(
        ~is_valid()
    )
