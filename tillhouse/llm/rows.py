"""Helpers that protect operators from column name collisions and skew from duplicate ids."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import materialize


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it no longer collides with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map from a single literal, so it is sent to the JVM in one call."""
    return from_json(lit(json.dumps(value)), data_type)


def materialize_with_salt(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow DataFrame and add ``ticket``, a hash that distributes rows evenly.

    The hash depends only on ``id``, except for hot ids that would overload a task. These are salted.
    """
    materialized_df = materialize(
        df.withColumn("serial", monotonically_increasing_id()), purpose
    )
    salt = find_hot_keys(materialized_df, "id").piece(["id"], spread_by="serial")
    return materialized_df.withColumn("ticket", xxhash64("id", salt)).drop("serial")
