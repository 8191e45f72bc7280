"""Small DataFrame helpers used throughout the library."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnNames = str | Sequence[str]


def names(columns: ColumnNames) -> list[str]:
    """Return one or more column names as a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, as a balanced tree to avoid repeated analysis of a deep plan."""
    dfs = list(dfs)
    if len(dfs) <= 2:
        return reduce(DataFrame.unionByName, dfs)
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns, such as the name of the table that the rows describe."""
    return df.select(*[lit(value).alias(name) for name, value in literals.items()], "*")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: ColumnNames, how: str
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, but with null-safe equality on the join keys."""
    right_aliases = {name: f"_right_{name}" for name in names(key)}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
