"""Exact column statistics for entire tables, computed in one shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, length, trim, when
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.entities import ENTITIES, TEXT, Entity
from tillhouse.frames import create_literal_df, union_all
from tillhouse.sources.feeds import Feeds

# All values are unpivoted into one DataFrame with a value column per type. Casting them to strings
# would cost more than counting them.
_VALUE_COLUMN_BY_TYPE = {
    LongType: "number",
    IntegerType: "number",
    DecimalType: "amount",
    TimestampNTZType: "time",
    StringType: "text",
}
_VALUE_COLUMN_TYPES = {
    "number": "bigint",
    "amount": "decimal(18,2)",
    "time": "timestamp_ntz",
    "text": "string",
}


def profile_columns(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count and max length for text.

    Primary keys are assumed to be unique, so their distinct count is their non-null count.
    """
    columns = [(entity, field) for entity in tables for field in entity.fields]
    column_metadata = create_literal_df(
        next(iter(tables.values())).sparkSession,
        [
            (n, e.name, f.name, f.type == TEXT, f.name == e.key)
            for n, (e, f) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string, is_text boolean, is_key boolean",
    )
    unpivoted = union_all(
        _unpivot_columns(df, entity, columns.index((entity, entity.fields[0])))
        for entity, df in tables.items()
    )
    frequency, text = col("count"), col("text")
    is_null = expr(" AND ".join(f"{name} IS NULL" for name in _VALUE_COLUMN_TYPES))
    profile = (
        unpivoted.groupBy("column_no", *_VALUE_COLUMN_TYPES)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(trim(text) == "", frequency)).alias("blank_count"),
            F.max(length(text)).alias("max_length"),
        )
    )
    non_null_key_count = when(col("is_key"), col("row_count") - col("null_count"))
    return (
        column_metadata.join(profile, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .withColumn("distinct_count", coalesce(non_null_key_count, "distinct_count"))
        .withColumn("blank_count", when(col("is_text"), col("blank_count")))
        .drop("column_no", "is_text", "is_key")
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the six source tables after applying all changes.

    Use this to assess a column's reliability before building a check or a report on it.
    """
    feeds = Feeds(spark, source)
    return profile_columns({entity: feeds.current(entity) for entity in ENTITIES})


def _unpivot_columns(df: DataFrame, entity: Entity, first_column_no: int) -> DataFrame:
    """Unpivot to one row per input row and column, collapsing non-null primary keys to 0."""
    stack_args = []
    for column_no, field in enumerate(entity.fields, start=first_column_no):
        value = f"{field.name} * 0" if field.name == entity.key else field.name
        value_exprs = [
            f"CAST({value if name == _VALUE_COLUMN_BY_TYPE[type(field.type)] else 'NULL'} AS {sql_type})"
            for name, sql_type in _VALUE_COLUMN_TYPES.items()
        ]
        stack_args.append(", ".join([str(column_no), *value_exprs]))
    stacked = df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
    return stacked.toDF("column_no", *_VALUE_COLUMN_TYPES)
