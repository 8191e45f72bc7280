"""Data quality checks. Each check returns its violating rows, and a report counts them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tillhouse.frames import ColumnNames, any_of, names, create_literal_df, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_next
from tillhouse.operators.scd2 import is_open
from tillhouse.operators.skew import HotKeys


@dataclass(frozen=True)
class Check:
    """A named check and its violations. Only ``error`` severity can fail a quality gate.

    A check that covers several ``columns`` in one pass is reported once per column, and its
    violations identify the column in ``column_name``.
    """

    table_name: str
    check_name: str
    violations: DataFrame
    columns: Sequence[str] = ()
    severity: Literal["error", "warn"] = "error"


def explode_violations(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return each row once per violation condition it matches, named in ``label_col``."""
    labels = array(*[when(condition, name) for name, condition in conditions.items()])
    return df.filter(any_of(conditions.values())).withColumn(
        label_col, explode(array_compact(labels))
    )


def find_null_rows(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.filter(any_of(col(name).isNull() for name in names(columns)))


def find_null_cells(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Return each row once per null value in ``columns``, naming the column in ``column_name``."""
    return explode_violations(
        df, {name: col(name).isNull() for name in names(columns)}, "column_name"
    )


def find_duplicate_keys(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal."""
    key_counts = df.groupBy(*names(key)).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return values that violate a unique constraint. Nulls are ignored."""
    return find_duplicate_keys(df.filter(col(column).isNotNull()), column)


def find_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    *,
    spread_by: ColumnNames,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return rows whose non-null foreign key has no matching parent."""
    non_null_df = child_df.filter(col(key).isNotNull())
    return lookup(
        non_null_df,
        parent_df.select(key),
        key,
        how="left_anti",
        spread_by=spread_by,
        hot=hot,
    )


def find_unbalanced_totals(
    lines: DataFrame, key: ColumnNames, header_col: str, line_col: str
) -> DataFrame:
    """Find keys whose repeated ``header_col`` differs from the sum of ``line_col`` at two decimals.

    Returns ``header_total`` and ``line_total``. A key passes if either is null.
    """
    totals = lines.groupBy(*names(key)).agg(
        F.max(header_col).alias("header_total"), F.sum(line_col).alias("line_total")
    )
    return totals.filter(F.round("header_total", 2) != F.round("line_total", 2))


def find_current_version_violations(
    history: DataFrame, key: str, strict: bool = False
) -> DataFrame:
    """Return keys with multiple open versions and, if ``strict``, also keys with none."""
    version_counts = history.groupBy(key).agg(
        count_if(is_open()).alias("current_versions"), count("*").alias("all_versions")
    )
    current_count = col("current_versions")
    return version_counts.filter(current_count != 1 if strict else current_count > 1)


def find_overlapping_versions(
    history: DataFrame, key: str, tiebreaker_col: str
) -> DataFrame:
    """Return versions that end after the next version starts, with its ``next_valid_from``."""
    versions = with_next(history, key, ["valid_from", tiebreaker_col], "valid_from")
    return versions.filter(col("valid_to") > col("next_valid_from"))


def report(checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and column, with ``failures`` and a status of pass, warn or fail."""
    check_metadata = create_literal_df(
        checks[0].violations.sparkSession,
        [
            (check_no, check.table_name, check.check_name, column, check.severity)
            for check_no, check in enumerate(checks)
            for column in check.columns or [""]
        ],
        "check_no int, table_name string, check_name string, column_name string, severity string",
    )
    violations = union_all(
        check.violations.select(
            lit(check_no).alias("check_no"),
            "column_name" if check.columns else lit("").alias("column_name"),
        )
        for check_no, check in enumerate(checks)
    )
    join_key = ["check_no", "column_name"]
    failures = coalesce("count", lit(0))
    status = (
        when(failures == 0, "pass")
        .when(col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return check_metadata.join(
        violations.groupBy(*join_key).count(), join_key, "left"
    ).select(
        *check_metadata.columns[1:], failures.alias("failures"), status.alias("status")
    )
