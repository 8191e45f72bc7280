"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def cast_to_total(amount: Column) -> Column:
    """Cast to the decimal type of summed order amounts, so nested sums do not widen precision."""
    return amount.cast("decimal(22,2)")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's amounts, treating nulls as 0."""
    return cast_to_total(coalesce(F.sum(amount), lit(0)))


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents for exact arithmetic."""
    return (col(amount) * 100).cast("bigint")
