"""Helpers for passing Spark columns to Python and NumPy in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.rows import as_column


def map_values(func: Callable, column: Column | str, return_type: str) -> Column:
    """Apply ``func`` to each value, including nulls. ``return_type`` is a DDL type string."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not inline it everywhere it is used.
    return arrow_udf(apply, data_type).asNondeterministic()(column)


def map_texts(func: Callable, text: Column | str, return_type: str) -> Column:
    """Apply :func:`map_values` to a text column, first replacing invalid UTF-8 with U+FFFD."""
    return map_values(
        func, make_valid_utf8(as_column(text).cast("string")), return_type
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), width)
