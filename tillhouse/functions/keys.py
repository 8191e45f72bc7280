"""Expressions for dimension surrogate keys and row hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

# Unknown member key, used for fact rows with no matching dimension version.
UNKNOWN = "UNKNOWN"
# Delimiter between the parts of a surrogate key before hashing.
KEY_SEPARATOR = "||"

_DIGEST_BYTES = 16


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the concatenated columns, skipping nulls and their separators."""
    return md5(
        concat_ws(KEY_SEPARATOR, *[col(name).cast("string") for name in columns])
    )


def hash_row(fields: Sequence[StructField]) -> list[Column]:
    """Return grouping columns that identify duplicates without shuffling full rows.

    The row hash is SHA-256 truncated to 128 bits. Its input is unambiguous: strings are
    length-prefixed and only null is encoded as empty. Columns whose types have no exact string
    encoding are returned unchanged after the hash.
    """
    encoded_cols, passthrough_cols = [], []
    for field in fields:
        value = col(f"`{field.name}`")
        if field.dataType == StringType():
            encoded_cols.append(
                concat(octet_length(value).cast("string"), lit(":"), value)
            )
        elif isinstance(field.dataType, IntegralType | DecimalType | TimestampNTZType):
            encoded_cols.append(value.cast("string"))
        else:
            passthrough_cols.append(value)
    hash_input = concat_ws("|", *[coalesce(part, lit("")) for part in encoded_cols])
    return [
        unhex(substring(sha2(hash_input, 256), 1, 2 * _DIGEST_BYTES)).alias("_digest"),
        *passthrough_cols,
    ]


def key_or_unknown(key: str) -> Column:
    """Return the looked-up key, or the unknown member key if the lookup found no match."""
    return coalesce(key, lit(UNKNOWN))


def attribute_or_unknown(key: str, attribute: str) -> Column:
    """Return the dimension attribute, even if null, or ``UNKNOWN`` if no version matched."""
    return when(col(key).isNull(), UNKNOWN).otherwise(col(attribute))
