"""Strict CSV parsing: every record is either parsed to its declared types or rejected with a reason.

Spark's CSV reader tolerates stray quotes, skips blank lines and cannot report which record was
malformed or why. Files are instead read as text lines, which keeps them splittable, and parsed
with built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    inline,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, LongType, TimestampNTZType

from tillhouse.entities import TEXT, Entity, Field
from tillhouse.operators.changes import get_top_n_per_key
from tillhouse.operators.constraints import get_violation_reason
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_total
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import HOT_KEY_ROWS, materialize, get_shuffle_partitions

# A quote still open after this many lines is treated as unterminated, making the record malformed.
MAX_RECORD_LINES = 1000
# Keep line blocks much smaller than a partition, so a few landing in one task do not cause skew.
_BLOCKS_PER_TASK = 8

# A field is either fully quoted, with embedded quotes doubled, or contains no quote or comma.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

# Accepted format per type. A cast alone would also accept padding, exponents and partial dates.
_TYPE_PATTERNS = {
    LongType: r"-?\d++",
    IntegerType: r"-?\d++",
    DecimalType: r"-?\d++(?:\.\d++)?",
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def read_records(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read UTF-8 files with LF or CRLF endings into one ``line_text`` per record, skipping headers.

    With ``multiline``, quoted fields may contain line breaks. Large files are split across tasks
    in both modes. Lines are materialized with their positions, which are not deterministic across
    scans: Spark splits files differently when executors are added or removed.
    """
    lines_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df, "csv-lines", dense=True)
    records_df = (
        _merge_multiline_records(lines_df) if multiline else _drop_headers(lines_df)
    )
    return records_df.select(
        _strip_carriage_return(col("line_text")).alias("line_text")
    )


def write_records(df: DataFrame, output_dir: str) -> None:
    """Write CSV files with headers to a new directory, in the format :func:`parse_records` reads."""
    df.write.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        output_dir,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parse_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Parse ``line_text`` and append the entity's typed columns, matching fields by position.

    ``reason`` is the first failed check among ``layout``, ``type``, ``length`` and ``null_key``,
    or null for a valid record. An empty field becomes null if unquoted and an empty string if
    quoted. Decimals are rounded half away from zero. Whitespace is not trimmed.
    """
    line = col("line_text")
    has_valid_formats = _matches_field_patterns(
        line, [_field_pattern(field) for field in entity.fields]
    )
    has_valid_layout = _matches_field_patterns(
        line, [_FIELD_PATTERN] * len(entity.fields)
    )
    fields = when(has_valid_formats, _split_fields(line))

    raw_exprs = {
        field: f"_fields[{position}]" for position, field in enumerate(entity.fields)
    }
    casts = [
        f"{_parse_field_sql(expr, field)} AS {field.name}"
        for field, expr in raw_exprs.items()
    ]
    out_of_range = " OR ".join(
        f"({field.name} IS NULL AND {expr} != '')"
        for field, expr in raw_exprs.items()
        if field.type != TEXT
    )
    reason = (
        when(
            col("_fields").isNull(), when(has_valid_layout, "type").otherwise("layout")
        )
        .when(F.expr(out_of_range), "type")
        .otherwise(get_violation_reason(entity))
        .alias("reason")
    )
    parsed_df = df.withColumn("_fields", fields).selectExpr("*", *casts)
    # The generator blocks predicate pushdown, so a filter on reason does not re-parse every field.
    return parsed_df.select(*df.columns, inline(array(struct(*entity.columns, reason))))


def _drop_headers(df: DataFrame) -> DataFrame:
    starts_df = (
        df.filter("split_start = 0")
        .groupBy("file")
        .agg(F.min("position").alias("position"))
    )
    headers_df = materialize(starts_df.select("position"), "csv-headers")
    return lookup(df, headers_df, "position", how="left_anti", spread_by="position")


def _merge_multiline_records(df: DataFrame) -> DataFrame:
    """Merge lines into records and drop each file's header.

    A line starts a new record when an even number of quotes precede it in the file.
    """
    order_cols = ["split_start", "position"]
    hot_keys = find_hot_keys(df, "file")
    quote_count = regexp_count("line_text", lit('"'))
    blocks_df = df.withColumns(
        {"quotes": quote_count, "block": _block_index(df) if hot_keys else lit(0)}
    )
    block_cols = ["split_start", "block"]
    quote_totals_df = with_running_total(
        blocks_df, "file", order_cols, "quotes", hot_keys, block_cols
    )
    start_flag = 1 - (col("running_quotes") - col("quotes")) % 2
    flagged_df = quote_totals_df.withColumn("starts", start_flag)
    numbered_df = with_running_total(
        flagged_df, "file", order_cols, "starts", hot_keys, block_cols
    )
    body_df = numbered_df.filter("running_starts > 1")
    record_key = ["file", "running_starts"]
    parts_df = get_top_n_per_key(
        body_df, record_key, order_cols, MAX_RECORD_LINES, "part"
    )
    sorted_parts = sort_array(collect_list(struct("part", "line_text")))
    return parts_df.groupBy(*record_key).agg(
        array_join(sorted_parts["line_text"], "\n").alias("line_text")
    )


def _block_index(df: DataFrame) -> Column:
    """Return each line's block index. Positions are contiguous per split, so division suffices."""
    block_size = df.count() // (_BLOCKS_PER_TASK * get_shuffle_partitions(df))
    return F.expr(
        f"position DIV {max(1, block_size, HOT_KEY_ROWS.of(df.sparkSession))}"
    )


def _strip_carriage_return(line: Column) -> Column:
    """Strip a trailing CR at the byte level, preserving invalid UTF-8 for later validation."""
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def _field_pattern(field: Field) -> str:
    if field.type == TEXT:
        return _FIELD_PATTERN
    pattern = _TYPE_PATTERNS[type(field.type)]
    return f'{pattern}|"{pattern}"|'


def _matches_field_patterns(line: Column, patterns: Sequence[str]) -> Column:
    """Check that the line is valid UTF-8 and has exactly one matching field per pattern."""
    record_pattern = ",".join(f"(?:{pattern})" for pattern in patterns)
    return is_valid_utf8(line) & line.rlike(rf"\A{record_pattern}\z")


def _split_fields(line: Column) -> Column:
    """Split a well-formed line into raw fields, preserving quotes."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def _parse_field_sql(expr: str, field: Field) -> str:
    """Build SQL that unquotes a raw field and casts it to its type, yielding null on failure."""
    unquoted = f"""CASE
        WHEN startswith({expr}, '"') THEN replace(substr({expr}, 2, length({expr}) - 2), '""', '"')
        WHEN {expr} != '' THEN {expr}
    END"""
    return f"try_cast({unquoted} AS {field.type.simpleString()})"
