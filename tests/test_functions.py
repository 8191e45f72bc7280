"""Tests for column expressions, run in a session time zone that observes daylight saving time."""

from __future__ import annotations

from datetime import datetime
from hashlib import md5

from tests.support import at
from tillhouse.frames import create_literal_df
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.text import extract_digits, normalise_text
from tillhouse.functions.times import (
    epoch_micros,
    truncate_to_hour,
    format_month,
    seconds_between,
)


def evaluate(spark, schema, rows, column):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(column).collect()
    ]


def test_surrogate_key_hashes_id_and_timestamp_string(spark):
    rows = [
        (1, at("01-01")),
        (1, at("01-01 00:00:07.120")),
        (1, at("03-08 02:30")),
        (1, None),
    ]
    hash_inputs = [
        "1||2026-01-01 00:00:00",
        "1||2026-01-01 00:00:07.12",
        "1||2026-03-08 02:30:00",
        "1",
    ]
    keys = evaluate(spark, "id bigint, t timestamp_ntz", rows, surrogate_key("id", "t"))
    assert keys == [md5(text.encode()).hexdigest() for text in hash_inputs]


def test_time_functions_ignore_session_time_zone(spark):
    rows = [(at("03-08 02:30:01.5"),), (datetime(1969, 12, 31, 23, 59),)]
    schema = "t timestamp_ntz"
    assert evaluate(spark, schema, rows, truncate_to_hour("t")) == [
        at("03-08 02:00"),
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate(spark, schema, rows, format_month("t")) == ["2026-03", "1969-12"]
    assert evaluate(spark, schema, rows, epoch_micros("t")) == [
        1772937001_500000,
        -60_000_000,
    ]


def test_seconds_between_truncates_toward_zero(spark):
    start = at("03-08 01:00")
    end = at("03-08 04:00:00.9")
    rows = [(start, end), (end, start), (None, end)]
    seconds = evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, seconds_between("a", "b")
    )
    assert seconds == [10800, -10800, None]


def test_text_normalisation_is_ascii_only(spark):
    rows = [(" ÄB 1٣2 ",), ("\tX",), ("  ",), (None,)]
    assert evaluate(spark, "s string", rows, normalise_text("s")) == [
        "Äb 1٣2",
        "\tx",
        None,
        None,
    ]
    assert evaluate(spark, "s string", rows, extract_digits("s")) == [
        "12",
        None,
        None,
        None,
    ]
