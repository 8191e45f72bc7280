"""Tests that comparing rows by hash is equivalent to comparing them by value."""

from __future__ import annotations

from itertools import product

from tests.support import at, bag, create_stored_df
from tillhouse.functions.keys import hash_row


def test_hash_row_groups_only_identical_rows(spark):
    texts = [None, "", " ", "a", "A", "|", "a|", "1:a", "0:", "a|1:a"]
    timestamps = [None, at("01-01 00:00:00.000001"), at("01-01 00:00:00.000002")]
    distinct_rows = list(
        product(texts, texts, [None, 0], timestamps, [["a, b"], ["a", "b"]])
    )
    schema = "a string, b string, n bigint, t timestamp_ntz, tags array<string>"
    df = create_stored_df(spark, schema, distinct_rows * 2)
    counts_df = df.groupBy(*hash_row(df.schema.fields)).count()
    assert counts_df.columns == ["_digest", "tags", "count"]
    assert bag(counts_df.selectExpr("length(_digest)", "count")) == {
        (16, 2): len(distinct_rows)
    }
