"""Tests that each data quality check detects the injected violations without false positives."""

from __future__ import annotations

from decimal import Decimal

from tests.support import at, bag, create_stored_df
from tillhouse.entities import BIGINT, PRICE, TEXT, Entity, Field
from tillhouse.functions.times import OPEN_END
from tillhouse.operators import checks
from tillhouse.operators.constraints import find_constraint_violations

HISTORY_SCHEMA = (
    "id bigint, key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def test_nulls_count_as_duplicate_keys_but_not_duplicate_values(spark):
    df = create_stored_df(
        spark, "a bigint, b bigint", [(1, 1), (1, None), (None, None), (None, 2)]
    )
    assert bag(checks.find_duplicate_values(df, "a")) == bag([(1, 2)])
    assert bag(checks.find_duplicate_keys(df, "a")) == bag([(1, 2), (None, 2)])
    assert checks.find_null_rows(df, ["a", "b"]).count() == 3
    assert bag(checks.find_null_cells(df, ["a", "b"]), "column_name") == bag(
        [("a",), ("b",)] * 2
    )


def test_orphan_check_ignores_null_foreign_keys(either):
    children = create_stored_df(
        either, "id bigint, key bigint", [(1, 1), (2, None), (3, 9), (4, 9), (5, 9)]
    )
    parents = create_stored_df(either, "key bigint", [(1,), (None,)])
    orphans = checks.find_orphans(children, parents, "key", spread_by="id")
    assert bag(orphans, "id") == bag([(3,), (4,), (5,)])


def test_balance_check_flags_one_cent_mismatch_and_ignores_null_total(spark):
    header_totals = {1: Decimal("10.00"), 2: Decimal("10.01"), 3: None}
    amounts = (Decimal(4), Decimal(6), None)
    lines = [
        (n, total, amount) for n, total in header_totals.items() for amount in amounts
    ]
    df = create_stored_df(
        spark, "id bigint, total decimal(12,2), amount decimal(12,2)", lines
    )
    violations = checks.find_unbalanced_totals(df, "id", "total", "amount")
    assert bag(violations) == bag([(2, Decimal("10.01"), Decimal(10))])


def test_missing_current_version_is_reported_only_in_strict_mode(spark):
    version_ends = [
        (0, at("02-01")),
        (0, None),
        (1, OPEN_END),
        (2, OPEN_END),
        (2, OPEN_END),
    ]
    history = create_stored_df(
        spark,
        HISTORY_SCHEMA,
        [(n, key, None, end) for n, (key, end) in enumerate(version_ends)],
    )
    assert bag(checks.find_current_version_violations(history, "key"), "key") == bag(
        [(2,)]
    )
    assert bag(
        checks.find_current_version_violations(history, "key", strict=True), "key"
    ) == bag([(0,), (2,)])


def test_overlap_check_ignores_gaps_and_adjacent_versions(either):
    intervals = [
        ("01-01", "02-02"),
        ("02-01", "03-01"),
        ("03-01", "03-15"),
        ("04-01", "05-01"),
    ]
    history = create_stored_df(
        either,
        HISTORY_SCHEMA,
        [(n, 1, at(start), at(end)) for n, (start, end) in enumerate(intervals)],
    )
    overlaps = checks.find_overlapping_versions(history, "key", "id")
    assert bag(overlaps, "id", "next_valid_from") == bag([(0, at("02-01"))])


def test_report_lists_all_checks_and_warnings_do_not_fail(spark):
    df = create_stored_df(spark, "a bigint, b bigint", [(None, 1), (None, 2)])
    report = checks.report(
        [
            checks.Check(
                "t", "not_null", checks.find_null_cells(df, ["a", "b"]), ["a", "b"]
            ),
            checks.Check("t", "keys", checks.find_null_rows(df, "a"), severity="warn"),
        ]
    )
    assert bag(report) == bag(
        [
            ("t", "not_null", "a", "error", 2, "fail"),
            ("t", "not_null", "b", "error", 0, "pass"),
            ("t", "keys", "", "warn", 2, "warn"),
        ]
    )


def test_rejected_rows_report_first_violated_constraint(either):
    entity = Entity(
        "t", "t", (Field("id", BIGINT), Field("code", TEXT, 2), Field("price", PRICE))
    )
    rows = [
        (1, "🙂🙂", 1.0),
        (2, "abc", 1e8),
        (3, "abc", 1.0),
        (3, "", 1.0),
        (None, "", None),
    ]
    rows += [(4, "a", 1.0), (4, "b", 1.0)]
    input_df = create_stored_df(either, "id bigint, code string, price double", rows)
    violations = find_constraint_violations(input_df, entity)
    assert bag(violations, "id", "reason") == bag(
        [
            (2, "type"),
            (3, "length"),
            (None, "null_key"),
            (4, "duplicate_key"),
            (4, "duplicate_key"),
        ]
    )
