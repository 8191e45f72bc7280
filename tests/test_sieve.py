"""Tests that bitmap prefiltering keeps unchanged rows out of merge shuffles."""

from __future__ import annotations

import pytest

from tests.support import bag, create_stored_df
from tillhouse.operators.incremental import upsert
from tillhouse.operators.joins import split_by_key_bitmap
from tillhouse.sources.tables import Table


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("bigint", [None, -(2**63), 2**63 - 1, *range(-70, 70)]),
        ("string", [None, "", *"abcdefg"]),
    ],
)
def test_bitmap_split_has_no_false_negatives_and_preserves_all_rows(either, kind, keys):
    rows = [(key,) for key in keys] * 2
    filter_keys = [(key,) for key in keys[:5]] * 2
    input_dfs = (
        create_stored_df(either, f"k {kind}", data) for data in (rows, filter_keys)
    )
    candidates, unmatched = map(bag, split_by_key_bitmap(*input_dfs, "k"))
    assert candidates + unmatched == bag(rows)
    assert unmatched
    assert not unmatched & bag(filter_keys)


def test_merge_bypasses_combine_for_unchanged_rows(large, tmp_path):
    table = Table(large, str(tmp_path / "table"))
    captured_ids = []

    def upsert_spy(target_df, changes_df, key):
        captured_ids.append(bag(target_df, "id"))
        return upsert(target_df, changes_df, key)

    table.merge(
        create_stored_df(large, "id bigint, v int", [(n, 0) for n in range(30)]),
        "id",
        1,
        upsert,
    )
    changed_rows = [(3, 1, "x"), (20, 1, "y"), (65, 1, "z")]
    table.merge(
        create_stored_df(large, "id bigint, v int, added string", changed_rows),
        "id",
        2,
        upsert_spy,
    )
    unchanged_rows = [(n, 0, None) for n in range(30) if n not in (3, 20)]
    assert captured_ids == [bag([(3,), (20,)])]
    assert bag(table.read()) == bag(unchanged_rows + changed_rows)
