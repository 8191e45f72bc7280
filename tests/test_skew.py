"""Tests joins and window operators against brute force on skewed data (a third of rows on one key)."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import at, bag, create_stored_df, get_physical_plan
from tillhouse.functions.times import OPEN_END
from tillhouse.operators.components import (
    cluster_by_shared_values,
    connected_components,
)
from tillhouse.operators.intervals import (
    count_valid_versions,
    overlap_join,
    point_in_time_join,
)
from tillhouse.operators.joins import join_children, denormalize, lookup, with_join_hint
from tillhouse.operators.ordered import collapse_runs, with_next, with_running_total
from tillhouse.operators.skew import find_hot_keys, find_hot_keys_multi
from tillhouse.session import BROADCAST_BYTES, HOT_KEY_ROWS

RNG = random.Random(3)
# (id, key, value). Key 1 and the null key are hot.
ROWS = [
    (n, RNG.choice([1, 1, None, *RNG.sample(range(2, 60), 3)]), RNG.randrange(2))
    for n in range(900)
]
SCHEMA = "id bigint, key bigint, value bigint"
DIMENSION_ROWS = [(key, f"m{key}") for key in [1, 1, None, *range(10, 80)]]


def day(offset):
    return None if offset is None else at("01-01") + timedelta(offset)


# (version, key, valid_from, valid_to), including overlapping, empty and open-ended intervals.
VERSION_ROWS = [
    (n, key, day(start), RNG.choice([day(start + length), day(start + 2), OPEN_END]))
    for n, key, _ in ROWS[:200]
    for start, length in [(RNG.randrange(100), RNG.randrange(-1, 9))]
] + [(200, 1, None, OPEN_END), (201, 1, day(0), None)]
VERSION_SCHEMA = (
    "version bigint, key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
TIMESTAMPED_ROWS = [(n, key, day(n % 110 or None)) for n, key, _ in ROWS[:300]]
TIMESTAMPED_SCHEMA = "id bigint, key bigint, moment timestamp_ntz"


def valid_versions(key, as_of):
    return [
        version
        for version, version_key, start, end in VERSION_ROWS
        if None not in (key, as_of, start, end)
        and version_key == key
        and start <= as_of < end
    ]


def group_rows_by_key():
    return [[row for row in ROWS if row[1] == key] for key in {row[1] for row in ROWS}]


def test_hot_keys_are_detected_per_column_and_only_in_large_inputs(spark, large):
    df = create_stored_df(large, SCHEMA, ROWS)
    hot_ids, hot_keys = find_hot_keys_multi(df, ["id", "key"])
    assert not hot_ids
    assert set(bag(df.filter(hot_keys.holds(["key"])), "key")) == {(1,), (None,)}
    assert not find_hot_keys(create_stored_df(spark, SCHEMA, ROWS), "key")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large, how):
    fact_df = create_stored_df(large, SCHEMA, ROWS)
    dim_df = create_stored_df(large, "key int, name string", DIMENSION_ROWS)
    salted_df = lookup(fact_df, dim_df, "key", how=how, spread_by="id")
    assert bag(salted_df) == bag(fact_df.join(dim_df, "key", how))


def test_salting_distributes_hot_key_across_partitions(large):
    session = large.newSession()
    for config_key, value in {
        **large.conf.getAll,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        if session.conf.isModifiable(config_key) or config_key.startswith(
            "spark.tillhouse"
        ):
            session.conf.set(config_key, value)
    fact_df = create_stored_df(
        session, SCHEMA, [(n, 1 if n % 3 == 0 else n, 0) for n in range(9000)]
    )
    dim_df = create_stored_df(session, "key bigint, name string", DIMENSION_ROWS[1:])
    joined_df = lookup(fact_df, dim_df, "key", spread_by="id")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 9000 / 5


def test_join_children_matches_left_join_for_unmatched_and_hot_keys(large):
    parents_df = create_stored_df(large, "key bigint, name string", DIMENSION_ROWS[1:])
    children_df = create_stored_df(large, SCHEMA, ROWS)
    joined_df = join_children(parents_df, children_df, "key", spread_by="value")
    assert bag(joined_df) == bag(parents_df.join(children_df, "key", "left"))


def test_denormalize_supports_chained_lookups(either):
    fact_df = create_stored_df(
        either, "id bigint, a bigint", [(1, 1), (2, 2), (3, None)]
    )
    first_dim_df = create_stored_df(either, "a bigint, b bigint", [(1, 5)])
    second_dim_df = create_stored_df(
        either, "b bigint, name string", [(5, "x"), (None, "y")]
    )
    joined_df = denormalize(
        fact_df, [(first_dim_df, "a"), (second_dim_df, "b")], spread_by="id"
    )
    assert bag(joined_df, "id", "name") == bag([(1, "x"), (2, None), (3, None)])


def test_broadcast_hint_applies_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = create_stored_df(session, SCHEMA, ROWS)
    dim_df = create_stored_df(session, "key bigint, name string", DIMENSION_ROWS)

    def get_join_plan(strategy):
        return get_physical_plan(fact_df.join(with_join_hint(dim_df, strategy), "key"))

    assert "BroadcastHashJoin" in get_join_plan("broadcast")
    assert "SortMergeJoin" in get_join_plan("merge")
    session.conf.set(BROADCAST_BYTES.name, 10)
    assert "BroadcastHashJoin" not in get_join_plan("broadcast")
    with pytest.raises(ValueError, match="unknown join strategy"):
        get_join_plan("nested")


def test_small_dimension_is_broadcast_unsalted_unless_sort_merge_is_requested(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(HOT_KEY_ROWS.name, 2)
    fact_df = create_stored_df(session, SCHEMA, ROWS)
    dim_df = create_stored_df(session, "key bigint, name string", DIMENSION_ROWS)
    broadcast_df = lookup(fact_df, dim_df, "key", spread_by="id")
    sort_merge_df = lookup(fact_df, dim_df, "key", spread_by="id", strategy="merge")
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "explode" not in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(
        sort_merge_df
    ) and "explode" in get_physical_plan(sort_merge_df)
    assert bag(broadcast_df) == bag(sort_merge_df)


def test_next_value_and_running_total_span_slice_boundaries(either):
    df = create_stored_df(either, SCHEMA, ROWS)
    expected_next_ids, expected_totals = [], []
    for group in group_rows_by_key():
        ids = [row[0] for row in group]
        expected_next_ids += zip(ids, [*ids[1:], None], strict=True)
        expected_totals += zip(ids, accumulate(row[2] for row in group), strict=True)
    assert bag(with_next(df, "key", "id", "id"), "id", "next_id") == bag(
        expected_next_ids
    )
    assert bag(
        with_running_total(df, "key", "id", "value"), "id", "running_value"
    ) == bag(expected_totals)


def test_runs_are_collapsed_across_slice_boundaries(either):
    expected = []
    for group in group_rows_by_key():
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        start_ids = [run[0][0] for run in runs]
        expected += zip(start_ids, map(len, runs), [*start_ids[1:], None], strict=True)
    collapsed_df = collapse_runs(
        create_stored_df(either, SCHEMA, ROWS), "key", "id", "value"
    )
    assert bag(collapsed_df, "id", "run_length", "next_run.id") == bag(expected)


def test_point_in_time_join_finds_every_valid_version(either):
    events_df = create_stored_df(either, TIMESTAMPED_SCHEMA, TIMESTAMPED_ROWS)
    versions_df = create_stored_df(either, VERSION_SCHEMA, VERSION_ROWS)
    joined_df = point_in_time_join(
        events_df, versions_df, "key", "moment", ["version"], spread_by="id"
    )
    expected = [
        (n, v)
        for n, key, ts in TIMESTAMPED_ROWS
        for v in valid_versions(key, ts) or [None]
    ]
    assert bag(joined_df, "id", "version") == bag(expected)


def test_count_valid_versions_matches_brute_force(either):
    events_df = create_stored_df(either, TIMESTAMPED_SCHEMA, TIMESTAMPED_ROWS)
    versions_df = create_stored_df(either, VERSION_SCHEMA, VERSION_ROWS)
    counts_df = count_valid_versions(events_df, versions_df, "key", "moment")
    expected = [(n, len(valid_versions(key, ts))) for n, key, ts in TIMESTAMPED_ROWS]
    assert bag(counts_df, "id", "valid_versions") == bag(expected)


def test_overlap_join_excludes_adjacent_intervals(either):
    left_df = create_stored_df(
        either, VERSION_SCHEMA, [(1, 1, day(0), day(5)), (2, 1, day(5), OPEN_END)]
    )
    right_df = create_stored_df(
        either, VERSION_SCHEMA, [(7, 1, day(3), day(5)), (8, 1, day(9), OPEN_END)]
    )
    renamed_df = right_df.withColumnRenamed("version", "other")
    overlaps_df = overlap_join(left_df, renamed_df, "key", spread_by="version")
    assert bag(overlaps_df, "version", "other", "valid_from", "valid_to") == bag(
        [(1, 7, day(3), day(5)), (2, 8, day(9), OPEN_END)]
    )


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = create_stored_df(
        spark, "a bigint, b bigint", [(n, n + 1) for n in range(2000) if n != 999]
    )
    component_sizes = Counter(
        row.component for row in connected_components(edges_df).collect()
    )
    assert sorted(component_sizes.values()) == [1000, 1001]


def test_clusters_match_breadth_first_search(either):
    def make_account(n):
        email = "shared" if n % 3 == 0 else RNG.choice([None, str(n // 4)])
        return n, email, str(RNG.randrange(400))

    rows = [make_account(n) for n in range(150)]
    expected = []
    for start in rows:
        visited = [start]
        for _, email, phone in visited:
            neighbours = [
                r
                for r in rows
                if (email is not None and r[1] == email) or r[2] == phone
            ]
            visited += [row for row in neighbours if row not in visited]
        expected.append((start[0], min(row[0] for row in visited), len(visited)))
    contacts_df = create_stored_df(
        either, "id bigint, email string, phone string", rows
    )
    assert bag(cluster_by_shared_values(contacts_df, "id", ["email", "phone"])) == bag(
        expected
    )
