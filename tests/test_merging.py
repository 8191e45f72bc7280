"""Tests for CDC logs, watermarks, upserts and SCD Type 2 history."""

from __future__ import annotations

import random

from tests.support import at, bag, create_stored_df
from tillhouse.functions.times import MIN_WATERMARK, OPEN_END
from tillhouse.operators.changes import (
    apply_changes,
    change_feed,
    get_current_rows,
    get_latest_per_key,
)
from tillhouse.operators.incremental import (
    add_totals,
    high_water_mark,
    filter_after_watermark,
    upsert,
    upsert_evolving,
)
from tillhouse.operators.loads import compute_incremental_loads
from tillhouse.operators.scd2 import (
    apply_snapshot,
    current_versions,
    build_history_from_snapshots,
    versions_as_of,
)
from tillhouse.session import materialize

CHANGE_LOG_SCHEMA = "id bigint, change_seq bigint, op string, city string"
TIMESTAMPED_SCHEMA = "id bigint, city string, stamp timestamp_ntz"


def test_stale_change_does_not_overwrite_newer_row_or_undo_delete(spark):
    initial_df = create_stored_df(
        spark,
        CHANGE_LOG_SCHEMA,
        [(1, 1, "I", "a"), (1, 3, "D", None), (2, 6, "U", "new")],
    )
    late_df = create_stored_df(
        spark,
        CHANGE_LOG_SCHEMA,
        [(1, 2, "U", "b"), (2, 5, "I", "old"), (3, 7, "D", None)] * 2,
    )
    state_df = apply_changes(apply_changes(None, initial_df, "id"), late_df, "id")
    assert bag(get_current_rows(state_df, "id"), "id", "city") == bag([(2, "new")])
    assert bag(apply_changes(state_df, late_df, "id")) == bag(state_df)


def test_latest_per_key_ranks_null_timestamps_last(spark):
    df = create_stored_df(
        spark,
        TIMESTAMPED_SCHEMA,
        [(1, "a", None), (1, "b", at("01-01")), (2, "c", None)],
    )
    assert bag(get_latest_per_key(df, "id", "stamp"), "city") == bag([("b",), ("c",)])


def test_watermark_filter_keeps_only_later_timestamps(spark):
    timestamps = [at("01-09"), at("01-10"), at("01-10 00:00:00.000001"), None]
    source_df = create_stored_df(
        spark, TIMESTAMPED_SCHEMA, [(n, "a", ts) for n, ts in enumerate(timestamps)]
    )
    watermark = high_water_mark(source_df.filter("id < 2"), "stamp")
    assert bag(filter_after_watermark(source_df, "stamp", watermark), "id") == bag(
        [(2,)]
    )
    assert high_water_mark(source_df.filter("id = 3"), "stamp") == MIN_WATERMARK


def test_upsert_updates_and_inserts_without_deleting(spark):
    target_df = create_stored_df(spark, "id bigint, city string", [(1, "a"), (2, "b")])
    changes_df = create_stored_df(
        spark, "id bigint, city string", [(2, None), (3, "c")]
    )
    merged_df = upsert(target_df, changes_df, "id")
    assert (
        bag(merged_df)
        == bag([(1, "a"), (2, None), (3, "c")])
        == bag(upsert(merged_df, changes_df, "id"))
    )


def test_upsert_with_schema_evolution_matches_columns_by_name(spark):
    target_df = create_stored_df(
        spark, "id bigint, city string, phone string", [(1, "a", "p"), (2, "b", "q")]
    )
    changes_df = create_stored_df(
        spark, "tier int, city string, id bigint", [(7, None, 2), (8, "c", 3)]
    )
    merged_df = upsert_evolving(target_df, changes_df, "id")
    assert merged_df.columns == ["id", "city", "phone", "tier"]
    assert bag(merged_df) == bag(
        [(1, "a", "p", None), (2, None, "q", 7), (3, "c", None, 8)]
    )


def test_add_totals_applies_deltas_and_drops_empty_groups(spark):
    schema = "store bigint, orders bigint, peak bigint"
    target_df = create_stored_df(spark, schema, [(None, 2, 5), (1, 1, 9)])
    changes_df = create_stored_df(
        spark, schema, [(None, 1, 3), (1, -1, 0), (2, 1, None)]
    )
    totals_df = add_totals(
        target_df, changes_df, "store", greatest="peak", gone_at_zero="orders"
    )
    assert bag(totals_df) == bag([(None, 3, 5), (2, 1, None)])


def test_change_feed_emits_update_preimage_and_postimage(spark):
    before_df = create_stored_df(
        spark, "id bigint, city string", [(1, "a"), (2, None), (3, "c"), (4, None)]
    )
    after_df = create_stored_df(
        spark, "id bigint, city string", [(1, "a"), (2, ""), (4, None), (5, "e")]
    )
    assert bag(change_feed(before_df, after_df, "id", ["id", "city"])) == bag(
        [
            ("update_preimage", 2, None),
            ("update_postimage", 2, ""),
            ("delete", 3, "c"),
            ("insert", 5, "e"),
        ]
    )


def test_scd2_creates_new_version_only_for_later_timestamp(spark):
    initial_ts, later_ts = at("02-01"), at("03-01")
    initial_df = create_stored_df(
        spark,
        TIMESTAMPED_SCHEMA,
        [*[(n, "a", initial_ts) for n in range(1, 6)], (6, "a", None)],
    )
    timestamps_by_id = {2: initial_ts, 3: at("01-01"), 4: None, 6: later_ts}
    updated_rows = [
        (1, "a", later_ts),
        *[(n, "b", ts) for n, ts in timestamps_by_id.items()],
    ]
    history_df = apply_snapshot(None, initial_df, "id", "stamp")
    history_df = apply_snapshot(
        history_df,
        create_stored_df(spark, TIMESTAMPED_SCHEMA, updated_rows),
        "id",
        "stamp",
    )
    assert bag(history_df, "id", "city", "valid_from", "valid_to") == bag(
        [
            (1, "a", initial_ts, later_ts),
            (1, "a", later_ts, OPEN_END),
            *[(n, "a", initial_ts, OPEN_END) for n in range(2, 6)],
            (6, "a", None, OPEN_END),
        ]
    )
    assert current_versions(history_df).count() == 6
    assert bag(
        versions_as_of(history_df, later_ts).filter("id = 1"), "valid_from"
    ) == bag([(later_ts,)])


def test_single_pass_history_matches_incremental_merges(spark):
    rng = random.Random(1)
    timestamps = [None, *[at(f"0{month}-01") for month in range(1, 6)]]
    rows = [
        (n, str(run), rng.choice(timestamps), run)
        for n in range(60)
        for run in range(4)
    ]
    snapshots_df = create_stored_df(
        spark, f"{TIMESTAMPED_SCHEMA}, run int", rng.sample(rows, 180)
    )
    history_df = None
    for run in range(4):
        merged_df = apply_snapshot(
            history_df, snapshots_df.filter(f"run = {run}"), "id", "stamp"
        )
        history_df = materialize(merged_df, "history")
    assert bag(build_history_from_snapshots(snapshots_df, "id", "run", "stamp")) == bag(
        history_df
    )


def test_superseded_change_does_not_advance_watermark(either):
    change_log_df = create_stored_df(
        either,
        "id bigint, change_seq bigint, op string, run int, stamp timestamp_ntz",
        [
            (1, 1, "I", 1, at("12-01")),
            (1, 2, "U", 1, at("02-01")),
            (2, 3, "I", 2, at("03-01")),
            (1, 0, "U", 3, at("11-01")),
            (3, 4, "I", 4, at("03-01")),
        ],
    )
    loads = compute_incremental_loads(change_log_df, "id", "run", "stamp")
    assert loads.marks == {1: None, 2: at("02-01"), 3: at("03-01"), 4: at("03-01")}
    assert bag(loads.taken(), "change_seq") == bag([(2,), (3,)])
