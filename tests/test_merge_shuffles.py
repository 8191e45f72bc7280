"""Tests that a large merge shuffles once, adding a second shuffle only to avoid many small files."""

from __future__ import annotations

from tests.support import bag, create_stored_df, measure_shuffle
from tillhouse.operators.changes import apply_changes
from tillhouse.operators.incremental import upsert
from tillhouse.session import IDS_PER_RANGE
from tillhouse.sources.tables import Table


def test_merge_into_few_partitions_shuffles_once(large, tmp_path):
    table = Table(large, str(tmp_path))
    row_count = 6 * IDS_PER_RANGE.of(large)
    changes_df = create_stored_df(
        large, "id bigint, change_seq bigint", [(n, n) for n in range(row_count)]
    )
    shuffle_metrics = measure_shuffle(
        large, lambda: table.merge(changes_df, "id", 1, apply_changes)
    )
    assert row_count <= shuffle_metrics["rows"] < 1.5 * row_count
    assert len(table.folders()) == 6
    assert bag(table.read()) == bag(changes_df)


def test_merge_into_many_partitions_writes_one_file_per_partition(large, tmp_path):
    table = Table(large, str(tmp_path))
    row_count = 20 * IDS_PER_RANGE.of(large)
    changes_df = large.range(row_count).repartition(4)
    table.merge(changes_df, "id", 1, upsert)
    assert len(table.read().inputFiles()) == 20
    assert bag(table.read()) == bag(changes_df)
