"""Tests for versioned tables, file layout, the relational source and scratch paths."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support import at, bag, create_stored_df
from tillhouse.operators.incremental import upsert, upsert_evolving
from tillhouse.session import new_scratch_path, run_pipelined
from tillhouse.sources.tables import Table

ID_CITY_SCHEMA = "id bigint, city string"


def test_time_travel_and_idempotent_writes(either, tmp_path):
    table = Table(either, str(tmp_path))
    table.merge(create_stored_df(either, ID_CITY_SCHEMA, [(1, "a")]), "id", 2, upsert)
    table.merge(
        create_stored_df(either, ID_CITY_SCHEMA, [(1, "b"), (2, "b")]), "id", 5, upsert
    )
    table.merge(
        create_stored_df(either, ID_CITY_SCHEMA, [(1, "late")]), "id", 5, upsert
    )
    table.append(create_stored_df(either, ID_CITY_SCHEMA, [(3, "late")]), 4)
    table.append(create_stored_df(either, ID_CITY_SCHEMA, [(3, "c")]), 6)
    reopened = Table(either, str(tmp_path))
    assert reopened.versions() == [2, 5, 6]
    assert reopened.read_if_any(1) is None
    assert bag(reopened.read(4)) == bag([(1, "a")])
    assert bag(reopened.read()) == bag([(1, "b"), (2, "b"), (3, "c")])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99, "disk full").isNull())
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert (table.versions(), table.read().count()) == ([1, 2], 5)


def test_merge_into_large_table_reuses_unaffected_files(large, tmp_path):
    table = Table(large, str(tmp_path))
    table.merge(large.range(48).withColumn("city", lit("a")), "id", 1, upsert)
    table.merge(
        create_stored_df(large, "id bigint, tier int", [(5, 1), (999, 2)]),
        "id",
        2,
        upsert_evolving,
    )
    assert len(set(table.read(1).inputFiles()) & set(table.read(2).inputFiles())) == 3
    expected = [(n, "a", 1 if n == 5 else None) for n in range(48)] + [(999, None, 2)]
    assert bag(table.read()) == bag(expected)


def test_copy_without_expired_files_has_exactly_the_retained_versions(large, tmp_path):
    table = Table(large, str(tmp_path / "whole"))
    table.replace(large.range(7).withColumn("city", lit("dropped")), 1)
    table.merge(large.range(48).withColumn("city", lit("a")), "id", 2, upsert)
    table.merge(create_stored_df(large, ID_CITY_SCHEMA, [(5, "b")]), "id", 3, upsert)
    table.append(create_stored_df(large, ID_CITY_SCHEMA, [(999, "c")]), 5)
    failed_dir, in_progress_dir = (
        tmp_path / "whole" / f"v{version}-{'0' * 12}" for version in (5, 6)
    )
    for directory in (failed_dir, in_progress_dir):
        directory.mkdir()
    expired_paths = table.expired(keep_from=4)
    assert (
        str(failed_dir) in expired_paths and str(in_progress_dir) not in expired_paths
    )
    with pytest.raises(FileNotFoundError, match="no stored version up to 0"):
        table.expired(keep_from=0)

    def ignore_expired(directory, names):
        return [name for name in names if f"{directory}/{name}" in expired_paths]

    table_copy = Table(
        large,
        shutil.copytree(table.path, str(tmp_path / "kept"), ignore=ignore_expired),
    )
    assert table_copy.versions() == [3, 5]
    assert [bag(table_copy.read(n)) for n in (4, 5)] == [
        bag(table.read(n)) for n in (4, 5)
    ]
    assert len(list(tmp_path.glob("kept/**/part-*"))) == len(
        table_copy.read().inputFiles()
    )


def assert_sorted_and_disjoint(data_files):
    parts = sorted(
        pq.ParquetFile(Path(file)).read()["position"].to_pylist() for file in data_files
    )
    positions = [position for part in parts for position in part]
    assert positions == sorted(positions)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_run_pipelined_preserves_item_and_step_order_and_stops_on_error(spark):
    completed = []

    def make_step(name):
        def process_item(item):
            if (name, item) == ("b", 3):
                raise OSError("lost")
            completed.append((name, item))

        return process_item

    with pytest.raises(OSError, match="lost"):
        run_pipelined(spark, [1, 2, 3, 4, 5], [make_step("a"), make_step("b")])
    assert [item for name, item in completed if name == "a"] == [1, 2, 3, 4]
    assert [item for name, item in completed if name == "b"] == [1, 2]
    assert completed.index(("a", 2)) < completed.index(("b", 2))
