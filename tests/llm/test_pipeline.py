"""Tests that the pipeline removes known bad documents, keeps clean ones and can be resumed."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import made_up
from tests.support import bag
from tillhouse.llm.queries import read_table
from tillhouse.sources.tables import Table


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(
    spark, broken_ids, tmp_path
):
    packed_df = corpus_pipeline.run(spark, broken_ids, str(tmp_path))
    docs = read_table(spark, broken_ids, "documents")
    stage_dfs = [
        Table(spark, f"{tmp_path}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    removed_ids = []
    for input_df, output_df in zip([docs, *stage_dfs], stage_dfs):
        assert output_df.dtypes == docs.dtypes
        assert not bag(output_df) - bag(input_df)
        removed_ids.append(
            [row[0] for row in (bag(input_df) - bag(output_df)).elements()]
        )

    toxic_ids, unidentified_ids, exact_duplicate_ids, near_duplicate_ids = removed_ids
    assert set(toxic_ids) == {
        n for n, label in made_up.make_edge_case_tables()["labels"] if label
    }
    assert {0, 1, 2, 3} <= set(unidentified_ids) <= {None, *range(9)}
    assert sorted(n for n in exact_duplicate_ids if n and n >= 9) == [
        9,
        9,
        9,
        9,
        10,
        12,
    ]
    assert near_duplicate_ids == [13]
    token_counts_df = packed_df.groupBy("doc_id").sum("length")
    expected_df = (
        stage_dfs[-1]
        .selectExpr("doc_id", "octet_length(text) + 1 AS n")
        .groupBy("doc_id")
        .sum("n")
    )
    assert bag(token_counts_df) == bag(expected_df)

    files_before_rerun = sorted(Path(tmp_path).rglob("*"))
    assert bag(corpus_pipeline.run(spark, broken_ids, str(tmp_path))) == bag(packed_df)
    assert sorted(Path(tmp_path).rglob("*")) == files_before_rerun


def test_empty_corpus_produces_no_sequences(spark, no_rows):
    assert corpus_pipeline.run(spark, no_rows).collect() == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_toxic, corpus_pipeline.remove_unidentified]
)
def test_filter_without_training_data_keeps_documents(spark, tmp_path, stage):
    corpus_dir = made_up.write_corpus(
        tmp_path, documents=[(1, "some words"), (2, "other words")]
    )
    assert (
        stage(spark, read_table(spark, corpus_dir, "documents"), corpus_dir).count()
        == 2
    )
