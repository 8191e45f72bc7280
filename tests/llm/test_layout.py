"""Tests for sharding (balance, contiguous slots) and packing (fill, completeness, constraints)."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, sequence, struct

from tests.support import bag, create_stored_df
from tillhouse.llm import packing, queries, sharding
from tillhouse.llm.rows import materialize_with_salt

RECORDS_SCHEMA = "doc_id long, name string, bytes long"
LENGTHS_SCHEMA = "doc_id long, n long, origin string, copy_of long"
LENGTHS_COLUMN_ARGS = {"tokens": "n", "source": "origin", "cluster": "copy_of"}


def group_rows(rows, column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def assert_balanced_and_gapless(rows, num_shards: int, tolerance: float) -> None:
    rows_by_shard = group_rows(rows, "shard")
    total_size = sum(row["size"] for row in rows)
    assert sorted(rows_by_shard) == list(range(num_shards))
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row["size"] for row in shard_rows) == pytest.approx(
            total_size / num_shards, rel=tolerance
        )


def make_skewed_records(random: Random) -> list[tuple]:
    """Generate records where a third share one hot key and a third have a null key and size."""
    skewed_values = [("hot", 100), (None, None)]
    return [
        (
            (n, *skewed_values[n % 3])
            if n % 3 < 2
            else (n, f"{random.random():x<20}", random.randint(1, 300))
        )
        for n in range(15_000)
    ]


def test_document_shards_colocate_identical_texts(spark, larger_sample):
    docs = queries.read_table(spark, larger_sample, "documents")
    rows = queries.document_shards(spark, larger_sample).join(docs, "doc_id").collect()
    assert_balanced_and_gapless(rows, 8, tolerance=0.06)
    for text, duplicates in group_rows(rows, "text").items():
        utf8 = text.encode()
        assert {
            (row["size"], row["text_crc32"], row["shard"]) for row in duplicates
        } == {(len(utf8) + 1, zlib.crc32(utf8), duplicates[0]["shard"])}


def test_sharding_splits_hot_key_and_preserves_key_order(spark):
    records_df = create_stored_df(spark, RECORDS_SCHEMA, make_skewed_records(Random(1)))
    assignments_df = sharding.assign_shards(records_df, 5, key="name", size="bytes")
    rows = assignments_df.join(records_df, "doc_id").orderBy("shard", "slot").collect()
    assert_balanced_and_gapless(rows, 5, tolerance=0.03)
    names = [row["name"] or "" for row in rows]
    assert names == sorted(names)
    rerun_df = sharding.assign_shards(
        records_df.repartition(7), 5, key="name", size="bytes"
    )
    assert bag(rerun_df) == bag(assignments_df)


def test_range_sizes_stay_bounded_with_heavily_duplicated_row(large):
    records_df = create_stored_df(
        large, "id long, key long, size long", [(1, 1, 5)] * 3000 + [(2, 2, 900)]
    )
    salted_df = materialize_with_salt(records_df, "test").withColumn(
        "position", struct("key", "ticket")
    )
    _, ranges = sharding.compute_range_bounds(salted_df, 16)
    assert sum(row["records"] for row in ranges) == 3001
    assert max(row["records"] for row in ranges) < 600


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [(n, f"key {n}", "own") for n in range(200)]
    records_df = create_stored_df(spark, "doc_id long, name string, shard string", rows)
    output_dir = f"{tmp_path}/out"
    sharding.write_shards(records_df, output_dir, 3, key="name", size=lit(1))
    written_df = spark.read.parquet(output_dir)
    assert bag(written_df, *records_df.columns) == bag(rows)
    assert sorted(bag(written_df, "shard_").values()) == [66, 67, 67]


def test_packing_matches_naive_best_fit_decreasing(spark):
    random = Random(6)
    rows = [
        (
            n,
            length,
            random.choice(["hot", "hot", "b", "c", None]),
            random.choice([None, n % 9]),
        )
        for n, length in enumerate(random.sample(range(1, 600_000_000), 300))
    ]
    bins: list[list[tuple]] = []
    for row in sorted(rows, key=lambda row: -row[1]):
        candidate_bins = [
            bin_rows
            for bin_rows in bins
            if sum(other[1] for other in bin_rows) + row[1] <= 10**9
            and not any(
                row[c] is not None and row[c] == other[c]
                for other in bin_rows
                for c in (2, 3)
            )
        ]
        if not candidate_bins:
            bins.append([])
        max(
            candidate_bins or bins[-1:],
            key=lambda bin_rows: sum(other[1] for other in bin_rows),
        ).append(row)
    packed_rows = packing.pack_sequences(
        create_stored_df(spark, LENGTHS_SCHEMA, rows), 10**9, **LENGTHS_COLUMN_ARGS
    ).collect()
    actual = {
        frozenset(row[0] for row in bin_rows)
        for bin_rows in group_rows(packed_rows, "sequence_id").values()
    }
    assert actual == {frozenset(row[0] for row in bin_rows) for bin_rows in bins}


def test_documents_can_be_reconstructed_from_assembled_sequences(spark):
    random = Random(7)
    lengths = [
        None,
        0,
        -3,
        64,
        128,
        1_000,
        *(random.randint(1, 90) for _ in range(600)),
    ]
    rows = [
        (n, length, f"s{n % 3 and n % 17}", n % 3 and n)
        for n, length in enumerate(lengths)
    ]
    docs = create_stored_df(spark, LENGTHS_SCHEMA, rows).withColumn(
        "ids", sequence(lit(0), col("n") - 1)
    )
    packed_df = packing.pack_sequences(
        docs, 64, **LENGTHS_COLUMN_ARGS, max_per_source=2, pool_chunks=200
    )
    assert bag(packed_df.filter("sequence_id IS NULL"), "doc_id") == bag(zip(range(3)))

    tokens_by_doc = defaultdict(list)
    sequences = packing.assemble_sequences(packed_df, docs, "ids").collect()
    for _, tokens, doc_ids, offsets in sequences:
        assert len(tokens) <= 64
        assert max(Counter(rows[n][2] for n in doc_ids).values()) <= 2
        assert len({rows[n][3] for n in doc_ids}) == len(doc_ids)
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None]):
            tokens_by_doc[doc_id] += tokens[start:end]
    expected = {n: list(range(length)) for n, length in enumerate(lengths) if n >= 3}
    assert {n: sorted(tokens) for n, tokens in tokens_by_doc.items()} == expected


def test_packing_efficiency_on_sample(spark, larger_sample):
    packed_df = queries.packed_sequences(spark, larger_sample)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens / (num_sequences * queries.MAX_SEQUENCE_TOKENS) > 0.95
