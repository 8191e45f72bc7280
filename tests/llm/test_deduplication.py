"""Tests for exact and near deduplication against brute force, with hot keys and oversized cells."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm import made_up
from tests.support import bag, create_stored_df, get_physical_plan
from tillhouse.llm import exact_copies, pivots, queries, simhash

DOCS_SCHEMA = "doc_id long, text string"
UINT64_MASK = 2**64 - 1


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def compute_reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def compute_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & UINT64_MASK).bit_count()


@pytest.mark.parametrize("counters", [1, 4, 5_000])
def test_hot_digest_threshold_does_not_affect_results(spark, counters):
    texts = [
        " " * (n % 7) + "hot" if n % 3 == 0 else f"rare {n // 5}" for n in range(300)
    ]
    docs = create_stored_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(5)
    expected = []
    for doc_id, text in enumerate(texts):
        group = [n for n, other in enumerate(texts) if other.strip() == text.strip()]
        canonical_id = min(group, key=lambda n: (-len(texts[n]), n))
        expected.append((doc_id, canonical_id, len(group), doc_id == canonical_id))
    duplicates_df = exact_copies.find_exact_duplicates(docs, counters=counters)
    assert bag(duplicates_df.drop("digest")) == bag(expected)
    deduplicated_df = exact_copies.drop_exact_copies(docs, counters=counters)
    assert bag(deduplicated_df) == bag(
        (n, texts[n]) for n, _, _, is_canonical in expected if is_canonical
    )


def test_only_verified_hot_digests_are_broadcast(spark):
    digests = [
        "hot" if n % 3 == 0 else "warm" if n % 5 == 0 else str(n // 2)
        for n in range(900)
    ]
    ranked_df = create_stored_df(
        spark, "rank long, digest string", enumerate(digests)
    ).repartition(4)
    hot_digests = exact_copies.find_hot_digests(ranked_df, counters=10)
    assert bag(hot_digests) == bag([("hot", 0, 300), ("warm", 5, 120)])


@pytest.mark.parametrize(
    "drop", [exact_copies.drop_exact_copies, simhash.drop_near_copies]
)
def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, drop):
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (1, "another"),
        *[(None, "lone")] * 2,
    ]
    deduplicated_df = drop(
        create_stored_df(spark, DOCS_SCHEMA, [*rows, (7, None), (8, "")])
    )
    assert bag(deduplicated_df) == bag(
        [(1, "same"), (1, "another"), (None, "lone"), (7, None)]
    )


@pytest.mark.parametrize(
    ("drop", "shuffles"),
    [(exact_copies.drop_exact_copies, 1), (simhash.drop_near_copies, 2)],
)
def test_deduplication_shuffles_texts_only_once(large, drop, shuffles):
    deduplicated_df = drop(
        create_stored_df(large, DOCS_SCHEMA, [(1, "one"), (2, "two")])
    )
    assert (
        get_physical_plan(deduplicated_df).count("Exchange hashpartitioning")
        == shuffles
    )


def assert_equal_to_brute_force(spark, corpus_dir: str) -> int:
    """Assert that the near-duplicate clusters match a brute-force pairwise comparison.

    Return the number of edges between documents with different fingerprints.
    """
    docs = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in docs
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if compute_hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in compute_reference_components(fingerprints, edges).items()
    ]
    assert bag(queries.near_duplicates(spark, corpus_dir)) == bag(expected)
    return sum(fingerprints[a] != fingerprints[b] for a, b in edges)


def test_near_duplicates_match_brute_force_on_sample(spark, sample):
    assert_equal_to_brute_force(spark, sample)


def test_near_duplicates_match_brute_force_on_chained_edits_and_edge_cases(
    large, tmp_path
):
    words = made_up.prose(Random(1), 1_200).split()
    edits = [(1_000 - n, " ".join(words[n : n + 1_000])) for n in range(150)]
    corpus_dir = made_up.write_corpus(
        tmp_path, documents=made_up.make_edge_case_tables()["documents"] + edits
    )
    assert assert_equal_to_brute_force(large, corpus_dir) > 100


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = create_stored_df(spark, DOCS_SCHEMA, [(1, " Two\tWÖRDS ")])
    assert docs.select(
        simhash.fingerprint("text") == xxhash64(lit("two wÖrds"))
    ).first()[0]


def make_clustered_fingerprints(random: Random) -> list[int]:
    """Generate fingerprints that form one dense cluster, long chains and isolated values."""
    centre = random.getrandbits(64)
    variable_bits = random.sample(range(64), 14)
    fingerprints = {
        centre ^ sum(1 << bit for bit in variable_bits if random.random() < 0.5)
        for _ in range(300)
    }
    for _ in range(40):
        fingerprint = random.getrandbits(64)
        for _ in range(random.randint(1, 12)):
            fingerprint ^= sum(
                1 << bit for bit in random.sample(range(64), random.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    return [fingerprint - 2**63 for fingerprint in fingerprints]


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 256), (2, 256), (2, 8), (3, 30)]
)
def test_pivot_table_components_match_brute_force(spark, distance, cell_size):
    fingerprints = make_clustered_fingerprints(Random(distance))
    fingerprints_df = create_stored_df(spark, "fingerprint long", zip(fingerprints))
    edges = pivots.link_fingerprints(fingerprints_df, distance, cell_size).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if compute_hamming_distance(*pair) <= distance
    ]
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, expected_edges)


def test_cell_can_span_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    fingerprints = make_clustered_fingerprints(Random(9))
    edges = pivots.link_fingerprints(
        create_stored_df(session, "fingerprint long", zip(fingerprints)), 1
    ).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if compute_hamming_distance(*pair) <= 1
    ]
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, expected_edges)


def test_oversized_cells_are_split_to_fit_size_limit(spark):
    fingerprints_df = create_stored_df(
        spark, "fingerprint long", zip(make_clustered_fingerprints(Random(5)))
    )
    distances_df = fingerprints_df.withColumn(
        "distances", pivots.compute_pivot_distances("fingerprint")
    )

    def get_max_cell_size(limit: int) -> int:
        cells = (
            pivots.partition_into_cells(distances_df, 2, limit).select("cell").collect()
        )
        return max(Counter(cells).values())

    assert get_max_cell_size(16) <= 16 < get_max_cell_size(1_000)
