"""Tests for approximate nearest neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import made_up
from tests.support import bag, create_stored_df
from tillhouse.llm import neighbours, queries
from tillhouse.llm.centroids import CentroidGraph, distances, find_nearest_centroids

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_brute_force_neighbours(
    vectors: dict[int, list[float]], query_stride: int, k: int
) -> list[tuple]:
    hits = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            n: float(np.dot(vectors[query_id], v))
            for n, v in vectors.items()
            if n != query_id
        }
        top_k = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        hits += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return hits


def compute_recall(actual, expected) -> float:
    expected_pairs = {(hit[0], hit[2]) for hit in expected}
    return len({(hit[0], hit[2]) for hit in actual} & expected_pairs) / len(
        expected_pairs
    )


def test_recall_and_scores_on_sample(spark, larger_sample):
    embeddings_df = queries.read_table(spark, larger_sample, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    actual = queries.embedding_neighbours(spark, larger_sample).collect()
    expected = find_brute_force_neighbours(vectors, 20, 20)
    assert sorted(hit[:2] for hit in actual) == [hit[:2] for hit in expected]
    assert compute_recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_recall_on_clustered_unnormalized_vectors_with_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
    points += rng.normal(scale=0.3, size=points.shape)
    points *= rng.uniform(1, 2, (3000, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = neighbours.materialize_valid_vectors(
        create_stored_df(spark, VECTORS_SCHEMA, vectors.items())
    )
    queries_df = vectors_df.filter("id % 5 = 0")
    index = neighbours.build_index(vectors_df, neighbours.IndexConfig(tile_rows=150))
    assert index.postings.filter("replica = 0").count() == 3000 < sum(index.list_sizes)

    hits_df = neighbours.search(
        index, queries_df, 10, neighbours.calibrate_ratio(index, queries_df, 10, 0.97)
    )
    recall = compute_recall(
        hits_df.collect(), find_brute_force_neighbours(vectors, 5, 10)
    )
    assert recall >= 0.9
    assert neighbours.measure_recall(index, queries_df, hits_df, 10) == pytest.approx(
        recall, abs=0.04
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark, broken_ids):
    rows = made_up.make_edge_case_tables()["embeddings"]
    valid_vectors = dict(rows[7:]) | {4: rows[7][1]}
    hits_df = queries.embedding_neighbours(spark, broken_ids)
    assert bag(hits_df) == bag(find_brute_force_neighbours(valid_vectors, 20, 20))


@pytest.mark.parametrize("count", [1, 90])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(count, 3)).tolist()))
    vectors_df = neighbours.materialize_valid_vectors(
        create_stored_df(spark, VECTORS_SCHEMA, vectors.items())
    )
    index = neighbours.build_index(vectors_df)
    hits_df = neighbours.search(index, vectors_df.filter("id % 9 = 0"), 100, 1.0)
    assert bag(hits_df) == bag(find_brute_force_neighbours(vectors, 9, 100))


def test_posting_lists_are_balanced_and_graph_finds_centroids_within_ratio():
    points = np.random.default_rng(3).normal(size=(30_000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = CentroidGraph.fit(points, 500)
    list_sizes = np.bincount(
        find_nearest_centroids(points, graph.centroids, 1)[0].ravel()
    )
    assert 30 <= list_sizes.min() and list_sizes.max() <= 100
    for point in points[:100]:
        dists = distances(point, graph.centroids)
        expected = np.argsort(dists)[: np.count_nonzero(dists <= 1.5 * dists.min())]
        assert list(graph.search(point, 1.5, at_least=1)) == list(expected)
