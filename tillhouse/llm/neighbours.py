"""Approximate maximum inner product search using an inverted index with balanced posting lists.

Centroids of equal-sized clusters are fitted on a bounded sample. Each vector is assigned to the
posting list of its nearest centroid, and boundary vectors are replicated to the next nearest lists.
A query looks up centroids in an in-memory graph and probes the lists within a distance ratio of the
nearest one (Chen et al., "SPANN", NeurIPS 2021). The ratio is calibrated against brute-force search
on the input data.

Distances are computed on a sphere: vectors are scaled into the unit ball and augmented with one
extra coordinate, so the nearest neighbour has the largest inner product (Bachrach et al.,
RecSys 2014). Scores are always computed from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    hypot,
    isnull,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillhouse.frames import create_literal_df
from tillhouse.llm.batches import to_matrix
from tillhouse.llm.centroids import CentroidGraph, distances, find_nearest_centroids
from tillhouse.llm.rows import collection_literal
from tillhouse.session import materialize

TARGET_RECALL = 0.97
# Number of queries searched by brute force to calibrate the distance ratio or measure recall.
NUM_SAMPLE_QUERIES = 200

_HITS_SCHEMA = "query_id long, id long, score double"
# Number of nearest lists probed first. Their top hits set the score threshold for the other lists.
_INITIAL_PROBE_LISTS = 4


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. The list count is the square root of the vector count, up to a limit."""

    max_lists: int = 16_384
    # Limits on the centroid training sample: vectors per list and total vector components.
    samples_per_list: int = 64
    max_sample_values: int = 1 << 23
    # A vector is assigned to up to `replicas` lists, each within `boundary_ratio` times the
    # distance to its nearest centroid.
    replicas: int = 3
    boundary_ratio: float = 1.03
    # Approximate number of rows per side (queries and postings) that a task compares at a time.
    tile_rows: int = 1_024


@dataclass(frozen=True)
class VectorIndex:
    """Materialized postings (``list``, ``replica``, ``id``, ``vector``) and the centroid graph."""

    postings: DataFrame
    graph: CentroidGraph
    list_sizes: list[int]
    dimensions: int
    tile_rows: int


def materialize_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Materialize the searchable vectors as ``id`` (long) and ``vector``.

    Drops rows with a null id and vectors that are null, are all zeros, contain a null or non-finite
    component, or differ from the most common dimension. Deduplicates by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    element_type = (
        "float" if df.select(vector_col).dtypes[0][1] == "array<float>" else "double"
    )
    typed_df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    min_value = array_min("vector")
    max_value = array_max("vector")
    # Spark sorts NaN above infinity.
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists("vector", isnull)
    )
    valid_df = typed_df.filter(
        col("id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    deduplicated_df = materialize(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )
    (dimensions,) = deduplicated_df.agg(
        mode(F.size("vector"), deterministic=True)
    ).first()
    return deduplicated_df.filter(F.size("vector") == lit(dimensions))


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> VectorIndex:
    """Build an index from the output of :func:`materialize_valid_vectors`, which must have rows."""
    norm = aggregate("vector", lit(0.0), hypot)
    num_vectors, dimensions, max_norm = vectors.agg(
        count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()

    def project_to_sphere(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = _to_float64_matrix(column, dimensions) / max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    num_lists = min(config.max_lists, math.isqrt(num_vectors))
    sample_size = min(
        num_lists * config.samples_per_list, config.max_sample_values // dimensions
    )
    graph = CentroidGraph.fit(
        project_to_sphere(_sample_vectors(vectors, sample_size, num_vectors)["vector"]),
        num_lists,
    )

    def select_posting_lists(column: pa.Array) -> list[np.ndarray]:
        list_ids, centroid_distances = find_nearest_centroids(
            project_to_sphere(column), graph.centroids, config.replicas
        )
        within_ratio = (
            centroid_distances <= config.boundary_ratio * centroid_distances[:, :1]
        )
        return [
            nearest_ids[mask]
            for nearest_ids, mask in zip(list_ids.astype(np.int32), within_ratio)
        ]

    assigned_df = vectors.withColumn("lists", _assign_lists(select_posting_lists))
    postings = assigned_df.select(
        posexplode("lists").alias("replica", "list"), "id", "vector"
    )
    postings = materialize(postings, "postings")
    list_sizes = _count_rows_per_list(postings, len(graph.centroids))
    return VectorIndex(postings, graph, list_sizes, dimensions, config.tile_rows)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    config: IndexConfig = IndexConfig(),
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Build an index, calibrate it and run :func:`search`. Return no rows if either input is empty.

    Both inputs must come from :func:`materialize_valid_vectors` and have the same dimension.
    """
    if vectors.isEmpty() or queries.isEmpty():
        return _rank_hits(create_literal_df(vectors.sparkSession, [], _HITS_SCHEMA), k)
    index = build_index(vectors, config)
    return search(index, queries, k, calibrate_ratio(index, queries, k, target_recall))


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``id`` and exact ``score``.

    Ranks start at 1, a query's own id is excluded, and ties go to the smaller id. Each query probes
    the lists within ``ratio`` times the distance to its nearest centroid, or all lists if the
    initial probe returns fewer than ``k`` hits.
    """
    initial_probes = queries.withColumns(
        {
            "lists": _select_probe_lists(index, 0.0, slice(_INITIAL_PROBE_LISTS)),
            "bar": lit(-math.inf),
        }
    )
    initial_hits = materialize(
        _rank_hits(_scan_lists(index, initial_probes, k), k), "first-hits"
    )
    thresholds = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    queries_with_threshold = queries.join(thresholds, "id", "left").fillna(
        {"bar": -math.inf}
    )
    ratios = when(col("bar") > -math.inf, ratio).otherwise(math.inf)
    remaining_probes = queries_with_threshold.withColumn(
        "lists", _select_probe_lists(index, ratios, slice(_INITIAL_PROBE_LISTS, None))
    )
    return _rank_hits(
        initial_hits.drop("rank").unionByName(_scan_lists(index, remaining_probes, k)),
        k,
    )


def calibrate_ratio(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> float:
    """Return the smallest distance ratio that reaches ``target_recall`` on a sample of queries."""
    sample_queries = _sample_vectors(queries, NUM_SAMPLE_QUERIES, queries.count())
    ground_truth = exact_search(index, sample_queries, k)
    postings_by_hit = index.postings.join(broadcast(ground_truth), "id").groupBy(
        "query_id", "id"
    )
    centroid_distances = distances(
        _normalize_queries(sample_queries["vector"], index.dimensions),
        index.graph.centroids,
    )
    ratios = centroid_distances / centroid_distances.min(axis=1, keepdims=True)
    np.put_along_axis(
        ratios,
        np.argsort(centroid_distances, axis=1)[:, :_INITIAL_PROBE_LISTS],
        1.0,
        axis=1,
    )
    ratios_by_query = dict(zip(sample_queries["id"].to_pylist(), ratios))
    required_ratios = [
        ratios_by_query[query_id][list_ids].min()
        for query_id, _, list_ids in postings_by_hit.agg(collect_list("list")).collect()
    ]
    return float(np.quantile(required_ratios or [1.0], target_recall, method="higher"))


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Estimate recall@k of ``results`` on queries sampled independently of the calibration set."""
    ground_truth = exact_search(
        index, _sample_vectors(queries, NUM_SAMPLE_QUERIES, queries.count(), seed=1), k
    )
    ground_truth = materialize(ground_truth, "true-hits")
    true_positives = results.join(
        broadcast(ground_truth), ["query_id", "id"], "left_semi"
    )
    return true_positives.count() / total if (total := ground_truth.count()) else 1.0


def exact_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run the brute-force equivalent of :func:`search` for a small in-memory set of queries."""
    queries = queries.append_column("bar", pa.array(np.full(queries.num_rows, -np.inf)))
    dimensions = index.dimensions
    tile_rows = index.tile_rows

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, tile_rows):
                yield from _compute_top_k_hits(
                    queries, batch.slice(start, tile_rows), dimensions, k
                ).to_batches()

    vectors = index.postings.filter(col("replica") == 0).select("id", "vector")
    return _rank_hits(vectors.mapInArrow(scan_batches, _HITS_SCHEMA), k)


def _sample_vectors(
    vectors: DataFrame, sample_size: int, num_vectors: int, seed: int = 0
) -> pa.Table:
    """Deterministically sample up to ``sample_size`` vectors by hashing their ids."""
    hash_fraction = xxhash64("id", lit(seed)) / 2.0**64 + 0.5
    candidates = vectors.filter(hash_fraction * num_vectors < 2 * sample_size + 30)
    return (
        candidates.orderBy(hash_fraction, "id")
        .limit(sample_size)
        .select("id", "vector")
        .toArrow()
    )


def _to_float64_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    return to_matrix(column, dimensions).astype(np.float64)


def _normalize_queries(
    queries: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Normalize queries to unit length, appending a zero for the augmented coordinate."""
    points = np.pad(_to_float64_matrix(queries, dimensions), ((0, 0), (0, 1)))
    return points / np.hypot.reduce(points, axis=1, keepdims=True)


def _assign_lists(
    select_lists: Callable[..., list[np.ndarray]], *extra_cols: Column
) -> Column:
    """Compute list ids by applying ``select_lists`` to batches of ``vector`` and ``extra_cols``."""

    def assign_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(select_lists(*columns), pa.list_(pa.int32()))

    return arrow_udf(assign_batch, "array<int>").asNondeterministic()(
        "vector", *extra_cols
    )


def _select_probe_lists(
    index: VectorIndex, ratio: Column | float, probe_slice: slice
) -> Column:
    """Return a slice of each query's candidate list ids, ordered by centroid distance."""
    graph, dimensions = index.graph, index.dimensions

    def select_lists(vectors: pa.Array, ratios: pa.Array) -> list[np.ndarray]:
        points_with_ratios = zip(
            _normalize_queries(vectors, dimensions), ratios.to_pylist()
        )
        return [
            graph.search(point, ratio, _INITIAL_PROBE_LISTS)[probe_slice]
            for point, ratio in points_with_ratios
        ]

    return _assign_lists(select_lists, lit(ratio))


def _count_rows_per_list(df: DataFrame, num_lists: int) -> list[int]:
    counts = dict(df.groupBy("list").count().collect())
    return [counts.get(list_id, 0) for list_id in range(num_lists)]


def _scan_lists(index: VectorIndex, routed_queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top hits in each of its ``lists``, using ``bar`` as the minimum score.

    To handle skew, large posting lists are split into pages and their queries into blocks. Each
    page-block pair forms its own tile, so groups stay small even if a third of all vectors are
    identical.
    """
    routed_queries = materialize(routed_queries, "routes")
    probes = routed_queries.select(
        explode("lists").alias("list"), "id", "vector", "bar"
    )

    def count_splits(sizes: list[int]) -> Column:
        counts = [math.ceil(size / index.tile_rows) for size in sizes]
        return collection_literal(counts, "array<int>")[col("list")]

    split_counts = {
        "page": count_splits(index.list_sizes),
        "block": count_splits(_count_rows_per_list(probes, len(index.list_sizes))),
    }

    def assign_tiles(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        df = df.filter(split_counts[replicate_col] > 0).withColumn(
            salt_col, pmod(F.hash("id"), split_counts[salt_col])
        )
        return df.withColumn(
            replicate_col, explode(sequence(lit(0), split_counts[replicate_col] - 1))
        )

    dimensions = index.dimensions

    def scan_tile(queries: pa.Table, postings: pa.Table) -> pa.Table:
        return _compute_top_k_hits(queries, postings, dimensions, k)

    tile_keys = ["list", "page", "block"]
    query_groups = assign_tiles(probes, "block", "page").groupBy(*tile_keys)
    posting_groups = assign_tiles(
        index.postings.drop("replica"), "page", "block"
    ).groupBy(*tile_keys)
    return query_groups.cogroup(posting_groups).applyInArrow(scan_tile, _HITS_SCHEMA)


def _compute_top_k_hits(
    queries: pa.Table, postings: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` postings that meet its threshold. Ties go to the smaller id."""
    postings = postings.sort_by("id")
    query_ids = np.asarray(queries["id"])
    posting_ids = np.asarray(postings["id"])
    query_matrix, posting_matrix = (
        _to_float64_matrix(table["vector"], dimensions) for table in (queries, postings)
    )
    # Deduplicate first, because matrix multiplication may round identical vectors differently.
    vector_bytes = posting_matrix.view(
        f"V{posting_matrix.itemsize * dimensions}"
    ).ravel()
    _, unique_indices, inverse_indices = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    scores = (query_matrix @ posting_matrix[unique_indices].T)[:, inverse_indices]
    tolerance = (
        1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(posting_matrix).max(initial=0)
    )
    eligible = scores >= (np.asarray(queries["bar"]) - tolerance)[:, None]
    eligible &= query_ids[:, None] != posting_ids
    for row in np.flatnonzero(eligible.sum(axis=1) > k):
        (candidates,) = eligible[row].nonzero()
        eligible[
            row, candidates[np.argsort(-scores[row, candidates], kind="stable")[k:]]
        ] = False
    rows, columns = eligible.nonzero()
    exact_scores = (query_matrix[rows] * posting_matrix[columns]).cumsum(axis=1)[:, -1]
    return pa.table(
        {"query_id": query_ids[rows], "id": posting_ids[columns], "score": exact_scores}
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Rank hits and keep each query's top ``k``, deduplicating hits found in several lists."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked = hits.select(
        "query_id", dense_rank().over(window).alias("rank"), "id", "score"
    )
    return ranked.filter(col("rank") <= k).distinct()
