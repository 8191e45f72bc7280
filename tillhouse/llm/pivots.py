"""Hamming distance similarity join on 64-bit fingerprints, using pivot filtering.

Each fingerprint gets a vector of Hamming distances to 48 fixed reference fingerprints, the pivots.
By the triangle inequality, no coordinate of two such vectors differs by more than the distance
between their fingerprints. Pairs are pruned using this lower bound, and exact distances are
computed only for the remaining candidates.

The pivot distances also determine partitioning. Each of 32 pivots differs from the first in its own
pair of bits, so flipping a bit changes only one of the 32 offsets (their distances relative to the
first pivot's). If the offsets are split into ``r + 1`` groups, fingerprints within ``r`` bits match
on at least one whole group and therefore share a cell. Oversized cells are subdivided on their
unused offsets. This keeps cells small regardless of input size or skew, without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from tillhouse.frames import union_all
from tillhouse.llm.batches import to_matrix
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

_BIT_PAIR_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
# Rows of a Hadamard matrix are 32 bits apart, so each one prunes different pairs.
_HADAMARD_PIVOTS = [
    sum((row & bit).bit_count() % 2 << bit for bit in range(64))
    for row in range(1, 60, 4)
]
PIVOTS = (0, *_BIT_PAIR_PIVOTS, *_HADAMARD_PIVOTS)

# Cells with more fingerprints than this are subdivided.
CELL_SIZE = 256


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct near-duplicate ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance``. For a dense
    cluster, a task emits one edge per fingerprint rather than every pair.
    """
    if not 0 <= max_distance < len(_BIT_PAIR_PIVOTS):
        raise ValueError(
            f"the distance must be from 0 to {len(_BIT_PAIR_PIVOTS) - 1} bits"
        )
    distances_df = fingerprints.select(
        "fingerprint", compute_pivot_distances("fingerprint").alias("distances")
    )
    cells = partition_into_cells(
        materialize(distances_df, "pivot-tables"), max_distance, max_cell_size
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", col("distances")[0]
    )
    return sorted_cells.mapInArrow(partial(_link_cells, max_distance), "a long, b long")


def compute_pivot_distances(fingerprint_col: str) -> Column:
    """Return an array of Hamming distances from ``fingerprint_col`` to each pivot."""
    signed_pivots = np.array(PIVOTS, np.uint64).view(np.int64)
    distance_exprs = (
        f"tinyint(bit_count({fingerprint_col} ^ bigint('{pivot}')))"
        for pivot in signed_pivots
    )
    return expr(f"array({', '.join(distance_exprs)})")


def partition_into_cells(
    distances_df: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Replicate each ``fingerprint`` and its ``distances`` to every ``cell`` it belongs to."""
    offsets = transform(
        F.slice("distances", 2, len(_BIT_PAIR_PIVOTS)),
        lambda distance: distance - col("distances")[0],
    )
    pending_df = distances_df.withColumns(
        {"cell": lit(0).cast("long"), "unused": offsets}
    )
    completed_dfs = []
    while True:
        entries = _subdivide_cells(pending_df, max_distance + 1)
        cell_sizes = (
            entries.filter(size("unused") > max_distance).groupBy("cell").count()
        )
        oversized_cells = materialize(
            cell_sizes.filter(col("count") > max_cell_size).select("cell"), "crowded"
        )
        if oversized_cells.isEmpty():
            return union_all([*completed_dfs, entries]).select(
                "cell", "fingerprint", "distances"
            )
        join_oversized = partial(
            lookup, entries, oversized_cells, "cell", spread_by="fingerprint"
        )
        completed_dfs.append(join_oversized(how="left_anti"))
        pending_df = materialize(join_oversized(how="left_semi"), "crowded-entries")


def _subdivide_cells(entries: DataFrame, num_groups: int) -> DataFrame:
    """Assign each entry to one subcell per group of its unused offsets."""
    replicated_df = entries.withColumn(
        "group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    group_offsets = F.filter("unused", lambda _, i: i % num_groups == col("group"))
    remaining_offsets = F.filter("unused", lambda _, i: i % num_groups != col("group"))
    subcell_cols = {
        "cell": xxhash64("cell", "group", group_offsets),
        "unused": remaining_offsets,
    }
    return replicated_df.withColumns(subcell_cols).drop("group")


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_cell(batches):
        fingerprints = entries["fingerprint"].to_numpy()
        distances = to_matrix(entries["distances"], len(PIVOTS))
        pairs = fingerprints[
            _find_candidate_pairs(entries["cell"].to_numpy(), distances, max_distance)
        ]
        is_match = (
            np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        )
        yield _to_star_edges(pairs[:, is_match])


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by cell so that no cell is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        entries = pa.Table.from_batches([*buffered, batch])
        cells = entries["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        if last_cell_start:
            yield entries.slice(0, last_cell_start)
        buffered = entries.slice(last_cell_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_candidate_pairs(
    cells: np.ndarray, distances: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) array of row index pairs that share a cell and pass the pivot filter.

    A pair passes if no pivot distance differs by more than ``max_distance``. Each cell is sorted by
    the first pivot distance, so a row's forward scan stops once that difference is too large.
    """
    candidate_pairs = [np.empty((2, 0), np.intp)]
    left, lag = np.arange(len(cells)), 1
    while len(left := left[left + lag < len(cells)]):
        same_cell = cells[left + lag] == cells[left]
        left = left[
            same_cell & (distances[left + lag, 0] - distances[left, 0] <= max_distance)
        ]
        candidates = left[
            np.abs(distances[left + lag] - distances[left]).max(axis=1) <= max_distance
        ]
        candidate_pairs.append(np.stack([candidates, candidates + lag]))
        lag += 1
    return np.hstack(candidate_pairs)


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Link each fingerprint to the smallest fingerprint in its connected component."""
    nodes, node_indices = np.unique(pairs.ravel(), return_inverse=True)
    left, right = node_indices.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[roots][is_leaf], "b": nodes[is_leaf]})
