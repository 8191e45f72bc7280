"""Connected components by iterative graph contraction.

In each pass, every node merges into the lowest-ranked node among itself and its neighbours, ranked
by a per-pass hash. The graph shrinks by a constant fraction per pass regardless of its topology, so
even a long chain needs only a logarithmic number of passes, each smaller than the last. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import materialize


def cluster_by_shared_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Cluster rows that are transitively connected by equal non-null values in any of ``columns``.

    Returns each ``key`` with its ``cluster_id`` (the cluster's smallest key) and ``cluster_size``.
    For each value, a row is linked only to the smallest key with that value, so a value shared by
    millions of rows produces one edge per row instead of one per pair.
    """
    df = materialize(df.select(key, *columns), "linkable-rows")
    join_key = ["column", "value"]
    unpivoted = df.unpivot(key, list(columns), *join_key).dropna(subset="value")
    key_ranges = unpivoted.groupBy(*join_key).agg(
        F.min(key).alias("a"), F.max(key).alias("last")
    )
    shared_values = key_ranges.filter(col("a") < col("last"))
    edges = lookup(
        unpivoted, shared_values, join_key, how="inner", spread_by=key
    ).withColumnRenamed(key, "b")

    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = lookup(
        components, clusters, "component", spread_by="node"
    ).withColumnRenamed("node", key)
    return df.join(members, key, "left").select(
        key,
        coalesce("cluster_id", key).alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, ignoring self-loops."""
    edges = _deduplicate_edges(raw_edges)
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        merges.append(_find_merge_targets(edges, pass_no=len(merges)))
        edges = _deduplicate_edges(_contract_edges(edges, merges[-1]))
    labels = merges.pop()
    while merges:
        labels = _resolve_merge_targets(merges.pop(), labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(normalized.filter(col("a") != col("b")).distinct(), "edges")


def _find_merge_targets(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours for this pass.

    The first pass ranks by id, so any star centred on its smallest id collapses in a single pass.
    """

    def rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(pass_no)) if pass_no else col(node_col)

    min_endpoint = when(rank("a") <= rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    merge_target = min_by("offer", rank("offer"))
    return materialize(
        candidates.groupBy("node").agg(merge_target.alias("component")), "merges"
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = lookup(
            contracted,
            merge_targets.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            spread_by=["a", "b"],
            hot=find_hot_keys(edges, endpoint),
        )
    return contracted.selectExpr("new_a AS a", "new_b AS b")


def _resolve_merge_targets(
    merge_targets: DataFrame, final_labels: DataFrame
) -> DataFrame:
    """Resolve one pass's merge targets to the final component labels from later passes."""
    joined = lookup(
        merge_targets,
        final_labels.toDF("component", "final"),
        "component",
        spread_by="node",
    )
    labels = joined.select("node", coalesce("final", "component").alias("component"))
    return materialize(labels, "components")
