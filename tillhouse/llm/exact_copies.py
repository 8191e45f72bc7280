"""Skew-aware exact deduplication that keeps the largest duplicate groups out of the shuffle.

A Misra-Gries sketch (Spark's ``freqItems``) returns a bounded set of candidate digests that is
guaranteed to include all frequent ones. A second pass computes their exact counts and selects their
canonical rows, which are broadcast so that their duplicates are resolved map-side. All other
digests are rare enough for a regular shuffle. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    replace,
    row_number,
    sha2,
    struct,
)

from tillhouse.llm.rows import collection_literal, text_or_empty, get_unused_column_name
from tillhouse.session import materialize

# Sketch size (at most 10,000). It bounds the broadcast size, and no shuffled digest accounts for
# more than 1 / SKETCH_COUNTERS of the rows.
SKETCH_COUNTERS = 5_000

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace: spaces and the characters from tab to carriage return."""
    for character in " \t\n\v\f\r":
        text = replace(text, lit(character))
    return text


def text_digest(
    text: Column | str, normalise: Normaliser = without_whitespace
) -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex. Null is treated as empty."""
    return sha2(normalise(text_or_empty(text)), 256)


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    normalise: Normaliser = without_whitespace,
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Return each row's id with its ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Each duplicate group keeps the row with the longest original text, then the smallest id (nulls
    last). Null text is treated as empty. Fully tied rows are counted separately and get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    ranked = docs.select(
        text_digest(text, normalise).alias("digest"), _rank(doc_id, text).alias("rank")
    )
    ranked = materialize(ranked, "digests")
    joined = ranked.join(
        broadcast(find_hot_digests(ranked, counters)), "digest", "left"
    )
    by_digest = Window.partitionBy("digest")
    infrequent = joined.filter(col("group_size").isNull()).withColumns(
        {
            "winner": F.min("rank").over(by_digest),
            "group_size": count("*").over(by_digest),
        }
    )
    resolved = joined.filter(col("group_size").isNotNull()).unionByName(infrequent)
    return resolved.select(
        col("rank.id").alias(doc_id),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("rank") == col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    normalise: Normaliser = without_whitespace,
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows :func:`find_exact_duplicates` keeps, unchanged.

    If several rows tie, only one is kept.
    """
    digest_col, rank_col, canonical_col, row_number_col = (
        get_unused_column_name(docs, name)
        for name in ("digest", "rank", "winner", "place")
    )
    keyed = docs.withColumns(
        {digest_col: text_digest(text, normalise), rank_col: _rank(doc_id, text)}
    )
    ranked = materialize(
        keyed.select(digest_col, rank_col).toDF("digest", "rank"), "digests"
    )
    hot_digests = (
        find_hot_digests(ranked, counters)
        .select("digest", "winner")
        .toDF(digest_col, canonical_col)
    )
    candidates = keyed.join(broadcast(hot_digests), digest_col, "left").filter(
        col(canonical_col).isNull() | (col(rank_col) == col(canonical_col))
    )
    numbered = candidates.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(digest_col).orderBy(rank_col)),
    )
    return numbered.filter(col(row_number_col) == 1).drop(
        digest_col, rank_col, canonical_col, row_number_col
    )


def find_hot_digests(ranked: DataFrame, counters: int) -> DataFrame:
    """Find each duplicated ``digest`` that exceeds 1 / ``counters`` of the materialized rows.

    Returns its exact ``group_size`` and its minimum ``rank`` as ``winner``.
    """
    (candidate_digests,) = ranked.stat.freqItems(
        ["digest"], support=1 / counters
    ).first()
    candidates = ranked.sparkSession.range(1, numPartitions=1).select(
        explode(collection_literal(candidate_digests, "array<string>")).alias("digest")
    )
    exact_counts = (
        ranked.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), count("*").alias("group_size"))
    )
    hot_digests = exact_counts.filter(
        col("group_size") > max(1, ranked.count() // counters)
    )
    return materialize(hot_digests.repartition(1), "winners")


def _rank(doc_id: str, text: str) -> Column:
    """Build a sort key that orders the canonical row first within its duplicate group."""
    return struct(
        (-length(text_or_empty(text))).alias("shortness"),
        col(doc_id).isNull().alias("anonymous"),
        col(doc_id).alias("id"),
    )
