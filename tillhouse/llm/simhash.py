"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002).

Texts are fingerprinted in one pass. Documents are grouped by fingerprint before the similarity
search, so a million duplicates cost the same to search as one. :mod:`tillhouse.llm.pivots` then
links the distinct fingerprints.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from tillhouse.llm.batches import map_values
from tillhouse.llm.pivots import link_fingerprints
from tillhouse.llm.rows import text_or_empty, get_unused_column_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Matches the seed of Spark's ``xxhash64``, so fingerprints can be reproduced in SQL.
_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text
    yields zero.
    """
    text_bytes = text_or_empty(text).cast("binary")
    return map_values(partial(_compute_simhash, shingle_words), text_bytes, "long")


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id with its ``fingerprint`` and ``component_id``.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, including those of empty
    and null texts. ``component_id`` is the smallest id in the connected component, and is null only
    if all its ids are null. Duplicate rows get the same result. Other columns are dropped, and
    empty input yields empty output.
    """
    fingerprints_df = _materialize_fingerprints(docs, doc_id, text, shingle_words)
    representatives_df = _find_component_representatives(
        fingerprints_df, max_distance
    ).filter("shared")
    joined_df = lookup(
        fingerprints_df, representatives_df, "fingerprint", spread_by="row"
    )
    return joined_df.select(
        col("row.id").alias(doc_id),
        "fingerprint",
        coalesce("leader", "row")["id"].alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one unmodified row per connected component.

    The row with the smallest id is kept. A text hash breaks ties between duplicate or null ids.
    """
    fingerprints_df = _materialize_fingerprints(docs, doc_id, text, shingle_words)
    key_col = get_unused_column_name(docs, "row")
    representatives_df = _find_component_representatives(
        fingerprints_df, max_distance
    ).filter(col("leader") == col("first"))
    # Duplicate rows are dropped before the shuffle. A non-struct key lets the join reuse that shuffle.
    deduped_df = docs.withColumn(
        key_col, _row_key(doc_id, text).cast("string")
    ).dropDuplicates([key_col])
    retained_keys_df = representatives_df.select(
        col("leader").cast("string").alias(key_col)
    )
    return deduped_df.join(
        retained_keys_df, deduped_df[key_col] == retained_keys_df[key_col], "left_semi"
    ).drop(key_col)


def _materialize_fingerprints(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int
) -> DataFrame:
    fingerprints_df = docs.select(
        _row_key(doc_id, text).alias("row"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return materialize(fingerprints_df, "fingerprints")


def _find_component_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each fingerprint's ``first`` row and its component's representative (``leader``).

    ``shared`` is true if any row other than the representative has that fingerprint.
    """
    groups_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("row").alias("first"), count("*").alias("rows")
    )
    groups_df = materialize(groups_df, "fingerprint-classes")
    components_df = connected_components(link_fingerprints(groups_df, max_distance))
    members_df = components_df.withColumnRenamed("node", "fingerprint").join(
        groups_df, "fingerprint"
    )
    component_min_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    nodes_df = lookup(components_df, component_min_df, "component", spread_by="node")
    representative = coalesce("leader", "first")
    representatives_df = groups_df.join(
        nodes_df, groups_df["fingerprint"] == nodes_df["node"], "left"
    ).select(
        "fingerprint",
        "first",
        representative.alias("leader"),
        ((col("rows") > 1) | (representative != col("first"))).alias("shared"),
    )
    return materialize(representatives_df, "leaders")


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key that sorts rows by id, nulls last, and is equal only for duplicate rows."""
    return struct(
        col(doc_id).isNull().alias("anonymous"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    # bytes.lower() and bytes.split() act on ASCII characters only.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
