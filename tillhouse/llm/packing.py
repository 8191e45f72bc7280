"""Best-fit packing of documents into training sequences, keeping related documents separate.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve
language modeling", ICML 2024). Chunks are hash-partitioned into pools of a few thousand, which
distributes every source and cluster evenly. Each pool is packed in one task using best-fit
decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.rows import as_column, materialize_with_salt

CHUNKS_PER_POOL = 4_096

_REMAINING_CAPACITY_KEY = attrgetter("room")


@dataclass
class _Bin:
    """A sequence being packed. Bitmasks track the sources and clusters that are at their limit."""

    number: int
    room: int
    sources: int = 0
    clusters: int = 0
    chunks_by_source: Counter = field(default_factory=Counter)

    def take(self, length: int, source: int, cluster: int, max_per_source: int) -> None:
        self.room -= length
        self.clusters |= cluster
        self.chunks_by_source[source] += 1
        if self.chunks_by_source[source] == max_per_source:
            self.sources |= source


def pack_sequences(
    docs: DataFrame,
    capacity: int,
    *,
    tokens: Column | str,
    source: Column | str,
    cluster: Column | str,
    doc_id: str = "doc_id",
    max_per_source: int = 1,
    pool_chunks: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``capacity`` tokens.

    ``tokens`` is each row's token count. A sequence holds at most one chunk per duplicate
    ``cluster`` and ``max_per_source`` chunks per ``source``; nulls never conflict. Returns one row
    per chunk: the document id, ``source``, ``cluster``, ``start`` within the document, ``length``,
    ``sequence_id`` (unique but not consecutive) and ``offset`` within the sequence.

    A null or non-positive token count produces one empty chunk with no sequence. Duplicate rows and
    rows with a null id are packed normally. Other columns are ignored. Empty input returns no rows.
    """
    if min(capacity, max_per_source, pool_chunks) < 1:
        raise ValueError("capacity, max_per_source and pool_chunks must be positive")
    doc_lengths = docs.select(
        col(doc_id).alias("id"),
        as_column(source).alias("source"),
        as_column(cluster).alias("cluster"),
        greatest(as_column(tokens).cast("long"), lit(0)).alias("tokens"),
    )
    chunk_starts = sequence(lit(0), greatest(col("tokens") - 1, lit(0)), lit(capacity))
    exploded_df = materialize_with_salt(doc_lengths, "lengths").withColumn(
        "start", explode(chunk_starts)
    )
    num_pools = max(1, math.ceil(exploded_df.count() / pool_chunks))
    chunks = exploded_df.select(
        pmod(xxhash64("ticket", "start"), lit(num_pools)).alias("pool"),
        "ticket",
        "id",
        "source",
        "cluster",
        "start",
        least(col("tokens") - col("start"), lit(capacity)).alias("length"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, max_per_source)

    schema = StructType(list(chunks.schema)).add("bin", "long").add("offset", "long")
    assignments = chunks.groupBy("pool").applyInArrow(pack_pool, schema.toNullable())
    return assignments.select(
        col("id").alias(doc_id),
        "source",
        "cluster",
        "start",
        "length",
        (shiftleft("pool", 32) + col("bin")).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(
    assignments: DataFrame, docs: DataFrame, token_ids_col: str, doc_id: str = "doc_id"
) -> DataFrame:
    """Build token sequences from the output of :func:`pack_sequences`. Document ids must be unique.

    Returns one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets``
    of its chunks, from which attention masks can be derived.
    """
    assignments_by_doc = assignments.filter(col("sequence_id").isNotNull()).groupBy(
        col(doc_id).alias("id")
    )
    chunks = assignments_by_doc.agg(
        collect_list(struct("sequence_id", "offset", "start", "length")).alias("chunks")
    )
    doc_tokens = docs.select(
        col(doc_id).alias("id"), col(token_ids_col).alias("tokens")
    )

    def attach_tokens(chunk: Column) -> Column:
        tokens = F.slice(
            "tokens", (chunk["start"] + 1).cast("int"), chunk["length"].cast("int")
        )
        return chunk.withField("tokens", tokens)

    token_chunks = chunks.join(doc_tokens, "id").select(
        "id", inline(transform("chunks", attach_tokens))
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "id", "tokens")))
    sequences = token_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        flatten("parts.tokens").alias("token_ids"),
        col("parts.id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_pool(pool: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    """Assign each chunk a ``bin`` and ``offset``. The result is independent of input row order."""
    tie_breakers = [
        (name, "ascending") for name in ("ticket", "start", "source", "cluster")
    ]
    pool = pool.sort_by([("length", "descending"), *tie_breakers])
    chunks = zip(
        pool["length"].to_pylist(),
        _encode_bitmasks(pool["source"]),
        _encode_bitmasks(pool["cluster"]),
    )
    open_bins: list[_Bin] = []
    bin_ids, offsets, num_bins = [], [], 0
    for length, source, cluster in chunks:
        if not length:
            break
        best_bin = _pop_best_fit_bin(open_bins, length, source, cluster)
        if best_bin is None:
            best_bin = _Bin(num_bins, capacity)
            num_bins = num_bins + 1
        bin_ids.append(best_bin.number)
        offsets.append(capacity - best_bin.room)
        best_bin.take(length, source, cluster, max_per_source)
        if best_bin.room:
            insort(open_bins, best_bin, key=_REMAINING_CAPACITY_KEY)
    null_padding = [None] * (pool.num_rows - len(bin_ids))
    to_int64_array = partial(pa.array, type=pa.int64())
    pool = pool.append_column("bin", to_int64_array(bin_ids + null_padding))
    return pool.append_column("offset", to_int64_array(offsets + null_padding))


def _pop_best_fit_bin(
    open_bins: list[_Bin], length: int, source: int, cluster: int
) -> _Bin | None:
    """Remove and return the tightest-fitting bin with no source or cluster conflict, if any."""
    for index in range(
        bisect_left(open_bins, length, key=_REMAINING_CAPACITY_KEY), len(open_bins)
    ):
        candidate = open_bins[index]
        if not (candidate.sources & source or candidate.clusters & cluster):
            return open_bins.pop(index)
    return None


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value to a unique bit, which avoids false conflicts. Null maps to 0."""
    bit_positions: dict = {}
    return [
        0 if value is None else 1 << bit_positions.setdefault(value, len(bit_positions))
        for value in values.to_pylist()
    ]
