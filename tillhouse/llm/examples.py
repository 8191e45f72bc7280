"""Shared classifier utilities: bounded sampling of labelled texts, and softmax."""

from __future__ import annotations

from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tillhouse.frames import create_literal_df
from tillhouse.llm.rows import collection_literal
from tillhouse.session import materialize

MAX_LABELS = 1000


class Example(NamedTuple):
    """An untruncated text and its label."""

    text: str
    label: str


@dataclass(frozen=True)
class SampleLimit:
    """Upper bounds on a classifier's training sample, independent of corpus size."""

    texts: int = 6_000
    total_bytes: int = 32 << 20


def sample_examples(
    docs: DataFrame, limit: SampleLimit, labels: DataFrame | None = None
) -> list[Example]:
    """Sample distinct examples, in random order, from rows with non-null ``text`` and ``label``.

    Both columns are strings. Labels may instead come from ``labels``, joined on ``id`` without
    shuffling the text. The sample is balanced across labels as far as their sizes allow. Selection
    is by text hash, so it is unaffected by duplicates, row order or partitioning.
    """
    hashed = docs.filter(col("text").isNotNull()).withColumn("tag", xxhash64("text"))
    metadata = hashed.withColumn("bytes", octet_length("text")).drop("text")
    labelled = metadata if labels is None else metadata.join(labels.distinct(), "id")
    candidates = labelled.select("tag", "label", "bytes").dropna().distinct()
    selected = _select_candidates(materialize(candidates, "examples"), limit)

    selected_hashes = create_literal_df(
        docs.sparkSession, [(text_hash,) for text_hash, _ in selected], "tag long"
    )
    sampled = hashed.join(
        broadcast(selected_hashes), "tag", "left_semi"
    ).dropDuplicates(["tag"])
    text_by_hash = dict(sampled.select("tag", make_valid_utf8("text")).collect())
    Random(0).shuffle(selected)
    return [Example(text_by_hash[text_hash], label) for text_hash, label in selected]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _select_candidates(
    candidates: DataFrame, limit: SampleLimit
) -> list[tuple[int, str]]:
    label_counts = dict(
        candidates.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    # Approximate each example's rank within its label, ordered by hash.
    approx_rank = (col("tag") / 2.0**64 + 0.5) * collection_literal(
        label_counts, "map<string,long>"
    )[col("label")]
    selected, remaining_bytes = [], limit.total_bytes
    for text_hash, label, num_bytes in (
        candidates.orderBy(approx_rank, "tag", "label").limit(limit.texts).collect()
    ):
        if num_bytes <= remaining_bytes:
            selected.append((text_hash, label))
            remaining_bytes -= num_bytes
    return selected
