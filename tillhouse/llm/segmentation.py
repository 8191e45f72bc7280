"""Word segmentation of concatenated names such as ``cheappills`` using a unigram model.

The model is an arbitrarily large table of corpus word counts. Each distinct name is joined only to
the words it contains, and the Viterbi algorithm selects the most likely segmentation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from tillhouse.llm.batches import map_values
from tillhouse.llm.rows import text_or_empty
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

# Longer words are always treated as out-of-vocabulary (OOV).
MAX_WORD_LETTERS = 32
# An OOV word gets the probability of a word seen once, divided by ten for each of its letters.
_UNKNOWN_LETTER_LOG_PROB = -math.log(10)
_DIGEST_LETTERS = 64


def extract_letter_runs(text: Column | str) -> Column:
    """Extract the lowercased runs of letters from a text. Null yields an empty array."""
    return array_remove(split(lower(text_or_empty(text)), r"\P{L}+"), "")


def count_words(docs: DataFrame, text: Column | str) -> DataFrame:
    """Materialize a ``word``/``count`` table over the full text of all documents."""
    words_df = docs.select(explode(extract_letter_runs(text)).alias("word"))
    return materialize(words_df.groupBy("word").count(), "unigrams")


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct non-empty ``name`` into ``words`` that concatenate back to it.

    Ties prefer a known word over an OOV word, then the longer final word. The cost per name is
    linear in its length.
    """
    total_count = unigrams.agg(F.sum("count")).first()[0] or 1
    # A name explodes into one span per offset and length, so long names use a hash as the join key.
    join_key = when(length("name") < _DIGEST_LETTERS, col("name")).otherwise(
        sha2("name", 256)
    )
    names = (
        names.select("name")
        .filter(length("name") > 0)
        .distinct()
        .withColumn("key", join_key)
    )
    names = materialize(names, "names")
    # The unigram table is ten times larger in memory than on disk, so avoid an implicit broadcast.
    matched_spans_df = lookup(
        _generate_candidate_spans(names),
        unigrams,
        "word",
        how="inner",
        spread_by=["key", "start"],
        strategy="auto",
    )
    span = struct("start", "end", log(col("count") / total_count).alias("chance"))
    lattices_df = matched_spans_df.groupBy("key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    viterbi = partial(_viterbi_segment, -math.log(total_count))
    return names.join(lattices_df, "key", "left").select(
        "name",
        map_values(viterbi, struct("name", "spans"), "array<string>").alias("words"),
    )


def _generate_candidate_spans(names: DataFrame) -> DataFrame:
    """Explode names into candidate ``word`` substrings with ``key``, ``start`` and ``end``."""
    lookaheads = regexp_extract_all(
        "name", lit(f"(?s)(?=(.{{1,{MAX_WORD_LETTERS}}})).")
    )
    offsets_df = names.select("key", posexplode(lookaheads).alias("start", "ahead"))
    return offsets_df.withColumn(
        "letters", explode(sequence(lit(1), length("ahead")))
    ).select(
        "key",
        "start",
        (col("start") + col("letters")).alias("end"),
        left("ahead", "letters").alias("word"),
    )


def _viterbi_segment(seen_once: float, lattice: dict) -> list[str]:
    name = lattice["name"]
    spans_by_end = defaultdict(list)
    for span in lattice["spans"] or ():
        spans_by_end[span["end"]].append(span)
    # For each prefix, track the best log-probability and the start offset of its last word.
    best, best_oov = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(best_oov, (best[-1][0] + seen_once, end - 1), key=_get_score)
        best_oov = score + _UNKNOWN_LETTER_LOG_PROB, start
        candidates = [
            (best[s["start"]][0] + s["chance"], s["start"]) for s in spans_by_end[end]
        ]
        best.append(max([*candidates, best_oov], key=_get_score))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _get_score(reading: tuple[float, int]) -> float:
    return reading[0]
