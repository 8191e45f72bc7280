"""Table-level queries that run each corpus operator with its production settings.

The source directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    xxhash64,
)

from tillhouse.llm import (
    exact_copies,
    licenses,
    neighbours,
    packing,
    pieces,
    sharding,
    simhash,
)
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.license_texts import LICENSE_TEMPLATES
from tillhouse.llm.rows import text_or_empty
from tillhouse.llm.segmentation import count_words
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from tillhouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, strip_html

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# (label, phrase) pairs that indicate license terms anywhere in a document.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 8
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
MAX_SEQUENCE_TOKENS = 8_192


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to its words.

    The unigram model used for URL word segmentation is built from the text of all pages.
    """
    pages = read_table(spark, source, "pages")
    return classify_urls(pages, URL_RULES, count_words(pages, strip_html("html")))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the toxicity of every document, holding out 20% of them from training."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    is_held_out = _in_fold(0, of=5)
    score = fit_toxicity_model(docs, labels.filter(~is_held_out)).score("text")
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, ordered by text hash.

    Hash ordering randomizes the corpus and co-locates identical texts. Null text counts as empty.
    """
    text_bytes = text_or_empty("text").cast("binary")
    sharded_df = sharding.assign_shards(
        read_table(spark, source, "documents"),
        NUM_SHARDS,
        key=xxhash64(text_bytes),
        size=length(text_bytes) + 1,
        payload=crc32(text_bytes),
    )
    return sharded_df.select(
        "doc_id",
        "size",
        col("payload").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether decoding reproduces the original text.

    ``model`` is a local SentencePiece model path. It defaults to the model in ``TOKENIZER_DIR``.
    """
    model_path = (
        Path(model) if model else Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    vocabulary = pieces.Vocabulary.parse(model_path.read_bytes())
    encoded_df = read_table(spark, source, "documents").select(
        "doc_id", "text", pieces.encode("text", vocabulary).alias("token_ids")
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        array_size("token_ids").cast("long").alias("n_tokens"),
        pieces.decode("token_ids", vocabulary)
        .eqNullSafe(col("text"))
        .alias("round_trip"),
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """For every 20th id, search all embeddings for the top 20 neighbours by inner product."""
    vectors = neighbours.materialize_valid_vectors(
        read_table(spark, source, "embeddings")
    )
    queries = vectors.filter(col("id") % QUERY_SAMPLE_INTERVAL == 0)
    neighbours_df = neighbours.find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)
    return neighbours_df.withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack the ``documents`` table into training sequences using :func:`pack_documents`."""
    return pack_documents(read_table(spark, source, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences for a byte-level model.

    Each token is a UTF-8 byte or an end-of-document marker. A sequence holds up to 8,192 tokens,
    with no duplicate texts and at most two chunks per source.
    """
    return packing.pack_sequences(
        docs,
        MAX_SEQUENCE_TOKENS,
        tokens=octet_length(text_or_empty("text")) + 1,
        source="source",
        cluster=xxhash64(exact_copies.without_whitespace(text_or_empty("text"))),
        max_per_source=2,
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Scan every document for the base phrases and for the full license templates.

    ``score`` is the fraction of words covered by a match, and ``matches`` holds the matched spans.
    """
    scan = licenses.scan_licenses("text", [*BASE_PHRASES, *LICENSE_TEMPLATES])
    scanned_df = read_table(spark, source, "documents").select(
        "doc_id", scan.alias("scan")
    )
    matches = col("scan.matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(licenses.get_distinct_labels(base_matches), ",").alias(
            "base_labels"
        ),
        array_join(licenses.get_distinct_labels(matches), ",").alias("labels"),
        licenses.compute_match_coverage(col("scan")).alias("score"),
        matches,
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    duplicates_df = exact_copies.find_exact_duplicates(
        read_table(spark, source, "documents")
    )
    return duplicates_df.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components_df = simhash.find_near_duplicates(read_table(spark, source, "documents"))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
