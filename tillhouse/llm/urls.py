"""Rule-based URL filtering, with a naive Bayes fallback for URLs that match no rule.

Hosts and paths are segmented into words first, so ``casino`` is detected inside longer strings.
The model is trained on all URLs labeled by the rules or by a list of blocked words. Rules, word
counts and model weights stay in DataFrames, so none of them has a size limit.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    flatten,
    length,
    lit,
    log,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from tillhouse.frames import create_literal_df
from tillhouse.llm.rows import collection_literal, text_or_empty
from tillhouse.llm.segmentation import extract_letter_runs, segment_names
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords for common blocklist categories: advertising, adult, drugs, gambling, piracy and spam.
BLOCKED_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased host and its path. Both are empty without a ``://``."""
    host, path = (
        regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def strip_html(html: Column | str) -> Column:
    """Replace HTML tags and character references with spaces."""
    return regexp_replace(text_or_empty(html), r"<[^<>]*+>|&#?\w++;", " ")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[UrlRule],
    unigrams: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    *,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return each row's id with its ``host``, ``path``, ``rule``, ``verdict``, score and words.

    ``rules`` may be a DataFrame with the fields of :class:`UrlRule`. A null path matches every
    path, and rules with a null host or verdict are ignored. The longest matching rule applies, with
    block taking precedence on ties. If no rule matches, the URL is blocked when ``block_score``,
    the model's probability, exceeds 0.5. ``host_words`` and ``path_words`` hold the host and path
    segmented using the word counts in ``unigrams``.

    A URL without words, such as a null or malformed one, scores the model's prior. Without training
    data, every URL scores 0.5. Duplicate rows and rows with a null id are classified like any
    other. Other columns are ignored, and empty input produces empty output.
    """
    if not isinstance(rules, DataFrame):
        rules = create_literal_df(
            pages.sparkSession, rules, "verdict string, host string, path string"
        )
    host, path = parse_host_and_path(url_col)
    parsed = pages.select(
        col(id_col).alias("id"), host.alias("host"), path.alias("path")
    )
    parsed = materialize(
        parsed.withColumn("serial", monotonically_increasing_id()), "urls"
    )
    urls = parsed.join(_tokenize_urls(parsed, unigrams), "serial")
    urls = urls.join(_match_longest_rules(parsed, rules), "serial", "left")
    urls = materialize(urls, "addresses")

    has_blocked_word = arrays_overlap(
        "host_words", collection_literal(list(blocked_words), "array<string>")
    )
    examples = urls.select(
        "serial",
        when(has_blocked_word, True)
        .otherwise(col("rule.verdict") == BLOCK)
        .alias("blocked"),
        concat(_prefix_tokens("host"), _prefix_tokens("path")).alias("tokens"),
    )
    predicted_verdict = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return urls.join(compute_naive_bayes_scores(examples), "serial").select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "block_score",
        "host_words",
        "path_words",
    )


def compute_naive_bayes_scores(examples: DataFrame) -> DataFrame:
    """Compute a multinomial naive Bayes ``block_score`` for each ``serial`` from its ``tokens``.

    The model is fitted with add-one smoothing on all rows with a non-null ``blocked`` label.
    Out-of-vocabulary tokens do not affect the score.
    """
    tokens = examples.select(
        "serial", "blocked", explode_outer("tokens").alias("token")
    )
    class_counts = [
        count_if("blocked").alias("bad"),
        count_if(~col("blocked")).alias("good"),
    ]
    token_counts = materialize(
        tokens.dropna().groupBy("token").agg(*class_counts), "token-counts"
    )
    num_blocked, num_allowed = examples.agg(*class_counts).first()
    blocked_freq = col("bad") + 1
    allowed_freq = col("good") + 1
    blocked_total, allowed_total = token_counts.agg(
        F.sum(blocked_freq), F.sum(allowed_freq)
    ).first()

    log_likelihood_ratio = log(blocked_freq / (blocked_total or 1)) - log(
        allowed_freq / (allowed_total or 1)
    )
    by_example = lookup(tokens, token_counts, "token", spread_by="serial").groupBy(
        "serial"
    )
    log_odds = math.log((num_blocked + 1) / (num_allowed + 1)) + zeroifnull(
        F.sum(log_likelihood_ratio)
    )
    return by_example.agg((1 / (1 + exp(-log_odds))).alias("block_score"))


def _match_longest_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``serial`` with the ``name`` and ``verdict`` of its longest ``rule``.

    A URL is joined only to the rules for its own host and parent domains.
    """
    prefix = text_or_empty("path")
    name = concat("host", prefix)
    rule = struct(length(name).alias("length"), "verdict", name.alias("name"))
    rules = rules.dropna(subset=["verdict", "host"]).select("host", prefix, rule)
    rules = materialize(rules.toDF("domain", "prefix", "rule").distinct(), "rules")
    (max_depth,) = rules.agg(F.max(size(split("domain", r"\.")))).first()

    host_suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, (max_depth or 1) + 1)
    ]
    domains = parsed.withColumn(
        "domain", explode(array_distinct(array(*host_suffixes)))
    )
    matched = lookup(
        domains,
        rules,
        "domain",
        how="inner",
        where=startswith("path", "prefix"),
        spread_by="serial",
    )
    return matched.groupBy("serial").agg(F.max("rule").alias("rule"))


def _tokenize_urls(parsed: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return ``host_words`` and ``path_words`` for each ``serial``, preserving word order."""
    letter_runs = parsed.withColumn(
        "in_host", size(extract_letter_runs("host"))
    ).select(
        "serial",
        "in_host",
        posexplode_outer(
            concat(extract_letter_runs("host"), extract_letter_runs("path"))
        ).alias("at", "name"),
    )
    segmentations = materialize(segment_names(letter_runs, unigrams), "readings")

    def collect_words(condition: Column) -> Column:
        sorted_runs = sort_array(collect_list(when(condition, struct("at", "words"))))
        return flatten(sorted_runs["words"])

    is_host = col("at") < col("in_host")
    by_url = lookup(letter_runs, segmentations, "name", spread_by="serial").groupBy(
        "serial"
    )
    return by_url.agg(
        collect_words(is_host).alias("host_words"),
        collect_words(~is_host).alias("path_words"),
    )


def _prefix_tokens(url_part: str) -> Column:
    """Prefix each word with the URL part it comes from, ``host:`` or ``path:``."""
    return transform(
        f"{url_part}_words", lambda word: concat(lit(f"{url_part}:"), word)
    )
