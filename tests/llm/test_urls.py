"""Tests for URL rules, word segmentation and the naive Bayes model. All URLs are synthetic."""

from __future__ import annotations

import math
from random import Random

import pytest

from tests.support import bag, create_stored_df
from tillhouse.llm import segmentation, urls
from tillhouse.llm.queries import URL_RULES

WORD_COUNTS = {
    "cheap": 30,
    "pills": 20,
    "pill": 25,
    "s": 5,
    "city": 40,
    "library": 30,
    "deals": 10,
}


def unigrams(spark, counts=WORD_COUNTS):
    return create_stored_df(spark, "word string, count long", counts.items())


def test_word_counts_exclude_html_markup(spark):
    pages = create_stored_df(
        spark, "html string", [("<p class=x>Café, café&amp;<b>tea</b>2",), (None,)]
    )
    word_counts = segmentation.count_words(pages, urls.strip_html("html"))
    assert bag(word_counts) == bag([("café", 2), ("tea", 1)])


def test_viterbi_finds_most_likely_segmentation(either):
    rng = Random(8)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices("abcdé", k=rng.randint(1, max_length)))

    counts = {random_string(3): rng.randint(1, 50) for _ in range(14)}
    total = sum(counts.values())

    def log_prob(word: str) -> float:
        return math.log(counts.get(word, 10.0 ** -len(word)) / total)

    def max_log_prob(name: str) -> float:
        splits = range(1, len(name) + 1)
        return max(
            (log_prob(name[:n]) + max_log_prob(name[n:]) for n in splits), default=0
        )

    names = {random_string(10) for _ in range(60)}
    input_df = create_stored_df(either, "name string", zip([*names, *names, None, ""]))
    segmentations = segmentation.segment_names(
        input_df, unigrams(either, counts)
    ).collect()
    assert sorted("".join(words) for _, words in segmentations) == sorted(names)
    for name, words in segmentations:
        assert sum(map(log_prob, words)) == pytest.approx(max_log_prob(name))


def test_naive_bayes_scores_match_formula(either):
    rows = [(1, True, ["a", "a", "b"]), (2, False, ["b"]), (3, False, ["c"])]
    rows += [(4, None, ["a", "a", "c", "unseen"]), (5, None, [])]
    examples = create_stored_df(
        either, "serial long, blocked boolean, tokens array<string>", rows
    )
    scores = dict(urls.compute_naive_bayes_scores(examples).collect())
    block_weight = 2 * (3 / 6) ** 2 * (1 / 6)
    allow_weight = 3 * (1 / 5) ** 2 * (2 / 5)
    assert [scores[4], scores[5]] == pytest.approx(
        [block_weight / (block_weight + allow_weight), 2 / 5]
    )


def test_classification_applies_rules_then_falls_back_to_model(spark):
    expected = {
        "https://WWW.Example.org/en/12?x=1": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"),
        "https://notexample.org/es/": ("org/", "allow"),
        "https://citylibrary.org/": ("org/", "allow"),
        "https://citylibrary.com/fr/": ("com/fr/", "allow"),
        "https://cheappills.com/fr/": ("com/fr/", "allow"),
        "https://cheappills.net/": (None, "block"),
        "https://cheapdeals.net/": (None, "block"),
        "https://librarycity.edu/": (None, "allow"),
        "https://citylibrary.org": (None, "allow"),
        None: (None, "allow"),
    }
    pages = create_stored_df(spark, "page_id long, url string", enumerate(expected))
    rows = (
        urls.classify_urls(pages, URL_RULES, unigrams(spark))
        .orderBy("page_id")
        .collect()
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == list(expected.values())
    assert (rows[0]["host"], rows[0]["path"]) == ("www.example.org", "/en/12")
    assert (rows[5]["host_words"], rows[5]["path_words"]) == (
        ["cheap", "pills", "com"],
        ["fr"],
    )


def test_rule_table_lookup_matches_brute_force(either):
    rng = Random(5)

    def random_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "org", "net", ""], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (rng.choice([urls.ALLOW, urls.BLOCK]), *random_host_and_path())
        for _ in range(150)
    ]
    url_parts = [random_host_and_path() for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in [*rules, (urls.BLOCK, "b.net", "")]
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected += [(page_id, *max(matching_rules)[1:])] if matching_rules else []
    rules_with_nulls = [
        (urls.BLOCK, "b.net", None),
        (None, "a.org", "/x"),
        (urls.BLOCK, None, "/"),
    ]
    rules_df = create_stored_df(
        either, "verdict string, host string, path string", rules * 2 + rules_with_nulls
    )
    page_rows = enumerate(f"https://{host}{path}" for host, path in url_parts)
    pages = create_stored_df(either, "page_id long, url string", page_rows)
    result = urls.classify_urls(pages, rules_df, unigrams(either))
    assert result.count() == 300 > len(expected)
    assert bag(result.dropna(subset="rule"), "page_id", "verdict", "rule") == bag(
        expected
    )


def test_long_urls_are_segmented_without_truncation(spark):
    url = f"https://{'city.' * 5_000}net/{'cheappills' * 10_000}\U00010428library"
    pages = create_stored_df(spark, "page_id long, url string", [(1, url)])
    result = urls.classify_urls(pages, [], unigrams(spark)).first()
    assert result["host_words"] == ["city"] * 5_000 + ["net"]
    assert result["path_words"] == ["cheap", "pills"] * 10_000 + [
        "\U00010428",
        "library",
    ]
