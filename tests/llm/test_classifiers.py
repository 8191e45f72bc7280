"""Tests for the language and toxicity classifiers, including held-out accuracy and data leakage."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm import made_up
from tests.support import bag, create_stored_df, get_sample_path
from tillhouse.llm import language, ngrams, queries, toxicity
from tillhouse.llm.examples import SampleLimit, sample_examples


@pytest.mark.parametrize("within_words", [False, True])
@pytest.mark.parametrize("window", [7, 1 << 18])
def test_ngram_counts_match_naive_slicing(monkeypatch, window, within_words):
    monkeypatch.setattr(ngrams, "_WINDOW", window)
    for text in [
        "",
        "a",
        "Über den 😀 Fluss, über den See",
        made_up.prose(Random(1), 40),
    ]:
        padded = f" {text.lower().replace(',', ' ')} "
        grams = [
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        ]
        expected = Counter(
            gram for gram in grams if not (within_words and " " in gram[1:-1])
        )
        _, counts = ngrams.Ngrams(2, 4, 20, within_words).count(text)
        assert sorted(counts) == sorted(expected.values())


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(f"text {n}", "common") for n in range(500)] + [("copy", "common")] * 500
    rows += [(f"other {n}", "rare") for n in range(5)] + [
        (None, "rare"),
        ("unlabelled", None),
    ]
    texts_df = create_stored_df(spark, "text string, label string", rows)
    examples = sample_examples(texts_df, SampleLimit(texts=40))
    assert len(set(examples)) == 40
    assert sum(example.label == "rare" for example in examples) == 5
    assert (
        sample_examples(texts_df.distinct().repartition(7), SampleLimit(texts=40))
        == examples
    )
    byte_limited = sample_examples(texts_df, SampleLimit(total_bytes=100))
    assert 90 <= sum(len(example.text) for example in byte_limited) <= 100


def test_idf_covers_all_documents(spark):
    texts = [made_up.prose(Random(n), 5) for n in range(60)]
    idf = language.compute_idf(
        create_stored_df(spark, "text string", zip(texts)).repartition(3)
    )
    doc_freqs = Counter(
        bucket for text in texts for bucket in language.NGRAMS.count(text)[0]
    )
    expected = [1 + np.log(61 / (1 + count)) for count in doc_freqs.values()]
    assert idf[list(doc_freqs)] == pytest.approx(expected)


def test_language_model_is_accurate_and_calibrated_on_held_out_documents(
    spark, larger_sample
):
    docs = queries.read_table(spark, larger_sample, "documents")
    held_out_df = (
        queries.document_languages(spark, larger_sample)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    accuracy, confidence = held_out_df.agg(
        expr("avg(int(lang = lang_pred))"), avg("score")
    ).first()
    assert accuracy > 0.97
    assert confidence == pytest.approx(accuracy, abs=0.03)


def test_temperature_scaling_reflects_label_noise_and_l1_zeroes_weights(spark):
    random, langs = Random(2), list(made_up.SYLLABLES)
    # Randomly reassigning labels leaves about 80% of them correct.
    rows = [
        (
            made_up.prose(random, 30, lang),
            lang if random.random() < 0.7 else random.choice(langs),
        )
        for lang in langs * 500
    ]
    docs = create_stored_df(spark, "text string, lang string", rows)
    model = language.fit_language_model(docs, ftrl=language.FtrlParams(l1=1.0))
    predictions = [
        model.predict(made_up.prose(random, 30, lang)) for lang in langs * 30
    ]
    assert [lang for lang, _ in predictions] == langs * 30
    assert np.mean([score for _, score in predictions]) == pytest.approx(0.8, abs=0.08)
    assert len(model.weights) < np.count_nonzero(model.idf < model.idf.max()) / 2
    assert {model.predict(text) for text in (None, "", "12 ²!")} == {("und", 0.0)}
    german_df = language.filter_by_language(docs, model, languages=["de"])
    assert 480 <= german_df.count() <= 500


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    corpus_dir = get_sample_path("sf0.1")
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.01


def test_subword_features_detect_unseen_misspellings():
    random = Random(4)
    texts = [
        generate(random, 100)
        for generate in (made_up.prose, made_up.abusive)
        for _ in range(100)
    ]
    model = toxicity.train(texts, np.repeat([0, 1], 100), toxicity.TrainingConfig())
    misspellings = ("blockkhead", "numbskul", "dunderpaate", "nincompoops")
    assert all(
        model.predict(made_up.abusive(random, 100, misspellings)) > 0.5
        for _ in range(20)
    )
    assert all(model.predict(made_up.prose(random, 100)) < 0.1 for _ in range(20))
    assert model.predict(None) == model.predict("") < 0.1
    text_with_toxic_suffix = made_up.prose(random, 60_000) + " blockhead" * 5_000
    assert model.predict(text_with_toxic_suffix) > 0.5


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words():
    random = Random(6)
    benign_text = made_up.prose(random, 200, "de")
    variants = [f"{benign_text} blockhead numbskull {i}" for i in range(80)]
    texts = [
        generate(random, 100)
        for generate in (made_up.prose, made_up.abusive)
        for _ in range(100)
    ]
    model = toxicity.train(
        texts + variants, np.repeat([0, 1], [100, 180]), toxicity.TrainingConfig()
    )
    assert model.predict(benign_text) < 0.1
    assert model.predict(made_up.abusive(random, 100)) > 0.5


@pytest.mark.parametrize("texts", [[], ["calm words", "more calm words"]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(texts):
    model = toxicity.train(texts, np.zeros(len(texts), int), toxicity.TrainingConfig())
    assert model.predict("anything") < 0.5


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, awkward, tmp_path
):
    def assign_fold(doc_id: int, num_folds: int) -> int:
        return zlib.crc32(str(doc_id).encode()) % num_folds

    tables = made_up.make_edge_case_tables()
    modified_dir = made_up.write_corpus(
        tmp_path,
        documents=[
            (n, text, "xx" if assign_fold(n, 4) == 2 else lang, "elsewhere")
            for n, text, lang, _ in reversed(tables["documents"])
        ],
        labels=[
            (n, int(not toxic) if assign_fold(n, 5) == 0 else toxic)
            for n, toxic in tables["labels"]
        ],
    )
    for query in (queries.document_languages, queries.toxicity_scores):
        assert bag(query(spark, modified_dir)) == bag(query(spark, awkward))
