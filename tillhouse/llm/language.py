"""Language identification by sparse multinomial logistic regression.

Texts are encoded as TF-IDF vectors of character n-grams. Spark counts document frequencies over all
labelled texts. The weights are fitted on a bounded sample by follow-the-regularised-leader (FTRL)
with elastic-net penalties (McMahan et al., "Ad click prediction", KDD 2013). Probabilities are
calibrated by temperature scaling on a holdout split of the sample (Guo et al., ICML 2017).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillhouse.llm.batches import map_texts
from tillhouse.llm.examples import Example, SampleLimit, sample_examples, softmax
from tillhouse.llm.ngrams import Ngrams
from tillhouse.llm.rows import get_unused_column_name

UNDETERMINED = "und"
NGRAMS = Ngrams(shortest=1, longest=3, bits=18)

_HOLDOUT_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative loss.

        A weight is exactly zero where ``abs(linear) <= l1``.
        """
        soft_thresholded = linear - linear.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size is bounded by the number of n-gram buckets and languages."""

    languages: tuple[str, ...]
    idf: np.ndarray
    # Maps each bucket to its row in ``weights``. Buckets with all-zero weights share row 0.
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted ``language`` and its probability, ``score``.

        Ties are broken alphabetically. Returns ``und`` with a score of 0 if the text is null or has
        no letters, or if the model has no languages.
        """
        return map_texts(self.predict, text, "struct<language:string,score:double>")

    def predict(self, text: str | None) -> tuple[str, float]:
        """Predict the language and score for a single text. See :meth:`identify`."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        buckets, values = _tf_idf(text, self.idf)
        return values @ self.weights.take(self.row_of.take(buckets), axis=0)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    *,
    limit: SampleLimit = SampleLimit(),
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Fit on rows with non-null text and language. Without any, the model has no languages."""
    labelled = docs.select(
        col(text).cast("string").alias("text"),
        col(language).cast("string").alias("label"),
    ).dropna()
    idf = compute_idf(labelled)
    examples = [
        example
        for example in sample_examples(labelled, limit)
        if _has_letter(example.text)
    ]
    languages = tuple(sorted({example.label for example in examples}))
    train, holdout = _split_holdout(examples)

    weights = _fit_ftrl(train, languages, idf, ftrl)
    nonzero = weights.any(axis=1)
    bucket_to_row = np.where(nonzero, nonzero.cumsum(), 0).astype(np.int32)
    model = LanguageModel(
        languages, idf, bucket_to_row, np.insert(weights[nonzero], 0, 0.0, axis=0)
    )
    return replace(model, temperature=_calibrate_temperature(model, holdout))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows identified as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. Texts that are null or have no letters are always dropped, and a
    model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    prediction_col = get_unused_column_name(docs, "found")
    is_allowed = col(prediction_col)["language"].isin(
        list(languages or model.languages)
    )
    scored = docs.withColumn(prediction_col, model.identify(text))
    return scored.filter(is_allowed & (col(prediction_col)["score"] >= min_score)).drop(
        prediction_col
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed IDF over ``text``, pre-aggregating counts per partition."""
    partial_counts = docs.select(make_valid_utf8("text")).mapInArrow(
        _count_documents, "bucket long, documents long"
    )
    buckets, doc_freqs = (
        partial_counts.groupBy("bucket").sum("documents").toArrow().columns
    )
    counts = np.zeros(NGRAMS.buckets + 1)
    counts[buckets.to_numpy()] = doc_freqs.to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # The extra bucket at the end holds the total document count.
    counts = np.zeros(NGRAMS.buckets + 1, np.int64)
    for batch in batches:
        counts[-1] += batch.num_rows
        for text in batch.column(0):
            counts[NGRAMS.count(text.as_py())[0]] += 1
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": buckets, "documents": counts[buckets]})


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = NGRAMS.count(text)
    values = (1 + np.log(counts)) * idf.take(buckets)
    return buckets, values / np.sqrt(values @ values)


def _split_holdout(examples: list[Example]) -> tuple[list[Example], list[Example]]:
    """Split into train and holdout sets, stratified so that every language has training data."""
    label_counts, train, holdout = Counter(), [], []
    for example in examples:
        label_counts[example.label] += 1
        (train if label_counts[example.label] % _HOLDOUT_INTERVAL else holdout).append(
            example
        )
    return train, holdout


def _fit_ftrl(
    examples: list[Example],
    languages: tuple[str, ...],
    idf: np.ndarray,
    ftrl: FtrlParams,
) -> np.ndarray:
    linear, grad_sq_sum = np.zeros((2, NGRAMS.buckets, len(languages)), np.float32)
    for text, label in examples * ftrl.epochs:
        buckets, values = _tf_idf(text, idf)
        old_linear = linear.take(buckets, axis=0)
        old_grad_sq_sum = grad_sq_sum.take(buckets, axis=0)
        weights = ftrl.weights(old_linear, old_grad_sq_sum)
        error = softmax(values @ weights)
        error[languages.index(label)] -= 1
        gradient = np.outer(values, error).astype(np.float32)
        new_grad_sq_sum = old_grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(old_grad_sq_sum)) / ftrl.alpha
        linear[buckets] = old_linear + gradient - sigma * weights
        grad_sq_sum[buckets] = new_grad_sq_sum
    return ftrl.weights(linear, grad_sq_sum)


def _calibrate_temperature(model: LanguageModel, examples: list[Example]) -> float:
    """Return the temperature that minimises log loss.

    Label smoothing assumes one unseen error, so a perfectly classified sample does not make the
    model overconfident.
    """
    if not examples:
        return 1.0
    logits = np.array([model.logits(example.text) for example in examples])
    one_hot = np.array([example.label for example in examples])[:, None] == np.array(
        model.languages
    )
    smoothing = 1 / (len(examples) + 2)
    targets = (1 - smoothing) * one_hot + smoothing / len(model.languages)

    def log_loss(temperature: float) -> float:
        return -(
            targets * np.log(softmax(logits / temperature) + np.finfo(float).tiny)
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))
