"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier.

A text is represented as a bag of within-word character n-grams, so a misspelled insult shares most
of its vectors with the correct spelling (Bojanowski et al., TACL 2017; Joulin et al., EACL 2017).
The embeddings and output layer are trained jointly on a bounded sample. A few abusive words in a
long text would be masked by noise from the other words, so only subwords strongly associated with
toxic texts get an embedding. The rest contribute zero to the average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.batches import map_texts
from tillhouse.llm.examples import SampleLimit, sample_examples, softmax
from tillhouse.llm.ngrams import Ngrams

SUBWORD_NGRAMS = Ngrams(shortest=3, longest=5, bits=20, within_words=True)
TOXICITY_THRESHOLD = 0.5

# Texts are near-duplicates if they share most of their smallest shingle hashes (a bottom-k sketch).
_SHINGLE_NGRAMS = Ngrams(shortest=24, longest=24, bits=32)
_SKETCH_SIZE = 16

# A text's embedding row indices, and the fraction of its subwords that map to each.
SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    dimensions: int = 8
    max_subwords: int = 20_000
    # A subword gets an embedding only if it meets both thresholds: lift (frequency in toxic vs.
    # non-toxic texts) and G-test statistic. G = 10.8 corresponds to p = 0.001.
    min_lift: float = 6.0
    min_evidence: float = 10.8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.3
    weight_decay: float = 1e-8
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Its size is bounded by the number of subword buckets."""

    # Maps each hash bucket to its embedding row. Unselected buckets share row 0, the zero vector.
    row_of: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""
        return map_texts(self.predict, text, "double")

    def predict(self, text: str | None) -> float:
        """Return the toxicity probability of a single text, as in :meth:`score`."""
        indices, weights = _build_subword_bag(text or "", self.row_of)
        return float(
            softmax(weights @ self.embeddings[indices] @ self.output + self.bias)[1]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    *,
    limit: SampleLimit = SampleLimit(),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a classifier on the labelled documents, where a label of 0 or false means non-toxic.

    Rows with a null id, text or label are ignored, and duplicates and near-duplicates count once.
    A model trained with no toxic examples, or no examples at all, scores every text below 0.5.
    """
    texts_df = docs.select(doc_id, col(text).cast("string")).toDF("id", "text")
    labels_df = labels.select(doc_id, col(toxic).cast("boolean").cast("string")).toDF(
        "id", "label"
    )
    examples = sample_examples(texts_df, limit, labels_df)
    targets = np.array([example.label == "true" for example in examples], int)
    return train([example.text for example in examples], targets, config)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    *,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unmodified. Rows are scored independently."""
    return docs.filter(model.score(text) < threshold)


def train(
    texts: list[str], labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by minimizing log loss with mini-batch Adam."""
    rng = np.random.default_rng(config.seed)
    unique_indices = _deduplicate_examples(texts, labels)
    texts, labels = [texts[index] for index in unique_indices], labels[unique_indices]
    bucket_to_row = _select_subword_features(texts, labels, config)
    # Add pseudocounts (two non-toxic, one toxic) so the model defaults to non-toxic without data.
    class_counts = np.bincount(labels, minlength=2) + [2, 1]
    model = ToxicityModel(
        bucket_to_row,
        embeddings=np.zeros((int(bucket_to_row.max()) + 1, config.dimensions)),
        output=rng.normal(size=(config.dimensions, 2)),
        bias=np.log(class_counts / class_counts.sum()),
    )
    bags = [_build_subword_bag(text, bucket_to_row) for text in texts]
    optimizers = [
        _AdamOptimizer(param) for param in (model.embeddings, model.output, model.bias)
    ]
    for step in range(config.steps if bags else 0):
        batch = rng.integers(len(bags), size=config.batch_size)
        gradients = _compute_gradients(
            model, [bags[i] for i in batch], labels[batch], config
        )
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.step(gradient, config.learning_rate * (1 - step / config.steps))
    return model


def _build_subword_bag(text: str, bucket_to_row: np.ndarray) -> SubwordBag:
    matched_indices, num_subwords = [], 0
    for buckets in SUBWORD_NGRAMS.scan(text):
        indices = bucket_to_row.take(buckets)
        matched_indices.append(indices[indices > 0])
        num_subwords += len(indices)
    indices, counts = np.unique(np.concatenate(matched_indices), return_counts=True)
    return indices, counts / max(num_subwords, 1)


def _deduplicate_examples(texts: list[str], labels: np.ndarray) -> list[int]:
    """Return the indices of texts that don't mostly repeat earlier shingles from the same class.

    Otherwise, many variants of one toxic text would each count as evidence against its benign words.
    """
    seen_hashes: tuple[set[int], set[int]] = set(), set()
    unique_indices = []
    for index, (text, label) in enumerate(zip(texts, labels, strict=True)):
        shingle_hashes = np.sort(np.concatenate(list(_SHINGLE_NGRAMS.scan(text))))
        sketch = set(shingle_hashes[:_SKETCH_SIZE].tolist())
        if 2 * len(sketch & seen_hashes[label]) <= len(sketch):
            unique_indices.append(index)
        seen_hashes[label].update(sketch)
    return unique_indices


def _select_subword_features(
    texts: list[str], labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the subword buckets overrepresented in toxic texts, by lift and G-test.

    Return an array that maps selected buckets to embedding rows starting at 1, and the rest to 0.
    """
    doc_freqs = np.zeros((2, SUBWORD_NGRAMS.buckets), np.int32)
    for text, label in zip(texts, labels, strict=True):
        doc_freqs[label][SUBWORD_NGRAMS.count(text)[0]] += 1
    seen_buckets = np.flatnonzero(doc_freqs.any(axis=0))
    class_counts = np.bincount(labels, minlength=2)[:, None]
    g_stats = np.zeros(len(seen_buckets))
    for observed in (
        doc_freqs[:, seen_buckets],
        class_counts - doc_freqs[:, seen_buckets],
    ):
        expected = observed.sum(axis=0) * class_counts / max(len(texts), 1)
        ratio = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        g_stats += 2 * (observed * np.log(ratio)).sum(axis=0)
    g_stats[
        doc_freqs[1, seen_buckets] * class_counts[0]
        < config.min_lift * doc_freqs[0, seen_buckets] * class_counts[1]
    ] = 0
    top_indices = np.argsort(-g_stats, kind="stable")[: config.max_subwords]
    selected_buckets = seen_buckets[
        top_indices[g_stats[top_indices] >= config.min_evidence]
    ]
    bucket_to_row = np.zeros(
        SUBWORD_NGRAMS.buckets, np.min_scalar_type(len(selected_buckets))
    )
    bucket_to_row[selected_buckets] = np.arange(1, len(selected_buckets) + 1)
    return bucket_to_row


def _compute_gradients(
    model: ToxicityModel,
    bags: list[SubwordBag],
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the embedding, output layer and bias gradients of a batch's regularized mean loss."""
    features = np.zeros((len(bags), len(model.embeddings)))
    for example_index, (indices, weights) in enumerate(bags):
        features[example_index, indices] = weights
    mean_embeddings = features @ model.embeddings
    grad_logits = (
        softmax(mean_embeddings @ model.output + model.bias) - np.eye(2)[labels]
    ) / len(bags)
    return (
        features.T @ (grad_logits @ model.output.T)
        + config.weight_decay * model.embeddings,
        mean_embeddings.T @ grad_logits + config.weight_decay * model.output,
        grad_logits.sum(axis=0),
    )


class _AdamOptimizer:
    """Adam optimizer that updates one parameter array in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.mean, self.square = np.zeros((2, *values.shape))
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        scale = np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8
        self.values -= learning_rate * self.mean / (1 - 0.9**self.steps) / scale
