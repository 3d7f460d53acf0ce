"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from patronage.llm.arrays import PackedTexts, SpanHasher, slices
from patronage.llm.samples import Stratum, stratified_sample
from patronage.llm.steps import make_arrow_udf

BUCKET_BITS = 18
CHARACTER_NGRAMS = (2, 3, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The per-label row and byte limits cap the training sample."""

    rows_per_label: int = 2000
    bytes_per_label: int = 8 << 20
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 0.3
    seed: int = 42


def _hash_features(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hash buckets and each text's start and end offsets for every feature type."""
    packed = PackedTexts.of_code_points(texts)
    hasher = SpanHasher(packed.symbols)
    word_starts, word_ends = packed.words()
    word_hashes = hasher.between(word_starts, word_ends)
    word_bounds = np.searchsorted(word_starts, packed.bounds)

    def assign_buckets(hashes: np.ndarray, bounds: np.ndarray, end_trim: int):
        starts = np.minimum(bounds[:-1], len(hashes))
        buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64)
        return buckets, starts, np.maximum(starts, bounds[1:] - end_trim)

    yield assign_buckets(word_hashes, word_bounds, 0)
    # Hashing bigrams by difference maps every doubled word, even an unseen one, to one bucket.
    yield assign_buckets(np.diff(word_hashes), word_bounds, 1)
    for width in CHARACTER_NGRAMS:
        yield assign_buckets(hasher.windows(width), packed.bounds, width)


def bag_of_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    features = np.concatenate(
        [buckets[a[0] : b[0]] for buckets, a, b in _hash_features([text])]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets.astype(np.int32), (counts / len(features)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per bucket and a softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on a bounded sample of the texts whose ``labels.quality`` is 0 or 1.

        Other labels and empty texts are ignored. Without training data, all texts score 0.5.
        """
        valid_labels = labels.filter(col("quality").isin(0, 1))
        doc_labels = valid_labels.select(
            "doc_id", col("quality").cast("int").alias("label")
        )
        limits = config.rows_per_label, config.bytes_per_label
        return cls.from_sample(
            stratified_sample(docs, doc_labels, *limits, config.seed), config
        )

    @classmethod
    def from_sample(
        cls, strata: Sequence[Stratum], config: TrainingConfig
    ) -> QualityModel:
        """Train with SGD on the cross-entropy loss, decaying the learning rate linearly to zero.

        Labels are sampled in proportion to their frequency among all labelled rows.
        """
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
        output = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions))
        output = output.astype(np.float32)
        bias = np.zeros(2, np.float32)
        examples = [
            (s.label, *bag_of_features(text)) for s in strata for text in s.texts
        ]
        if not examples:
            return cls(embeddings, output, bias)

        # Divide each layer's step by the squared norm of its input. Feature frequencies are so
        # small that the embeddings would otherwise barely be updated.
        median_sq_norm = (
            float(np.median([freqs @ freqs for *_, freqs in examples])) or 1.0
        )
        sample_weights = np.array(
            [s.population / len(s.texts) for s in strata for _ in s.texts]
        )
        order = rng.choice(
            len(examples), config.steps, p=sample_weights / sample_weights.sum()
        )
        for step, (label, buckets, freqs) in enumerate(examples[i] for i in order):
            lr = config.learning_rate * (1 - step / config.steps)
            vectors = embeddings.take(buckets, axis=0)
            doc_vector = freqs @ vectors
            error = _softmax(output @ doc_vector + bias)
            error[label] -= 1
            embeddings[buckets] = vectors - np.outer(
                freqs * (lr / median_sq_norm), error @ output
            )
            error *= lr / (1 + doc_vector @ doc_vector)
            output -= np.outer(error, doc_vector)
            bias -= error
        return cls(embeddings, output, bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1 for the whole ``text``.

        Every row is kept. A null or empty text has no features and is scored from the bias alone.
        """
        # Averaging and the output layer are linear, so tasks only need one weight per bucket.
        weights = self.embeddings @ (self.output[1] - self.output[0])
        intercept = float(self.bias[1] - self.bias[0])

        def compute_logits(texts: list[str]) -> np.ndarray:
            totals = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for buckets, starts, ends in _hash_features(texts):
                values = np.append(weights[buckets], 0.0)
                sums = np.add.reduceat(values, np.column_stack([starts, ends]).ravel())[
                    ::2
                ]
                totals += np.where(ends > starts, sums, 0)
                counts += ends - starts
            return intercept + totals / np.maximum(counts, 1)

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.concatenate(
                [compute_logits(texts[rows].to_pylist()) for rows in slices(texts)]
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        text = make_valid_utf8(coalesce("text", lit("")))
        return docs.withColumn("score", make_arrow_udf(predict_proba, "double")(text))
