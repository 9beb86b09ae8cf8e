"""A small convolutional text classifier in NumPy (Kim, 2014).

Each word's embedding is the sum of the hashed embeddings of the word and its byte prefixes, so the model
generalizes to unseen forms of a known stem. The embeddings pass through convolution filters of several
widths, global max pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crowdgauge.llm.words import TokenizedTexts

_PADDING_ROW = 0
_WORDS_PER_CHUNK = 2**13


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters."""

    table_bits: int = 19
    dimensions: int = 8
    stems: tuple[int, ...] = (4, 5, 7)
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    max_steps: int = 300
    max_epochs: int = 40
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    seed: int = 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as embedding indices, right-padded so that a window can start at every word."""
        words = TokenizedTexts.normalised(texts)
        hashes = np.stack([words.hashes, *map(words.stem_hashes, self.stems)])
        indices = (hashes >> np.uint64(64 - self.table_bits)).astype(np.int32) + 1
        padding = np.full((len(indices), max(self.widths)), _PADDING_ROW, np.int32)
        return [
            np.hstack((indices[:, start:end], padding))
            for start, end in pairwise(words.bounds.tolist())
        ]


class ConvolutionalNetwork:
    """Text CNN. `kernels[k]` holds the weights at window offset k for all filters wider than k."""

    def __init__(self, shape: NetworkConfig) -> None:
        rng = np.random.default_rng(shape.seed)
        widths = np.repeat(sorted(shape.widths, reverse=True), shape.filters)
        self.shape = shape
        self.table = np.zeros((2**shape.table_bits + 1, shape.dimensions), np.float32)
        self.kernels = [
            rng.normal(0.1, 0.1, ((widths > offset).sum(), shape.dimensions)).astype(
                np.float32
            )
            for offset in range(widths[0])
        ]
        self.biases = np.zeros(len(widths), np.float32)
        self.output = np.full(len(widths), 0.1, np.float32)
        self.intercept = np.full(1, -2, np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.encoded_probabilities(self.shape.encode(texts))

    def encoded_probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        pooled, _ = self._pool(texts)
        return self._predict(np.maximum(pooled + self.biases, 0))

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Minimize log loss on mini-batches of encoded texts, using Adam for dense weights and SGD for embeddings."""
        config = self.shape
        rng = np.random.default_rng(self.shape.seed)
        if len(set(labels)) < 2:
            self.output[:] = 0
            self.intercept[:] = np.log(
                (labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)
            )
            return
        self._start_from_counts(texts, labels)
        dense_params = [self.output, self.intercept, self.biases, *self.kernels]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in dense_params] for _ in range(2)
        )
        batch_size = min(config.batch_texts, len(texts))
        n_steps = min(config.max_steps, config.max_epochs * len(texts) // batch_size)
        for step in range(1, n_steps + 1):
            batch = rng.choice(len(texts), batch_size, replace=False)
            dense_grads, embedding_indices, embedding_grads = self.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            decay = 1 - step / (n_steps + 1)
            for param, grad, first_moment, second_moment in zip(
                dense_params, dense_grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
                param -= config.learning_rate * decay * update
            np.subtract.at(
                self.table,
                embedding_indices,
                config.embedding_rate * decay * embedding_grads,
            )
            self.table[_PADDING_ROW] = 0

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return (dense gradients, embedding indices, embedding gradients) for the mean log loss.

        The dense gradients cover the output weights, intercept, biases and kernels, in that order.
        Max pooling backpropagates each filter's gradient only to the window with its maximum activation.
        """
        pooled, max_positions = self._pool(texts)
        activations = np.maximum(pooled + self.biases, 0)
        logit_grads = ((self._predict(activations) - labels) / len(texts)).astype(
            np.float32
        )
        pooled_grads = np.outer(logit_grads, self.output) * (activations > 0)
        dense_grads = [
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
            pooled_grads.sum(axis=0),
        ]
        embedding_indices, embedding_grads = [], []
        for offset, kernel in enumerate(self.kernels):
            indices = np.stack(
                [
                    text[:, positions[: len(kernel)] + offset]
                    for text, positions in zip(texts, max_positions)
                ],
                axis=1,
            )
            upstream = pooled_grads[:, : len(kernel), None]
            dense_grads.append((upstream * self.table[indices].sum(axis=0)).sum(axis=0))
            embedding_indices.append(indices.ravel())
            embedding_grads.append(
                np.tile(
                    (upstream * kernel).reshape(-1, kernel.shape[1]), (len(indices), 1)
                )
            )
        return (
            dense_grads,
            np.concatenate(embedding_indices),
            np.concatenate(embedding_grads),
        )

    def _predict(self, activations: np.ndarray) -> np.ndarray:
        logits = (activations * self.output).sum(
            axis=1, dtype=np.float64
        ) + self.intercept
        return np.exp(-np.logaddexp(0, -logits))

    def _pool(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled output and its position per text. Long texts are processed in chunks."""
        filter_indices = np.arange(len(self.biases))
        overlap = len(self.kernels) - 1
        pooled = np.full((len(texts), len(filter_indices)), -np.inf, self.table.dtype)
        max_positions = np.zeros(pooled.shape, np.int64)
        for text, running_max, running_argmax in zip(texts, pooled, max_positions):
            for start in range(0, text.shape[1] - overlap, _WORDS_PER_CHUNK):
                embeddings = self.table.take(
                    text[:, start : start + _WORDS_PER_CHUNK + overlap], axis=0
                ).sum(axis=0)
                n_windows = len(embeddings) - overlap
                feature_maps = self.kernels[0] @ embeddings[:n_windows].T
                for offset, kernel in enumerate(self.kernels[1:], 1):
                    feature_maps[: len(kernel)] += (
                        kernel @ embeddings[offset : offset + n_windows].T
                    )
                chunk_argmax = feature_maps.argmax(axis=1)
                chunk_max = feature_maps[filter_indices, chunk_argmax]
                np.copyto(
                    running_argmax, start + chunk_argmax, where=chunk_max > running_max
                )
                np.maximum(running_max, chunk_max, out=running_max)
        return pooled, max_positions

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialize embeddings from each feature's association with the positive class (after Li et al., 2017).

        With random initialization, max pooling selects arbitrary rare words and overfits the sample.
        Association is how far the Wilson lower bound on the feature's positive rate exceeds the base rate.
        """
        base_rate, z_score = labels.mean(), 3.0
        for feature_type in range(len(texts[0])):
            doc_freqs = np.zeros((2, len(self.table)), np.float32)
            for text, label in zip(texts, labels):
                # Fancy indexing increments a repeated index only once, so this counts document frequency.
                doc_freqs[int(label), text[feature_type]] += 1
            indices = np.flatnonzero(doc_freqs.any(axis=0))
            n_total = doc_freqs[:, indices].sum(axis=0)
            n_positive = doc_freqs[1, indices]
            margin = z_score * np.sqrt(
                n_positive * (n_total - n_positive) / n_total + z_score**2 / 4
            )
            lower_bound = (n_positive + z_score**2 / 2 - margin) / (
                n_total + z_score**2
            )
            self.table[indices, feature_type % self.shape.dimensions] += (
                4 * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
            )
