"""A small byte-level convolutional network, trained by backpropagation.

Each text is split into overlapping chunks that cover it fully. A chunk's bytes are embedded,
convolved with learned filters and max-pooled. A hidden layer maps the pooled values to chunk
features, which are averaged over the text and fed to a single logistic output unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roughselect.llm.batches import offsets, explode_indices

FILTER_BYTES = 6
STRIDE = 96
# Chunks overlap just enough for every filter window to fit entirely within one chunk.
CHUNK_BYTES = STRIDE + FILTER_BYTES - 1
# This byte never occurs in valid UTF-8, so it is safe for padding short texts.
PADDING = b"\xff"

_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_BATCH = 64
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 6
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.1


class ByteCnn(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float) -> ByteCnn:
        """Initialize a random network with zero output weights, so it always predicts ``prior``."""
        fan_in = FILTER_BYTES * _EMBEDDING
        weights = (
            rng.normal(0, 1, (256, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            np.full(_FILTERS, -2.0),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.array([np.log(prior / (1 - prior))]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, starts, max_offsets = _build_chunk_view(texts)
        n_chunks = -(-max_offsets // STRIDE) + 1
        text_idx, chunk_idx = explode_indices(n_chunks)
        chunk_starts = starts[text_idx] + np.minimum(
            chunk_idx * STRIDE, max_offsets[text_idx]
        )
        logits = np.empty(len(chunk_starts))
        for batch_start in range(0, len(chunk_starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled = (
                self._convolve(chunks[chunk_starts[batch]])[1].max(0).astype(np.float64)
            )
            logits[batch] = self._features(pooled + self.filter_bias) @ self.output
        return _sigmoid(np.bincount(text_idx, logits) / n_chunks + self.output_bias)

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ByteCnn:
        """Compute the gradients of the weighted log loss. ``chunks`` has axes (text, chunk, byte)."""
        n_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        patches, activations = self._convolve(chunks)
        max_pos = activations.argmax(0)
        chunk_idx = np.arange(len(chunks))[:, None]
        pooled = activations.max(0) + self.filter_bias
        features = self._features(pooled)
        mean_features = features.reshape(n_texts, chunks_per_text, -1).mean(1)

        grad_logits = (
            _sigmoid(mean_features @ self.output + self.output_bias) - labels
        ) * sample_weights
        grad_logits = grad_logits.astype(mean_features.dtype)
        grad_hidden = (
            np.repeat(grad_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.output
            * (features > 0)
        )
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling routes the gradient only to the patch with each filter's highest activation.
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        max_patch_bytes = sliding_window_view(chunks, FILTER_BYTES, 1)[
            chunk_idx, max_pos
        ].ravel()
        return ByteCnn(
            np.stack(
                [
                    np.bincount(max_patch_bytes, column, 256)
                    for column in grad_patches.T
                ],
                1,
            ),
            np.einsum("cfi,cf->if", patches[max_pos, chunk_idx], grad_pooled),
            grad_pooled.sum(0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ mean_features,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by (position, chunk)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        patches = sliding_window_view(embedded, len(self.filters), 1)[:, ::_EMBEDDING]
        patches = patches.transpose(1, 0, 2)
        return patches, patches @ self.filters

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train(
    texts: Sequence[bytes], labels: Sequence[int], n_steps: int, seed: int
) -> ByteCnn:
    """Fit the network with AdamW on random chunks of the texts.

    Each step samples a class-balanced batch and reweights it to the true class proportions. If
    either class is missing, training is skipped and the network predicts the smoothed class prior.
    """
    rng = np.random.default_rng(seed)
    labels = np.array(labels, np.int64)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    network = ByteCnn.untrained(rng, prior)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network

    chunks, starts, max_offsets = _build_chunk_view(texts)
    sample_weights = np.where(labels == 1, prior, 1 - prior) * 2 / _TEXTS_PER_STEP
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_idx = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        # Stratified sampling: take one chunk from each equal-length segment of a text.
        segment_pos = np.arange(_CHUNKS_PER_TEXT) + rng.random(
            (len(batch_idx), _CHUNKS_PER_TEXT)
        )
        chunk_offsets = (
            (segment_pos / _CHUNKS_PER_TEXT * max_offsets[batch_idx, None])
            .round()
            .astype(np.int64)
        )
        batch = chunks[starts[batch_idx, None] + chunk_offsets]
        gradients = network.gradients(
            batch, labels[batch_idx], sample_weights[batch_idx]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / n_steps))
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            param -= learning_rate * (update + _WEIGHT_DECAY * param * (param.ndim > 1))
    return network


def _build_chunk_view(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding view of all chunks, each text's start, and its maximum relative chunk offset."""
    padded = [text.ljust(CHUNK_BYTES, PADDING) for text in texts]
    bounds = offsets(list(map(len, padded)))
    chunks = sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)
    return chunks, bounds[:-1], np.diff(bounds) - CHUNK_BYTES


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
