"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a hidden
layer to produce a logit. The sigmoid of the mean logit over all chunks is the text's probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    parent_indices,
    places,
)

CHUNK_BYTES = 256

_CHUNK_OVERLAP = 16
_FILTER_WIDTH = 4
_NUM_FILTERS = 32
_HIDDEN_UNITS = 32
_PADDING_BYTE = 0xFF  # Never occurs in valid UTF-8.
_CHUNKS_IN_CACHE = 8

_BATCH_TEXTS = 64
_BATCH_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.02


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping byte chunks. Return the chunks, one per row, and the chunk count per text.

    The last chunk is aligned to the end of its text. Texts shorter than a chunk, including empty ones, are padded.
    """
    data, offsets = to_byte_buffers(texts)
    lengths = np.diff(offsets)
    stride = CHUNK_BYTES - _CHUNK_OVERLAP
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 + (last_starts + stride - 1) // stride
    text_indices = parent_indices(chunk_counts)
    starts = offsets[text_indices] + np.minimum(
        places(chunk_counts) * stride, last_starts[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = _PADDING_BYTE
    return chunks, chunk_counts


class ByteNetwork(NamedTuple):
    """Model weights, about 140 KB. Each filter has one weight per byte value and kernel position."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network that predicts 0.5 for every text."""
        weights = (
            rng.normal(0, 0.1, (_FILTER_WIDTH, 256, _NUM_FILTERS)),
            rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, chunk_counts = chunk_texts(texts)
        pooled = np.empty((len(chunks), _NUM_FILTERS))
        for i in range(0, len(chunks), _CHUNKS_IN_CACHE):
            pooled[i : i + _CHUNKS_IN_CACHE] = self._convolve(
                chunks[i : i + _CHUNKS_IN_CACHE]
            ).max(axis=0)
        logits = (
            _deterministic_matmul(self._activate(pooled), self.output)
            + self.output_bias
        )
        return _sigmoid(
            np.bincount(parent_indices(chunk_counts), logits) / chunk_counts
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. Each text must have the same number of consecutive chunks."""
        feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
        activations = self._activate(pooled)
        logits = (activations @ self.output + self.output_bias).reshape(len(labels), -1)
        d_logits = np.repeat(
            _sigmoid(logits.mean(axis=1)) - labels, logits.shape[1]
        ) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = d_hidden @ self.hidden.T
        d_filters = np.zeros(self.filters.shape)
        for offset, d_weights in enumerate(d_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(d_weights, (input_bytes, np.arange(_NUM_FILTERS)), d_pooled)
        return ByteNetwork(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ activations,
            d_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the filters and return feature maps with shape (position, chunk, filter)."""
        inputs = chunks.T.astype(np.intp, order="C")
        output_length = CHUNK_BYTES - _FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(inputs[:output_length], axis=0, mode="clip")
        for offset in range(1, _FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                inputs[offset : offset + output_length], axis=0, mode="clip"
            )
        return feature_maps

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            _deterministic_matmul(pooled, self.hidden) + self.hidden_bias, 0
        )


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam. Each step samples a mini-batch of texts, then random chunks from each text."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(labels):
        return network
    chunks, chunk_counts = chunk_texts(texts)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(labels), size=_BATCH_TEXTS)
        repeated_indices = np.repeat(indices, _BATCH_CHUNKS_PER_TEXT)
        batch = chunks[
            chunk_offsets[repeated_indices]
            + rng.integers(chunk_counts[repeated_indices])
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network,
            network.gradient(batch, labels[indices]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _deterministic_matmul(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``inputs @ weights`` in a fixed summation order. BLAS rounding depends on the other rows in the batch."""
    return sum(
        np.multiply.outer(column, weight) for column, weight in zip(inputs.T, weights)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
