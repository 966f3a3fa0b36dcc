"""A small byte-level convolutional network for text classification."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided, sliding_window_view

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES, OVERLAP_BYTES = 256, 16
WIDTH, CHANNELS, FILTERS, HIDDEN = 6, 8, 24, 32
MAX_REPEAT_DISTANCE = 24

# This byte never occurs in valid UTF-8, so it is safe for padding texts shorter than a chunk.
_PADDING = b"\xff"
_CHUNKS_PER_BATCH = 64


class Network(NamedTuple):
    """A binary classifier that embeds bytes, convolves them and max-pools each filter over each chunk.

    Each filter's max and mean across chunks, plus the chunk count, feed a hidden layer and a sigmoid output.
    The max detects low-quality content anywhere in the text; the mean measures how much of it is affected.

    The filters are too narrow to span a repeated word, so the learned vector `echo` is added to the embedding
    of bytes flagged as repeats (see `encode_symbols`). This lets the filters detect repetition in any language.
    """

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Return a randomly initialised network that scores every text 0.5."""
        shapes_and_scales = [
            ((256, CHANNELS), 0.5),
            (CHANNELS, 0.5),
            ((FILTERS, WIDTH * CHANNELS), (WIDTH * CHANNELS) ** -0.5),
            ((2 * FILTERS + 1, HIDDEN), (2 * FILTERS + 1) ** -0.5),
            (HIDDEN, 0),
            (HIDDEN, 0),
            (1, 0),
        ]
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in shapes_and_scales
            )
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, counts = chunk_texts(texts)
        pooled = np.concatenate(
            [
                self._convolve(encode_symbols(batch)).max(axis=0).T
                for batch in _batch_chunks(chunks)
            ]
        )
        return self._head(_aggregate_chunk_features(pooled, counts))[1]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "Network":
        """Return the gradient of the mean log loss with respect to every weight."""
        chunks, counts = chunk_texts(texts)
        chunks = encode_symbols(chunks)
        max_positions = np.concatenate(
            [self._convolve(batch).argmax(axis=0).T for batch in _batch_chunks(chunks)]
        )
        # With max pooling, only the window with a filter's highest activation affects the loss.
        windows = sliding_window_view(chunks, WIDTH, axis=1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        embedded = (
            self._by_symbol().take(windows, axis=0).reshape(len(chunks), FILTERS, -1)
        )
        pooled = np.einsum("cfw,fw->cf", embedded, self.filters)
        features = _aggregate_chunk_features(pooled, counts)
        hidden, probabilities = self._head(features)

        grad_logit = (probabilities - labels) / len(texts)
        grad_hidden = np.outer(grad_logit, self.output) * (1 - hidden**2)
        grad_features = grad_hidden @ self.hidden.T
        grad_max = grad_features[:, :FILTERS]
        grad_mean = grad_features[:, FILTERS:-1]
        offsets = np.cumsum(counts) - counts
        is_max = pooled == np.repeat(
            np.maximum.reduceat(pooled, offsets), counts, axis=0
        )
        grad_pooled = np.repeat(
            (grad_mean - grad_max) / counts[:, None], counts, axis=0
        )
        grad_pooled += is_max * np.repeat(
            grad_max / np.add.reduceat(is_max, offsets), counts, axis=0
        )
        bins = windows.astype(np.int64) * (FILTERS * WIDTH) + np.arange(
            FILTERS * WIDTH
        ).reshape(FILTERS, WIDTH)
        grad_bins = np.bincount(
            bins.ravel(), np.repeat(grad_pooled.ravel(), WIDTH), 512 * FILTERS * WIDTH
        )
        grad_plain, grad_repeated = grad_bins.reshape(
            2, 256, -1
        ) @ self.filters.reshape(-1, CHANNELS)
        return Network(
            grad_plain + grad_repeated,
            grad_repeated.sum(axis=0),
            np.einsum("cf,cfw->fw", grad_pooled.astype(embedded.dtype), embedded),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logit,
            grad_logit.sum(keepdims=True),
        )

    def _by_symbol(self) -> np.ndarray:
        return np.concatenate([self.embedding, self.embedding + self.echo])

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter activations for chunks of symbols, with shape (position, filter, chunk)."""
        embedded = np.ascontiguousarray(
            self._by_symbol().take(chunks.T, axis=0).transpose(0, 2, 1)
        )
        # Each window is contiguous in this layout, which allows a zero-copy strided view.
        windows = as_strided(
            embedded,
            (CHUNK_BYTES - WIDTH + 1, WIDTH * CHANNELS, len(chunks)),
            embedded.strides,
        )
        return self.filters @ windows

    def _head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return hidden, (1 + np.tanh((hidden @ self.output + self.output_bias) / 2)) / 2


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks. Return the chunks (one per row) and the count per text (at least 1)."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - OVERLAP_BYTES
    counts = -((CHUNK_BYTES - lengths) // stride) + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    chunk_idx = np.arange(len(text_idx)) - (np.cumsum(counts) - counts)[text_idx]
    starts = (np.cumsum(lengths) - lengths)[text_idx] + np.minimum(
        chunk_idx * stride, lengths[text_idx] - CHUNK_BYTES
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        counts,
    )


def encode_symbols(chunks: np.ndarray) -> np.ndarray:
    """Encode bytes as symbols, adding 256 if a byte ends a 4-gram seen up to `MAX_REPEAT_DISTANCE` bytes earlier in its chunk."""
    values = np.ascontiguousarray(chunks.T, np.uint32)
    ngrams = values[:-3] << 24 | values[1:-2] << 16 | values[2:-1] << 8 | values[3:]
    is_repeat = np.zeros(ngrams.shape, bool)
    for lag in range(1, MAX_REPEAT_DISTANCE + 1):
        is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
    values[3:][is_repeat & (values[3:] != _PADDING[0])] += 256
    return values.T


def train(
    negatives: Sequence[bytes],
    positives: Sequence[bytes],
    steps: int,
    seed: int,
    pairs_per_step: int = 12,
    lr: float = 0.02,
) -> Network:
    """Train a network with Adam on class-balanced batches. Return it untrained if either class is empty."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    if not negatives or not positives:
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    labels = np.repeat([0.0, 1.0], pairs_per_step)
    for step in range(1, steps + 1):
        batch = [
            texts[i]
            for texts in (negatives, positives)
            for i in rng.integers(len(texts), size=pairs_per_step)
        ]
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, network.gradient(batch, labels), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]


def _aggregate_chunk_features(pooled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return per-text features: each filter's max minus its mean, each filter's mean, and the log chunk count."""
    offsets = np.cumsum(counts) - counts
    means = np.add.reduceat(pooled, offsets, dtype=np.float64) / counts[:, None]
    return np.column_stack(
        [np.maximum.reduceat(pooled, offsets) - means, means, np.log(counts)]
    )
