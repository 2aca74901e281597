"""A byte-level convolutional network for text classification.

The text is split into overlapping chunks. Each filter is convolved over a chunk's one-hot bytes, and its activations
are max-pooled over short windows. Three statistics of these maxima pass through one hidden layer to give a probability:

- the mean, which measures how densely the filter's pattern occurs;
- the repeat rate (how often consecutive maxima are equal), which detects repetition regardless of the repeated word;
- the global maximum, which exposes a defect confined to a single passage.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.learning import Weights, sigmoid

CHUNK_BYTES = 256
_STRIDE = 224
_POOL_WINDOW_BYTES = 16
_POOL_WINDOWS_PER_CHUNK = CHUNK_BYTES // _POOL_WINDOW_BYTES
_N_POOLED_STATS = 3
# UTF-8 never uses this byte, so it can mark text boundaries and pad short texts.
_BOUNDARY_BYTE = b"\xff"
# Sized so that one batch's activations fit in the CPU cache.
_CHUNK_BATCH_SIZE = 16


def chunks_of(text: str) -> np.ndarray:
    """Split text into one or more overlapping byte chunks, one per row. The last is aligned to the end of the text."""
    data = np.frombuffer(
        (_BOUNDARY_BYTE + text.encode() + _BOUNDARY_BYTE).ljust(
            CHUNK_BYTES, _BOUNDARY_BYTE
        ),
        np.uint8,
    )
    last_start = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        np.minimum(np.arange(0, last_start + _STRIDE, _STRIDE), last_start)
    ]


class ByteNetwork:
    """Byte-level CNN classifier. Before training, it predicts `prior` for every text."""

    def __init__(
        self,
        rng: np.random.Generator,
        prior: float,
        filters: int,
        width: int,
        hidden: int,
    ) -> None:
        weights = {
            "filters": rng.normal(0, 0.4, (width, 256, filters)),
            "hidden": rng.normal(
                0,
                (_N_POOLED_STATS * filters) ** -0.5,
                (_N_POOLED_STATS * filters, hidden),
            ),
            "hidden_bias": np.zeros(hidden),
            "output": np.zeros(hidden),
            "output_bias": np.log([prior / (1 - prior)]),
        }
        self.weights: Weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def centre(self, chunks: np.ndarray) -> None:
        """Shift each filter so that its maxima have zero mean on these chunks, to avoid saturating the hidden layer."""
        means, _, _ = self._pooled(chunks)
        self.weights["filters"][0] -= means.mean(axis=0)

    def probabilities(self, chunked_texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return one probability per text. Each text is passed as an array of chunks."""
        return self._combine(
            self._pooled(np.vstack(chunked_texts)),
            np.array([len(chunks) for chunks in chunked_texts]),
        )[-1]

    def gradients(
        self, chunked_texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> Weights:
        """Compute mean cross-entropy gradients. Windows tied for the global maximum share its gradient equally."""
        chunks, chunk_counts = np.vstack(chunked_texts), np.array(
            [len(chunks) for chunks in chunked_texts]
        )
        pooled_batches = [
            (activations.max(axis=1), activations.argmax(axis=1))
            for activations in map(self._responses, _iter_batches(chunks))
        ]
        maxima, max_indices = (np.hstack(parts) for parts in zip(*pooled_batches))
        features, hidden, probabilities = self._combine(
            _pool_per_chunk(maxima, chunks), chunk_counts
        )

        grad_logits = (probabilities - labels) / len(chunked_texts)
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (1 - hidden**2)
        grad_mean, _, grad_global_max = np.hsplit(
            grad_hidden @ self.weights["hidden"].T, _N_POOLED_STATS
        )
        text_indices = np.repeat(np.arange(len(chunked_texts)), chunk_counts)
        is_global_max = maxima == np.hsplit(features, _N_POOLED_STATS)[-1][text_indices]
        n_tied = np.add.reduceat(
            is_global_max.sum(axis=0), np.cumsum(chunk_counts) - chunk_counts
        )
        grad_maxima = (grad_mean / (_POOL_WINDOWS_PER_CHUNK * chunk_counts[:, None]))[
            text_indices
        ] + is_global_max * (grad_global_max / n_tied)[text_indices]
        return {
            "filters": self._filter_gradients(chunks, max_indices, grad_maxima),
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _filter_gradients(
        self, chunks: np.ndarray, max_indices: np.ndarray, grad_maxima: np.ndarray
    ) -> np.ndarray:
        """Compute filter gradients. Only the receptive field at each pooling window's argmax contributes."""
        width, n_bytes, n_filters = self.weights["filters"].shape
        starts_in_chunk = self._starts()[
            max_indices
            + _POOL_WINDOW_BYTES * np.arange(_POOL_WINDOWS_PER_CHUNK)[:, None, None]
        ]
        starts = starts_in_chunk + CHUNK_BYTES * np.arange(len(chunks))[:, None]
        weight_indices = (
            chunks.take(starts + offset) + n_bytes * np.arange(n_filters)
            for offset in range(width)
        )
        grad_filters = np.array(
            [
                np.bincount(indices.ravel(), grad_maxima.ravel(), n_bytes * n_filters)
                for indices in weight_indices
            ]
        )
        return grad_filters.reshape(width, n_filters, n_bytes).transpose(0, 2, 1)

    def _starts(self) -> np.ndarray:
        """Return the filter start positions in a chunk, repeating the last to fill the final pooling window."""
        return np.minimum(
            np.arange(CHUNK_BYTES), CHUNK_BYTES - len(self.weights["filters"])
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return activations of shape (window, position, chunk, filter). One-hot products are done as row lookups."""
        filters = self.weights["filters"]
        starts = self._starts().reshape(_POOL_WINDOWS_PER_CHUNK, _POOL_WINDOW_BYTES)
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        activations = filters[0].take(bytes_by_position[starts], axis=0)
        for offset in range(1, len(filters)):
            activations += filters[offset].take(
                bytes_by_position[starts + offset], axis=0
            )
        return activations

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                _pool_per_chunk(self._responses(batch).max(axis=1), batch)
                for batch in _iter_batches(chunks)
            ]
        )

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts = np.cumsum(chunk_counts) - chunk_counts
        means = (
            np.add.reduceat(pooled[:-1], starts, axis=1, dtype=np.float64)
            / chunk_counts[:, None]
        )
        features = np.hstack([*means, np.maximum.reduceat(pooled[-1], starts)])
        # Unlike matmul, einsum's floating-point rounding does not depend on a text's position in the batch.
        hidden = np.tanh(
            np.einsum("ti,ih->th", features, self.weights["hidden"])
            + self.weights["hidden_bias"]
        )
        return (
            features,
            hidden,
            sigmoid(
                (hidden * self.weights["output"]).sum(axis=1)
                + self.weights["output_bias"]
            ),
        )


def _iter_batches(chunks: np.ndarray) -> Iterator[np.ndarray]:
    return (
        chunks[start : start + _CHUNK_BATCH_SIZE]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    )


def _pool_per_chunk(maxima: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return the mean, repeat rate and maximum per chunk and filter. Padding does not count as repetition."""
    is_text = chunks[:, _POOL_WINDOW_BYTES::_POOL_WINDOW_BYTES].T != ord(_BOUNDARY_BYTE)
    is_repeat = (maxima[1:] == maxima[:-1]) & is_text[:, :, None]
    return np.array(
        [
            maxima.mean(axis=0),
            is_repeat.mean(axis=0, dtype=maxima.dtype),
            maxima.max(axis=0),
        ]
    )
