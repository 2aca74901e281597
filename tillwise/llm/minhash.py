"""Shingling, circulant MinHash (Li and Li 2022) and exact Jaccard verification for the texts within a single task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match when their `words`-word shingle sets have Jaccard similarity >= `threshold`.

    The signature is split into the widest bands that keep the false negative probability at or below `max_miss` for a
    pair exactly at the threshold. That probability is much lower for more similar pairs.
    """

    threshold: float = 0.8
    words: int = 5
    coordinates: int = 256
    max_miss: float = 1e-5
    seed: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @cached_property
    def band_width(self) -> int:
        widths = range(1, self.coordinates + 1)
        valid_widths = [
            width
            for width in widths
            if (1 - self.threshold**width) ** (len(widths) // width) <= self.max_miss
        ]
        return max(valid_widths, default=1)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(self, intersection, union):
        """Check `intersection / union >= threshold` using integer arithmetic. Accepts scalars, arrays or columns."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes after ASCII lowercasing.

        A text with fewer words than the shingle length yields one shingle, or none if it has no words.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        sorted_hashes = np.sort(
            np.convolve(hashes, self._weights[: min(self.words, len(words))], "valid")
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature.

        Coordinate k is the minimum of the second permutation, shifted by k, over the set's permuted indices.
        """
        initial_permutation, shifted = self._permutations
        indices = initial_permutation[shingles >> (64 - _UNIVERSE_BITS)]
        starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        return np.min(
            [
                shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for start in starts
            ],
            axis=0,
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        n_used = self.coordinates - self.coordinates % self.band_width
        weighted = (self.signature(shingles)[:n_used] + 1) * self._weights[:n_used]
        return weighted.reshape(-1, self.band_width).sum(axis=1).view(np.int64)

    @cached_property
    def _weights(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                0, 2**64, max(self.coordinates, self.words), np.uint64
            )
            | 1
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and a circular sliding-window view of the second, where row i starts at index i."""
        rng = np.random.default_rng(self.seed + 1)
        initial_permutation, values = (
            rng.permutation(1 << _UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
        )
        return initial_permutation, sliding_window_view(
            np.append(values, values[: self.coordinates - 1]), self.coordinates
        )

    def merged_labels(
        self, labels: np.ndarray, shingle_sets: list[np.ndarray], buckets: np.ndarray
    ) -> np.ndarray:
        """Return the smallest label reachable from each set through equal labels and verified matches.

        Two sets are compared only if they share a bucket, are not already connected, and have enough shingles that
        also occur in other input sets to reach the threshold.
        """
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        shared_ids = [
            ids[counts[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
        ]
        n_shared = np.array([len(ids) for ids in shared_ids])
        is_in_current = np.zeros(len(counts), bool)
        for i in range(len(shingle_sets) - 1):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            max_intersection = np.minimum(n_shared[i], n_shared[candidates])
            candidates = candidates[
                self.is_reached(
                    max_intersection, sizes[i] + sizes[candidates] - max_intersection
                )
            ]
            candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
            if not len(candidates):
                continue
            is_in_current[shared_ids[i]] = True
            hits = is_in_current[
                np.concatenate([shared_ids[candidate] for candidate in candidates])
            ]
            is_in_current[shared_ids[i]] = False
            intersection = np.add.reduceat(
                hits,
                np.cumsum(n_shared[candidates]) - n_shared[candidates],
                dtype=np.int64,
            )
            matched_labels = labels[
                np.append(
                    candidates[
                        self.is_reached(
                            intersection, sizes[i] + sizes[candidates] - intersection
                        )
                    ],
                    i,
                )
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels
