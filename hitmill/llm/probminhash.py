"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

Each text is a probability distribution over its shingles, weighted by ``1 + ln(occurrences)``. The
probability that two signatures match in a slot equals the probability Jaccard similarity (Moulton
and Jiang, 2018), which reduces to standard Jaccard similarity when no shingle repeats.
"""

from typing import NamedTuple, Self

import numpy as np

from hitmill.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    hash_pairs,
    mix64,
    owners,
    concat_ranges,
    sliding_reduce,
)
from hitmill.llm.texts import TextBatch, WordSpans, count_hashes_per_text

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_PACKED_INFINITY = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)
_SHINGLES_PER_BLOCK = 2048


class Shingles(NamedTuple):
    """Sorted shingle ``hashes`` for a batch of texts, with ``weights`` that sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, size: int) -> Self:
        """Build shingles of ``size`` words. Shorter texts get one shingle, and blank texts none."""
        words = WordSpans.of(texts)
        word_counts = np.diff(words.bounds)
        # Zero-pad each text so that a short one still fills a complete shingle.
        padded_offsets = counts_to_offsets(word_counts + size - 1)
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        ngram_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        ngrams = sliding_reduce(word_hashes, size, hash_pairs)[
            concat_ranges(padded_offsets[:-1], ngram_counts)
        ]
        text_idx, hashes, occurrences = count_hashes_per_text(
            owners(counts_to_offsets(ngram_counts)), ngrams
        )
        weights = 1 + np.log(occurrences)
        weights /= np.bincount(text_idx, weights)[text_idx]
        return cls(
            hashes,
            weights,
            counts_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        )

    def between(self, start: int, stop: int) -> Self:
        """Return the shingles of the texts from ``start`` (inclusive) to ``stop`` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        entries = slice(bounds[0], bounds[-1])
        return Shingles(self.hashes[entries], self.weights[entries], bounds - bounds[0])

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return a signature of ``num_slots`` shingle ids per text (Ertl, "ProbMinHash", 2020).

        Each shingle generates arrivals from a Poisson process whose rate is its weight, and each
        arrival goes to a random slot. A slot keeps its earliest arrival. A shingle stops once its
        arrival time exceeds that of every slot of its text, usually after two or three arrivals.
        """
        min_arrivals = np.full((len(self.bounds) - 1, num_slots), _PACKED_INFINITY)
        text_idx = owners(self.bounds)
        seeds = self.hashes.view(np.uint64)
        inv_weights = (1 / self.weights).astype(np.float32)
        last_times = np.zeros(len(text_idx), np.float32)
        num_draws = 0
        while len(text_idx):
            draw_idx = np.arange(
                num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
            )[:, None]
            random_bits = mix64(seeds + draw_idx * GOLDEN_RATIO_64)
            uniform = ((random_bits >> 41).astype(np.float32) + 0.5) / (1 << 23)
            times = last_times - np.cumsum(np.log(uniform), axis=0) * inv_weights
            slot = ((random_bits & _LOW_32_BITS_MASK) * num_slots >> 32).view(np.int64)
            # Positive floats sort by bit pattern, so time and shingle id pack into one sort key.
            arrivals = (
                times.view(np.uint32).astype(np.uint64) << 32
                | seeds & _LOW_32_BITS_MASK
            )
            np.minimum.at(
                min_arrivals.ravel(),
                (text_idx * num_slots + slot).ravel(),
                arrivals.ravel(),
            )
            active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_idx])
            text_idx = text_idx[active]
            seeds = seeds[active]
            inv_weights = inv_weights[active]
            last_times = times[-1, active]
            num_draws += len(draw_idx)
        return min_arrivals & _LOW_32_BITS_MASK

    def similarity(self, first: int, second: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at two indices."""
        left = self.between(first, first + 1)
        right = self.between(second, second + 1)
        _, left_idx, right_idx = np.intersect1d(
            left.hashes, right.hashes, True, return_indices=True
        )
        x = left.weights[left_idx]
        y = right.weights[right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # In sum(max(x[j] / x[i], y[j] / y[i])), the y term is the maximum for j <= i and for
        # shingles missing from x.
        x_mass = 1 - np.cumsum(x)
        y_mass = 1 - y.sum() + np.cumsum(y)
        return float((1 / (x_mass / x + y_mass / y)).sum())

    def similarity_ceilings(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, based on the weights of shared shingles."""
        num_texts = len(self.bounds) - 1
        text_idx = owners(self.bounds)
        _, shingle_idx, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        shared_entries = np.flatnonzero(doc_freq[shingle_idx] > 1)
        block_idx, column_idx = np.divmod(
            (np.cumsum(doc_freq > 1) - 1)[shingle_idx[shared_entries]],
            _SHINGLES_PER_BLOCK,
        )
        overlap = np.zeros((num_texts, num_texts), np.float32)
        for block in range(block_idx.max(initial=-1) + 1):
            entries = shared_entries[block_idx == block]
            columns = column_idx[block_idx == block]
            weights = np.zeros((num_texts, columns.max() + 1), np.float32)
            weights[text_idx[entries], columns] = self.weights[entries]
            overlap += weights @ np.sign(weights).T
        product = overlap * overlap.T
        return product / np.maximum(
            overlap + overlap.T - product, np.finfo(np.float32).tiny
        )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` LSH bands and hash each band with its band number."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.broadcast_to(
        np.arange(1, num_bands + 1, dtype=np.uint64), bands.shape[:2]
    )
    for row in range(bands.shape[2]):
        keys = hash_pairs(keys, bands[:, :, row])
    return keys.view(np.int64)
