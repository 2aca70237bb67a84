"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotbook.llm.arrays import HASH_BASE, lengths_to_offsets, concat_ranges, mix64
from lotbook.llm.words import split_words, to_utf8_lines

_BANDS_PER_STEP = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle.
        threshold: the minimum Jaccard similarity of shingle sets for two texts to be near-duplicates.
        bands, band_rows: a pair is a candidate if its signatures match on all values of any band. The
            defaults miss 3 in a million pairs exactly at the threshold, and far fewer above it.
            A lower threshold needs more bands or fewer rows.
        tolerance: a candidate is pruned once its probability of reaching the threshold falls below this.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    tolerance: float = 1e-6

    def least_matches(self, n_compared: int) -> int:
        """Return how many of ``n_compared`` signature values must match to avoid pruning at ``tolerance``.

        Under a uniform prior, the posterior similarity after m matches out of n is Beta(m + 1, n - m + 1).
        Its mass above t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        trials, t = n_compared + 1, self.threshold
        cdf = accumulate(
            comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(trials)
        )
        return next(
            (m for m, prob in enumerate(cdf) if prob >= self.tolerance), n_compared
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``shingle_size`` consecutive lowercased words.

    A text with fewer words produces a single shingle containing all of them.
    """
    words = split_words(*to_utf8_lines(pc.utf8_lower(texts)))
    n_words = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = words.hashes()
    rolling_hashes = np.ones(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * HASH_BASE + padded[shift : shift + offsets[-1]]
        )
    shingles = mix64(rolling_hashes)
    sorted_shingles = (
        np.sort(shingles[start : end - shingle_size + 1])
        for start, end in pairwise(offsets.tolist())
    )
    return [
        hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        for hashes in sorted_shingles
    ]


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's MinHash signature: the low 16 bits of its minimum element under each permutation."""
    elements = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(np.array([len(shingles) for shingles in shingle_sets]))[
        :-1
    ]
    multipliers = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = [
        np.minimum.reduceat(elements * multiplier, starts) for multiplier in multipliers
    ]
    return np.column_stack(min_hashes).astype(np.uint16)


def filter_candidate_pairs(
    config: SimilarityConfig,
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    band_ids: np.ndarray,
) -> np.ndarray:
    """Return the indices of candidate pairs that pass Bayesian pruning (Satuluri and Parthasarathy, 2012).

    ``band_ids`` holds the band in which each pair collided. Signatures are compared a few bands at a time,
    and pairs unlikely to reach the threshold are pruned after each step. A pair that matches in several
    bands is kept only for the first, so no pair is verified twice.
    """
    active = np.arange(len(left))
    match_counts = np.zeros(len(left), np.int32)
    by_band = signatures.reshape(len(signatures), config.bands, config.band_rows)
    for start in range(0, config.bands, _BANDS_PER_STEP):
        step_bands = np.arange(start, min(start + _BANDS_PER_STEP, config.bands))
        values = np.ascontiguousarray(by_band[:, step_bands].T)
        band_matches = (
            values.take(left[active], axis=2) == values.take(right[active], axis=2)
        ).sum(axis=0, dtype=np.int32)
        match_counts += band_matches.sum(axis=0, dtype=np.int32)
        is_full_match = band_matches == config.band_rows
        pair_bands = band_ids[active]
        is_wrong_band = np.where(
            is_full_match,
            step_bands[:, None] < pair_bands,
            step_bands[:, None] == pair_bands,
        ).any(axis=0)
        is_viable = match_counts >= config.least_matches(
            (start + len(step_bands)) * config.band_rows
        )
        active = active[is_viable & ~is_wrong_band]
        match_counts = match_counts[is_viable & ~is_wrong_band]
    return active
