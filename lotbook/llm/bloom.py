"""Log-frequency Bloom filter (Talbot and Osborne, 2007), sharded so that Spark can build it in parallel.

A key with count ``c`` has level ``1 + floor(log2(c))`` and is inserted once for each level up to its own.
A lookup probes levels 1, 2, ... until one misses. The level is never underestimated, and each level of
overestimation requires another false positive, at a rate of about 1%.

The upper 32 bits of a 64-bit key select its shard; only the lower 32 bits, the fingerprint, are sent to it.
All bits of a probe fall in one 64-bit block, so each probe costs a single memory access.
"""

from dataclasses import dataclass

import numpy as np

from lotbook.llm.arrays import mix64

BITS_PER_INSERTION = 12
_BITS_PER_PROBE = 5
_MAX_LEVEL = 63
_HALF_WORD_BITS = np.uint64(32)


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key. Sorted keys produce sorted shard ids."""
    return ((keys >> _HALF_WORD_BITS) * np.uint64(n_shards) >> _HALF_WORD_BITS).astype(
        np.int64
    )


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0)


def _probe(
    fingerprints: np.ndarray, level: int, n_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask of each fingerprint at the given level."""
    hashes = mix64(fingerprints.astype(np.uint64) | np.uint64(level << 32))
    masks = np.zeros(len(hashes), np.uint64)
    for index in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * index) & np.uint64(63))
    return ((hashes >> _HALF_WORD_BITS) * n_blocks >> _HALF_WORD_BITS).view(
        np.int64
    ), masks


def build_shard(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's blocks from fingerprint counts, sized to keep the false positive rate constant."""
    levels = np.frexp(counts)[1]
    blocks = np.zeros(
        int(levels.sum(dtype=np.int64)) * BITS_PER_INSERTION // 64 + 1, np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(blocks, *_probe(fingerprints, level, np.uint64(len(blocks))))
        fingerprints = fingerprints[levels > level]
        levels = levels[levels > level]
    return blocks


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A contiguous range of shards, stored as concatenated blocks and shard offsets. Shards may be empty."""

    blocks: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key. This instance must hold all shards of the filter."""
        return self.levels_in(
            get_shard_ids(keys, len(self.offsets) - 1), keys.astype(np.uint32)
        )

    def levels_in(self, shard_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Look up each fingerprint's level in its shard: the number of probe hits before the first miss.

        ``shard_ids`` are zero-based and relative to this instance's first shard.
        """
        shard_starts = self.offsets[shard_ids]
        n_blocks = np.diff(self.offsets).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(fingerprints), np.int8)
        active = np.flatnonzero(n_blocks)
        for level in range(1, _MAX_LEVEL + 1):
            block_ids, masks = _probe(fingerprints[active], level, n_blocks[active])
            active = active[
                self.blocks[shard_starts[active] + block_ids] & masks == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels
