"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lotbook.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the texts, each newline-terminated. Null text is treated as empty."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return from_binary_array(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, newline)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, flattened and dictionary-encoded.

    Attributes:
        starts, ends: each word's byte range in the output of ``to_utf8_lines``.
        offsets: the words of text ``i`` are those from ``offsets[i]`` up to ``offsets[i + 1]``.
        codes: each word's index in ``vocabulary``, a binary array of the distinct words.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.codes]


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray | None = None
) -> Words:
    """Tokenize ``to_utf8_lines`` output into runs of ``word_mask`` bytes, or ``WORD_PATTERN`` matches by default."""
    if word_mask is None:
        word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    encoded = to_binary_array(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        starts,
        ends,
        np.searchsorted(starts, offsets),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
