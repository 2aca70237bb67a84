"""Quality filters based on repetition coverage: the fraction of a text in duplicate word n-grams or lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import (
    HASH_BASE,
    to_binary_array,
    offsets_to_segment_ids,
    segment_sums,
)
from lotbook.llm.batches import Columns, with_batch_columns
from lotbook.llm.words import Words, split_words, to_utf8_lines

SYMBOLS = b"#*$%&|<>"
_SHORT_WINDOW = 3

# Maximum repeated n-gram coverage for each n. These are twice the thresholds of Rae et al. (2021),
# because coverage here counts a passage's first occurrence as well as its repeats.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}


@dataclass(frozen=True)
class RepetitionRules:
    """Inclusive thresholds that a text must meet to pass the filter.

    Attributes:
        min_words: minimum word count.
        max_repeat_percent: maximum percentage of words in repeated trigrams.
        max_line_coverage: maximum fraction of word characters in lines that duplicate an earlier line.
        max_ngram_coverage: for each n, maximum fraction of word characters in n-grams that occur more than once.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def _find_repeated_ngrams(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with a mask of the words in n-grams that repeat within their text.

    Uses a rolling hash extended one word at a time. An n-gram can repeat only if its prefix does,
    so few candidates remain after the shortest length.
    """
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    text_ends = words.offsets[1:][text_ids]
    starts = np.arange(len(hashes))
    rolling_hashes = text_ids.astype(np.uint64)
    for length in range(1, max(lengths) + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * HASH_BASE + hashes[starts + length - 1]
        )
        if length in lengths:
            _, inverse, counts = np.unique(
                rolling_hashes, return_inverse=True, return_counts=True
            )
            is_repeated = counts[inverse] > 1
            starts = starts[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]
            covered = np.zeros(len(hashes), bool)
            for offset in range(length):
                covered[starts + offset] = True
            yield length, covered


def _find_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of non-blank lines that duplicate an earlier line, and a mask of their words."""
    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    first_lines = np.searchsorted(line_offsets, offsets)
    codes = to_binary_array(data, line_offsets).dictionary_encode().indices.to_numpy()
    n_words = np.diff(np.searchsorted(words.starts, line_offsets))
    is_duplicate = n_words > 0
    is_duplicate[
        np.unique(
            offsets_to_segment_ids(first_lines) * len(codes) + codes, return_index=True
        )[1]
    ] = False
    return segment_sums(is_duplicate, first_lines), np.repeat(is_duplicate, n_words)


def _compute_repetition_metrics(lengths: set[int], texts: pa.Array) -> Columns:
    data, offsets = to_utf8_lines(texts)
    words = split_words(data, offsets)
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[
        words.codes
    ]
    word_chars = segment_sums(word_lengths, words.offsets)
    n_dup_lines, in_dup_line = _find_duplicate_lines(data, offsets, words)
    ngram_masks = dict(_find_repeated_ngrams(words, lengths | {_SHORT_WINDOW}))
    symbol_positions = np.flatnonzero(
        np.any([data == symbol for symbol in SYMBOLS], axis=0)
    )

    def compute_coverage(mask: np.ndarray) -> np.ndarray:
        return segment_sums(word_lengths * mask, words.offsets) / np.maximum(
            word_chars, 1
        )

    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": segment_sums(ngram_masks[_SHORT_WINDOW], words.offsets),
        "line_coverage": compute_coverage(in_dup_line),
    } | {
        f"coverage_{length}": compute_coverage(ngram_masks[length])
        for length in lengths
    }


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add document-level repetition metrics and pass/fail flags.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank duplicates of an earlier line; ``line_coverage``: their fraction of ``word_chars``.
    - ``n_repeat_words``: words in repeated trigrams, including the first occurrence.
    - ``coverage_<n>``: the fraction of ``word_chars`` in repeated n-grams, counting each character once.
    - ``base_failed``: too few words, or too many in repeated trigrams.
    - ``kept``: the base checks pass and no coverage exceeds its threshold.

    Null or empty text gets 0 for every metric and fails the minimum word count. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten.
    """
    rules = rules or RepetitionRules()
    limits = {
        f"coverage_{length}": limit
        for length, limit in sorted(rules.max_ngram_coverage.items())
    }
    limits = {"line_coverage": rules.max_line_coverage} | limits
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join([count_fields, *(f"{name} double" for name in limits)])
    metrics = with_batch_columns(
        docs,
        schema,
        partial(_compute_repetition_metrics, set(rules.max_ngram_coverage)),
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_limits = [F.col(name) <= limit for name, limit in limits.items()]
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": F.least(~base_failed, *within_limits)}
    )
