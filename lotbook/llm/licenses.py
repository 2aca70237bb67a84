"""Detect license texts and notices in documents using patience alignment against templates.

Words are runs of letters and digits, with ASCII letters lowercased, so line breaks, punctuation and comment
markers are ignored. Each template is aligned against sliding windows of twice its length: words are far more
likely to be unique in a window than in a long document, and widely scattered words cannot form a match.
A word-count prefilter eliminates nearly all texts and windows without introducing false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import offsets_to_segment_ids
from lotbook.llm.batches import Columns, with_batch_columns
from lotbook.llm.license_texts import TEMPLATES, LicenseTemplate
from lotbook.llm.patience import align
from lotbook.llm.words import Words, split_words, to_utf8_lines

_UNKNOWN_WORD_ID = -1


@dataclass(frozen=True)
class _Pattern:
    """A template encoded as word IDs. A match must align at least ``needed`` words, including all ``keys``."""

    license: str
    words: list[int]
    keys: list[int]
    needed: int


class _Match(NamedTuple):
    """A match spanning word positions ``first`` to ``last``, inclusive.

    ``merit`` is the number of aligned words, minus 1 per missing word and 0.5 per inserted word.
    """

    merit: float
    coverage: float
    license: str
    first: int
    last: int


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    data, offsets = to_utf8_lines(pc.ascii_lower(texts))
    is_word_byte = (
        (data >= 0x80)
        | (data >= ord("a")) & (data <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
    )
    # These are the UTF-8 lead bytes of Latin-1 symbols and of typographic quotes, dashes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return data, offsets, split_words(data, offsets, is_word_byte)


def _compile_templates(
    templates: Sequence[LicenseTemplate], min_coverage: float
) -> tuple[pa.Array, list[_Pattern]]:
    *_, words = _tokenize(
        pa.array(
            [
                text
                for template in templates
                for text in (template.text, template.key_words)
            ],
            pa.string(),
        )
    )
    encoded = [codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])]
    patterns = []
    for template, word_ids, keyword_ids in zip(
        templates, encoded[::2], encoded[1::2], strict=True
    ):
        if not word_ids or set(keyword_ids) - set(word_ids):
            raise ValueError(
                f"a template of {template.license} has no words, or lacks one of its key words"
            )
        patterns.append(
            _Pattern(
                template.license,
                word_ids,
                keyword_ids,
                math.ceil(round(min_coverage * len(word_ids), 9)),
            )
        )
    return words.vocabulary, patterns


def _find_matches(word_ids: np.ndarray, pattern: _Pattern) -> Iterator[_Match]:
    """Align the pattern against every window that contains all its keywords and enough of its other words."""
    length = len(pattern.words)
    starts = np.arange(-length, len(word_ids), length // 8 + 1)
    for query_ids, min_count in [
        *(([keyword_id], 1) for keyword_id in pattern.keys),
        (pattern.words, pattern.needed),
    ]:
        positions = np.flatnonzero(np.isin(word_ids, query_ids))
        starts = starts[
            np.searchsorted(positions, starts + 2 * length)
            - np.searchsorted(positions, starts)
            >= min_count
        ]
    for start in starts.tolist():
        offset = max(start, 0)
        aligned = align(word_ids[offset : start + 2 * length].tolist(), pattern.words)
        if len(aligned) >= pattern.needed and {
            pattern.words[pos] for _, pos in aligned
        }.issuperset(pattern.keys):
            first = aligned[0][0]
            last = aligned[-1][0]
            n_aligned = len(aligned)
            score = (
                n_aligned - (length - n_aligned) - (last - first + 1 - n_aligned) / 2
            )
            yield _Match(
                score,
                n_aligned / length,
                pattern.license,
                offset + first,
                offset + last,
            )


def _drop_overlapping_matches(matches: set[_Match], n_words: int) -> Iterator[_Match]:
    """Greedily select non-overlapping matches, best first."""
    covered = np.zeros(n_words, bool)
    for match in sorted(
        matches, key=lambda m: (-m.merit, -m.coverage, m.first, m.last, m.license)
    ):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            yield match


def _scan(
    vocabulary: pa.Array, patterns: Sequence[_Pattern], texts: pa.Array
) -> Columns:
    data, offsets, words = _tokenize(texts)
    word_ids = (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(_UNKNOWN_WORD_ID)
        .to_numpy()[words.codes]
    )
    has_word = np.zeros((len(vocabulary) + 1, len(texts)), bool)
    has_word[word_ids, offsets_to_segment_ids(words.offsets)] = True

    matches_by_row = [set() for _ in range(len(texts))]
    for pattern in patterns:
        is_candidate = has_word[pattern.keys].all(axis=0) & (
            has_word[pattern.words].sum(axis=0) >= pattern.needed
        )
        for row in np.flatnonzero(is_candidate):
            matches_by_row[row].update(
                _find_matches(
                    word_ids[words.offsets[row] : words.offsets[row + 1]], pattern
                )
            )

    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def match_to_dict(row: int, match: _Match) -> dict:
        first_word = words.offsets[row]
        byte_offsets = np.array(
            [
                offsets[row],
                words.starts[first_word + match.first],
                words.ends[first_word + match.last],
            ]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()
        return {
            "license": match.license,
            "coverage": match.coverage,
            "start": start - text_start,
            "end": end - text_start,
        }

    selected = map(_drop_overlapping_matches, matches_by_row, np.diff(words.offsets))
    return {
        "matches": [
            [match_to_dict(row, match) for match in matches]
            for row, matches in enumerate(selected)
        ]
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each full text and add its ``matches``, best first, plus the best match's ``license`` and ``coverage``.

    Each match has a ``license``, a ``coverage`` (the fraction of template words aligned, at least
    ``min_coverage``) and zero-based code point offsets ``start`` and ``end`` (exclusive). When matches overlap,
    the longest and most similar one is kept; ties are broken by earliest position, then by license name.
    Texts with no match, including null or empty texts, get a null license and coverage 0. All rows are
    preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError(
            "give at least one template, and a min_coverage above 0 and up to 1"
        )
    fields = "matches array<struct<license: string, coverage: double, start: long, end: long>>"
    scanned = with_batch_columns(
        docs, fields, partial(_scan, *_compile_templates(templates, min_coverage))
    )
    best_match = F.get("matches", 0)
    return scanned.withColumns(
        {
            "license": best_match["license"],
            "coverage": F.coalesce(best_match["coverage"], F.lit(0.0)),
        }
    )
