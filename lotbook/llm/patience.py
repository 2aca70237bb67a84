"""Patience alignment of two sequences of words."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Given pairs sorted by first element, return a longest subsequence with strictly increasing second elements."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text position, template position) pairs of matching words, increasing in both positions.

    Anchors are the longest increasing subsequence of the words that are unique in both sequences. Each
    anchor is extended over adjacent matching words, and the remaining gaps are aligned in the same way.
    """
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        while (
            start < end < len(text)
            and template_start < template_end
            and text[end - 1] == template[template_end - 1]
        ):
            end, template_end = end - 1, template_end - 1
            aligned.append((end, template_end))
        while (
            0 < start < end
            and template_start < template_end
            and text[start] == template[template_start]
        ):
            aligned.append((start, template_start))
            start, template_start = start + 1, template_start + 1
        if start == end or template_start == template_end:
            continue
        template_positions = _unique_word_positions(
            template, template_start, template_end
        )
        candidates = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, start, end).items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            aligned += anchors
            bounds = pairwise(
                [(start - 1, template_start - 1), *anchors, (end, template_end)]
            )
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1]) for left, right in bounds
            ]
    return sorted(aligned)
