"""Best-fit-decreasing bin packing over a histogram of sizes.

Items of the same size are interchangeable, and the best-fit bin for one remains the best fit until no more
fit in it. The packing therefore depends only on the count per size, regardless of the number of items.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# (remaining capacity, bin id)
Gap = tuple[int, int]


class Node(NamedTuple):
    """An immutable AVL tree of gaps; ``None`` is the empty tree."""

    left: "Node | None"
    gap: Gap
    right: "Node | None"
    height: int


def _height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, gap: Gap, right: Node | None) -> Node:
    return Node(left, gap, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Node | None, gap: Gap, right: Node | None) -> Node:
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, gap, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.gap,
            _make_node(inner.right, gap, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, gap, inner), pivot, outer)
        return _make_node(
            _make_node(left, gap, inner.left),
            inner.gap,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, gap, right)


def insert_gap(tree: Node | None, gap: Gap) -> Node:
    """Return a new tree with ``gap`` inserted."""
    if tree is None:
        return _make_node(None, gap, None)
    if gap < tree.gap:
        return _rebalance(insert_gap(tree.left, gap), tree.gap, tree.right)
    return _rebalance(tree.left, tree.gap, insert_gap(tree.right, gap))


def pop_best_fit(tree: Node | None, size: int) -> tuple[Gap | None, Node | None]:
    """Return the smallest gap that fits ``size`` (or ``None``) and the tree with that gap removed."""
    if tree is None:
        return None, None
    if tree.gap[0] < size:
        gap, right = pop_best_fit(tree.right, size)
        return gap, _rebalance(tree.left, tree.gap, right)
    gap, left = pop_best_fit(tree.left, size)
    if gap:
        return gap, _rebalance(left, tree.gap, tree.right)
    successor, right = pop_best_fit(tree.right, size)
    return tree.gap, _rebalance(left, successor, right) if successor else left


class Run(NamedTuple):
    """A run of ``length`` items of equal ``size`` assigned to one ``bin``. ``start`` counts the items placed earlier."""

    size: int
    start: int
    length: int
    bin: int


def pack_bins(histogram: Iterable[tuple[int, int]], capacity: int) -> Iterator[Run]:
    """Assign each item to its best-fit bin, given (size, count) pairs in descending size order.

    Ties go to the lowest bin id. An item larger than ``capacity`` gets its own bin.
    """
    gaps, n_bins, n_placed = None, 0, 0
    for size, count in histogram:
        while count:
            gap, gaps = pop_best_fit(gaps, size)
            free_space, bin_id = gap or (capacity, n_bins)
            n_bins = max(n_bins, bin_id + 1)
            length = min(count, max(free_space // size, 1)) if size else count
            yield Run(size, n_placed, length, bin_id)
            gaps = insert_gap(gaps, (free_space - length * size, bin_id))
            n_placed = n_placed + length
            count = count - length


def find_bin_capacity(histogram: Sequence[tuple[int, int]], n_bins: int) -> int:
    """Find a capacity at which ``pack_bins`` uses at most ``n_bins`` bins.

    The search starts at the average load per bin and increases in small steps. Items larger than the
    average get one bin each, and the other items share the remaining bins.
    """
    remaining_size = sum(size * count for size, count in histogram)
    remaining_bins = n_bins
    for size, count in histogram:
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_bins = remaining_bins - count
    capacity = max(-(-remaining_size // remaining_bins), 1)
    step = capacity // 2**14 + 1
    while any(run.bin >= n_bins for run in pack_bins(histogram, capacity)):
        capacity, step = capacity + step, step + step // 2 + 1
    return capacity
