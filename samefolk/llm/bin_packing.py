"""Best-fit-decreasing bin packing for a bounded list of sizes, run within a single task."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence


class _Node:
    __slots__ = ("key", "children", "height")

    def __init__(self, key: tuple) -> None:
        self.key = key
        self.children = [None, None]
        self.height = 1


def _update_height_and_get_balance(node: _Node) -> int:
    """Update a node's height and return its balance factor (right height minus left height)."""
    left, right = node.children
    left = left.height if left else 0
    right = right.height if right else 0
    node.height = 1 + max(left, right)
    return right - left


def _rotate(node: _Node, side: bool) -> _Node:
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    _update_height_and_get_balance(node)
    _update_height_and_get_balance(child)
    return child


def _rebalance(node: _Node) -> _Node:
    balance = _update_height_and_get_balance(node)
    if -2 < balance < 2:
        return node
    side = balance > 0
    if _update_height_and_get_balance(node.children[side]) * balance < 0:
        node.children[side] = _rotate(node.children[side], not side)
    return _rotate(node, side)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _Node(key)
    side = key > node.key
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _pop_ceiling(
    node: _Node | None, lower_bound: tuple
) -> tuple[_Node | None, tuple | None]:
    if node is None:
        return None, None
    side = node.key < lower_bound
    node.children[side], ceiling_key = _pop_ceiling(node.children[side], lower_bound)
    if ceiling_key is None and not side:
        ceiling_key = node.key
        if node.children[1] is None:
            return node.children[0], ceiling_key
        node.children[1], node.key = _pop_ceiling(node.children[1], ceiling_key)
    return _rebalance(node), ceiling_key


class AvlTree:
    """An AVL tree of distinct tuples."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return self._root.height if self._root else 0

    def add(self, key: tuple) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key that is at least ``lower_bound``, if there is one."""
        self._root, ceiling_key = _pop_ceiling(self._root, lower_bound)
        return ceiling_key


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item to the fullest bin it fits in and return the zero-based bin indices.

    ``sizes`` must be in descending order. An item that fits in no open bin starts a new one, and an
    item larger than ``capacity`` gets a dedicated bin.
    """
    open_bins, n_bins, assignments = AvlTree(), 0, []
    for size in sizes:
        free_space, bin_id = open_bins.pop_ceiling((size,)) or (capacity, n_bins)
        n_bins = max(n_bins, bin_id + 1)
        if free_space - size >= sizes[-1]:
            open_bins.add((free_space - size, bin_id))
        assignments.append(bin_id)
    return assignments


def even_fit(sizes: Sequence[int], n_bins: int) -> list[int]:
    """Balance items across ``n_bins``, binary searching for the lowest ``best_fit`` capacity.

    Best fit can leave the last bins underfilled, so the smallest item in the heaviest multi-item
    bin is then repeatedly moved to the lightest bin while that reduces their load difference.
    """
    capacity = bisect_left(
        range(sum(sizes)), True, key=lambda c: max(best_fit(sizes, c)) < n_bins
    )
    assignments = best_fit(sizes, capacity)
    loads = [0] * n_bins
    bin_items = [[] for _ in range(n_bins)]
    for item, bin_id in enumerate(assignments):
        loads[bin_id] += sizes[item]
        bin_items[bin_id].append(item)
    while True:
        lightest = min(range(n_bins), key=loads.__getitem__)
        heaviest = max(
            range(n_bins),
            key=lambda bin_id: (len(bin_items[bin_id]) > 1, loads[bin_id]),
        )
        item = bin_items[heaviest].pop()
        if loads[lightest] + sizes[item] >= loads[heaviest]:
            return assignments
        insort(bin_items[lightest], item)
        assignments[item] = lightest
        loads[heaviest] -= sizes[item]
        loads[lightest] += sizes[item]
