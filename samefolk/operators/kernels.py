"""The few steps that run in Python inside tasks, each on a bounded share of the rows.

This module is sent to the workers with the tasks, so they need not have the package installed.
"""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTPUT_BATCH_ROWS = 10_000


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], column: Column | str, result_type: str, **settings
) -> Column:
    """Apply a function of one Arrow array and fixed ``settings`` to a column, batch by batch."""
    return arrow_udf(lambda values: kernel(values, **settings), result_type)(column)


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    ids, ends = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    a, b = ends.reshape(2, -1)
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, above := root[root]):
            root = above
        apart = root[a] != root[b]
        a, b = root[a[apart]], root[b[apart]]
    return pa.record_batch({"id": ids, "root": ids[root]})


def contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Within each run of ``max_edges`` edges, map every node to the smallest connected to it."""
    held, n_held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_edges):
            held.append(batch.slice(start, max_edges))
            n_held += held[-1].num_rows
            if n_held >= max_edges:
                yield _find_component_roots(pa.Table.from_batches(held))
                held, n_held = [], 0
    if held:
        yield _find_component_roots(pa.Table.from_batches(held))


def solve_components(
    batches: Iterator[pa.RecordBatch],
    solve: Callable[[list[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Run ``solve`` on one component after another. The first column names the component."""
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(False).tolist() for c in batch.columns))
    )
    results = (
        result
        for _, component in groupby(rows, itemgetter(0))
        for result in solve(sorted(row[1:] for row in component))
    )
    while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def pick_centres(members: list[tuple]) -> Iterator[tuple]:
    """From sorted ``(id, *block)`` rows, give each id its centre."""
    centre_of = {}
    for record, rows in groupby(members, itemgetter(0)):
        blocks = [row[1:] for row in rows]
        centre = min(
            (centre_of[block] for block in blocks if block in centre_of), default=record
        )
        if centre == record:
            centre_of.update(dict.fromkeys(blocks, record))
        yield record, centre


def walk_from_frontier(members: list[tuple]) -> Iterator[tuple]:
    """From sorted ``(source, is_reached, id, *block)`` rows, give other ids hops and source."""
    blocks_of = defaultdict(list)
    unentered = defaultdict(list)
    frontier = {}
    for source, is_reached, record, *block in members:
        blocks_of[record].append(tuple(block))
        unentered[tuple(block)].append(record)
        if is_reached:
            frontier[record] = (record, 0, source)
    # The queue stays ordered by hops and then source, so the first arrival anywhere is the best.
    queue = deque(frontier.values())
    seen = set(frontier)
    while queue:
        record, hops, source = queue.popleft()
        for block in blocks_of[record]:
            for other in unentered.pop(block, ()):
                if other not in seen:
                    seen.add(other)
                    queue.append((other, hops + 1, source))
                    yield queue[-1]


def merge_unless_rejected(rows: list[tuple], rejected: int) -> Iterator[tuple]:
    """From sorted ``(pass_id, anchor, id)`` rows, give each id one member of its cluster.

    The first rows, of the pass ``rejected``, are pairs that must stay apart. Then each member of
    each block joins the first of the block's clusters so far that it may.
    """
    parent, enemies = {}, defaultdict(set)

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    def merge(a: int, b: int) -> None:
        absorbed, kept = sorted((a, b), key=lambda node: len(enemies[node]))
        parent[absorbed] = kept
        for enemy in enemies.pop(absorbed):
            enemies[enemy].remove(absorbed)
            enemies[enemy].add(kept)
            enemies[kept].add(enemy)

    for (pass_id, anchor), members in groupby(rows, itemgetter(0, 1)):
        apart = []
        for _, _, record in members:
            own = root(record)
            if pass_id == rejected:
                enemies[own].add(root(anchor))
                enemies[anchor].add(own)
                continue
            host = next(
                (other for other in map(root, apart) if other not in enemies[own]), None
            )
            if host is None:
                apart.append(own)
            elif host != own:
                merge(host, own)
    return ((node, root(node)) for node in parent)


def find_bridges(edges: list[tuple]) -> Iterator[tuple]:
    """From a component's ``(left_id, right_id, a, b, a_size, b_size)`` edges, give its bridges.

    Each comes with the smallest node, and the summed sizes on the side of ``a`` and of ``b``. This
    is Tarjan's search: a tree edge is a bridge if nothing below it leads back above it.
    """
    exits, size = defaultdict(list), {}
    for number, (_, _, a, b, size[a], size[b]) in enumerate(edges):
        exits[a].append((b, number))
        exits[b].append((a, number))
    root, total = min(size), sum(size.values())
    entered = {root: 0}
    earliest = {root: 0}
    path = [(root, None)]
    while len(path) > 1 or exits[root]:
        node, came_by = path[-1]
        if exits[node]:
            other, number = exits[node].pop()
            if other not in entered:
                entered[other] = earliest[other] = len(entered)
                path.append((other, number))
            elif number != came_by:
                earliest[node] = min(earliest[node], entered[other])
            continue
        path.pop()
        parent = path[-1][0]
        earliest[parent] = min(earliest[parent], earliest[node])
        size[parent] += size[node]
        if earliest[node] > entered[parent]:
            left_id, right_id, a, *_ = edges[came_by]
            on_left = size[node] if node == a else total - size[node]
            yield left_id, right_id, root, on_left, total - on_left


def sum_over_tree(edges: list[tuple]) -> Iterator[tuple]:
    """From ``(left_id, right_id, a, b, a_size, b_size, a_marks, b_marks)``, give a spanning tree.

    Each of its edges comes with the sum of the sizes and the exclusive or of the marks on the side
    of ``a``. Over the whole component, both must be 0.
    """
    exits, size, marks = defaultdict(list), {}, {}
    for number, (_, _, a, b, size[a], size[b], marks[a], marks[b]) in enumerate(edges):
        exits[a].append((b, number))
        exits[b].append((a, number))
    order = [min(size)]
    came_from = dict.fromkeys(order)
    for node in order:
        for other, number in exits[node]:
            if other not in came_from:
                came_from[other] = node, number
                order.append(other)
    for node in reversed(order[1:]):
        parent, number = came_from[node]
        size[parent] += size[node]
        marks[parent] ^= marks[node]
        left_id, right_id, a, *_ = edges[number]
        yield left_id, right_id, size[node] if node == a else -size[node], marks[node]


def pair_best_first(members: list[tuple]) -> Iterator[tuple]:
    """From sorted ``(origin, -score, is_left, id, *block)`` rows, pair greedily per origin."""
    taken, waiting = set(), defaultdict(deque)
    for (origin, minus_score, is_left, record), rows in groupby(
        members, itemgetter(0, 1, 2, 3)
    ):
        if (origin, record) in taken:
            continue
        queues = [waiting[origin, row[4:]] for row in rows]
        for queue in queues:
            if not is_left:
                queue.append(record)
            while queue and (origin, queue[0]) in taken:
                queue.popleft()
        if is_left and any(queues):
            partner = min(queue[0] for queue in queues if queue)
            taken.update([(origin, record), (origin, partner)])
            yield record, origin, partner, -minus_score


def _augment_matching(
    free: list[int], doors: dict, rooms: dict, holder: dict
) -> tuple[set, set]:
    """Search once from every free left record, re-pairing along each path to a free right one."""
    waiting = {
        block: sorted(rights, key=lambda r: r not in holder)
        for block, rights in rooms.items()
    }
    lefts, rights = set(free), set()
    for start in free:
        path = [(start, None)]
        while path:
            left = path[-1][0]
            room = next(
                (waiting[block] for block in doors[left] if waiting[block]), None
            )
            if room is None:
                path.pop()
                continue
            if (right := room.pop()) in rights:
                continue
            rights.add(right)
            if right in holder:
                lefts.add(holder[right])
                path.append((holder[right], right))
                continue
            while path:
                holder[right], right = path.pop()
    return lefts, rights


def pair_optimally(members: list[tuple]) -> Iterator[tuple]:
    """From ``(is_left, id, score, *block)`` rows, choose the pairs with the largest total score.

    This is the Hungarian method with blocks standing in for their pairs; ``assignment`` describes
    it. Every left id gets a row of right id, score, the smallest left id and the total.
    """
    blocks = defaultdict(lambda: ([], []))
    for row in members:
        blocks[row[2:]][row[0]].append(row[1])
    top = max(block[0] for block in blocks)
    price = {row[1]: top if row[0] else 0 for row in members}
    all_lefts = sorted({row[1] for row in members if row[0]})
    holder = {}
    free = all_lefts
    while free and price[free[0]]:
        doors, rooms = defaultdict(list), {}
        for block, (rights, lefts) in blocks.items():
            low_left, low_right = min(map(price.get, lefts)), min(
                map(price.get, rights)
            )
            if low_left + low_right == block[0]:
                rooms[block] = [right for right in rights if price[right] == low_right]
                for left in (left for left in lefts if price[left] == low_left):
                    doors[left].append(block)
        n_pairs = len(holder)
        lefts, rights = _augment_matching(free, doors, rooms, holder)
        if len(holder) == n_pairs:
            price.update({left: price[left] - 1 for left in lefts})
            price.update({right: price[right] + 1 for right in rights})
        free = sorted(set(free) - set(holder.values()))
    chosen = {
        left: (right, price[left] + price[right]) for right, left in holder.items()
    }
    total = sum(score for _, score in chosen.values())
    for left in all_lefts:
        yield left, *chosen.get(left, (None, None)), all_lefts[0], total


def compute_minhashes(
    tokens: pa.Array, n_hashes: int, per_band: int, weights: np.ndarray | None = None
) -> pa.Array:
    """MinHash each non-empty list of 64-bit tokens, folding ``per_band`` hashes into each number.

    With ``weights``, looked up by token modulo their length, a token wins in proportion to its
    weight: the draws are exponential clocks that run at that rate.
    """
    starts = tokens.offsets.to_numpy()[:-1]
    starts = starts - starts[:1]
    flat = tokens.flatten().to_numpy().view(np.uint64)
    distinct, place = np.unique(flat, return_inverse=True)
    rates = None if weights is None else weights[distinct % np.uint64(len(weights))]
    multipliers = np.random.PCG64(0).random_raw(n_hashes) | np.uint64(1)
    # Small tokens are scrambled first, as multiplying alone would keep them in step.
    for multiplier in multipliers[:2]:
        distinct = ~distinct * multiplier
        distinct ^= distinct >> np.uint64(32)
    bands = np.zeros((n_hashes // per_band, len(tokens)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        draws = ((distinct * multiplier) >> np.uint64(32)).astype(np.uint32)
        if rates is not None:
            draws = (
                (-np.log((draws + 0.5) / 2**32) / rates)
                .astype(np.float32)
                .view(np.uint32)
            )
        bands[i // per_band] += np.minimum.reduceat(draws[place], starts) * multiplier
    offsets = np.arange(len(tokens) + 1, dtype=np.int32) * len(bands)
    return pa.ListArray.from_arrays(offsets, bands.T.ravel().view(np.int64))


def quadratic_forms(vectors: pa.Array, matrix: np.ndarray) -> pa.Array:
    """``x @ matrix @ x`` for each vector ``x``."""
    rows = vectors.flatten().to_numpy().reshape(-1, len(matrix))
    return pa.array(((rows @ matrix) * rows).sum(axis=1).round(9))


def compute_logistic_partials(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """A task's share of the information matrix and the gradient of several logistic models.

    Rows hold a bit mask of the models that may use them, how many pairs they stand for, the label,
    and the features. The sums are laid out flat; each model has its matrix, then its gradient.
    """
    n_models, size = weights.shape
    sums = np.zeros((n_models, size + 1, size))
    for batch in batches:
        usable, counts, labels, *features = (
            column.to_numpy(False) for column in batch.columns
        )
        rows = np.column_stack([np.ones(len(labels)), *features])
        for model, own in enumerate(weights):
            used = usable >> model & 1 == 1
            x, n = rows[used], counts[used]
            chances = (1 + np.tanh(x @ own / 2)) / 2
            sums[model, :size] += x.T * (n * chances * (1 - chances)) @ x
            sums[model, size] += (n * (labels[used] - chances)) @ x
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})
