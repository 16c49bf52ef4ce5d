"""A trie of sorted sequences as balanced parentheses.

Walking a trie in order writes "(" on entering a node and ")" on leaving it.
These bits and a few arrays by node replace all pointers: a subtree lies
between a "(" and its ")", a leaf is the pair "()", and what a subtree holds in
all is the difference of two running sums.
"""

from __future__ import annotations

import numpy as np

#: Parentheses whose depths are searched one by one; above them stand the minima of whole blocks.
BLOCK = 32


def find_close(bits: np.ndarray) -> np.ndarray:
    """For every "(" (1) of balanced ``bits`` the place of its ")" (0).

    The excess is the number of open parentheses. A node is closed where the
    excess first falls below its value at the "(". Minima of blocks, of pairs
    of blocks and so on up lead there in steps that grow with the logarithm of
    the distance.
    """
    excess = np.cumsum(bits.astype(np.int32) * 2 - 1)
    count = 1 << max(0, int(-(-len(bits) // BLOCK) - 1).bit_length())
    padded = np.full(count * BLOCK, np.iinfo(np.int32).max, np.int32)
    padded[: len(bits)] = excess
    blocks = padded.reshape(count, BLOCK)
    levels = [blocks.min(1)]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).min(1))

    opens = np.flatnonzero(bits)
    wanted = excess[opens] - 1
    closes = np.empty(len(opens), np.int64)
    for first in range(0, len(opens), 1 << 16):
        part = slice(first, first + (1 << 16))
        closes[part] = first_at_most(blocks, levels, opens[part], wanted[part])
    return closes


def first_at_most(blocks: np.ndarray, levels: list[np.ndarray], after: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The first place behind each of ``after`` whose excess is at most ``wanted``."""
    node = after // BLOCK
    near = (blocks[node] <= wanted[:, None]) & (np.arange(BLOCK) > (after % BLOCK)[:, None])
    found = near.any(1)
    level = np.zeros(len(after), np.int64)
    # Up, until the neighbour to the right holds the place.
    for height, minima in enumerate(levels[:-1]):
        right = node + 1
        hit = ~found & (node % 2 == 0)
        hit[hit] = minima[right[hit]] <= wanted[hit]
        node = np.where(hit, right, np.where(found, node, node // 2))
        level[hit] = height
        found |= hit
    # Down again to the left-most block that holds it.
    for height in range(len(levels) - 1, 0, -1):
        down = level == height
        left = node[down] * 2
        node[down] = left + (levels[height - 1][left] > wanted[down])
        level[down] = height - 1
    inside = near.any(1)
    marks = np.where(inside[:, None], near, blocks[node] <= wanted[:, None])
    return node * BLOCK + marks.argmax(1)


def smallest_between(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:end]`` for each pair of places, from minima over powers of two."""
    height = np.frexp(end - first)[1] - 1
    result = np.empty(len(first), values.dtype)
    for power in range(height.max(initial=-1) + 1):
        if power:
            values = np.minimum(values[: len(values) - (1 << power - 1)], values[1 << power - 1 :])
        here = height == power
        result[here] = np.minimum(values[first[here]], values[end[here] - (1 << power)])
    return result


class BalancedTrie:
    """The trie of ``paths``, ascending sequences of ``width``-byte steps; all arrays go by node, in order, the root first.

    ``depth``, ``parent`` (-1 for the root), ``end`` (number behind the last
    node of the subtree), ``leaf``; ``first`` and ``behind``, the range of
    paths that pass through the node. ``last`` has the node where each path ends.
    """

    def __init__(self, paths: list[bytes], width: int):
        shared = [0]
        for one, other in zip(paths, paths[1:]):
            short = min(len(one), len(other))
            if one[:short] != other[:short]:
                differ = int.from_bytes(one[:short], "big") ^ int.from_bytes(other[:short], "big")
                short -= (differ.bit_length() + 7) // 8
            shared.append(short // width)
        shared, depths = np.array(shared), np.array([len(p) // width for p in paths])
        new = depths - shared  # nodes that each path adds
        self.last = np.cumsum(new)
        closed = np.r_[depths[:-1] - shared[1:], depths[-1] + 1]
        bits = np.r_[True, np.repeat(np.tile([True, False], len(paths)), np.column_stack([new, closed]).ravel())]
        opens = np.flatnonzero(bits)
        numbers = np.arange(len(opens))
        self.leaf = ~bits[opens + 1]
        self.end = numbers + (find_close(bits) - opens + 1) // 2

        self.first = np.r_[0, np.repeat(np.arange(len(paths)), new)]
        self.behind = np.r_[self.first, len(paths)][self.end]
        self.depth = np.r_[0, numbers[1:] - (self.last - depths)[self.first[1:]]]
        # A parent is the last node before that is one step higher.
        order = np.lexsort((numbers, self.depth))
        keys = self.depth[order] * len(numbers) + order
        self.parent = np.r_[-1, order[np.searchsorted(keys, ((self.depth - 1) * len(numbers) + numbers)[1:]) - 1]]

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        sums = np.r_[0, np.cumsum(values)]
        return sums[self.end] - sums[:-1]

    def border(self) -> np.ndarray:
        """The nodes on the first and the last path, in order: they may go on in the tries beside this one."""
        nodes, node = set(range(self.last[0] + 1)), self.last[-1]
        while node not in nodes:
            nodes.add(node)
            node = self.parent[node]
        return np.array(sorted(nodes))
