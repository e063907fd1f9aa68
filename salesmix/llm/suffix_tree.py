"""Suffix trees of word sequences, for the longest common continuation of any two places in constant time."""

from __future__ import annotations

import numpy as np


def build(words: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's tree of ``words`` (small whole numbers), whose last word must occur only there.

    Returns the children by ``node * size + first word`` (size: the greatest word and one), and where the text on the
    edge to each node starts and ends.  Node 0 is the root.
    """
    n, size = len(words), max(words) + 1
    children: dict[int, int] = {}
    first, last, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, word in enumerate(words):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * size + words[edge]
            below = children.get(key)
            if below is None:
                children[key] = len(first)
                first.append(at)
                last.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                start = first[below]
                span = last[below] - start
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if words[start + length] == word:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(first)
                children[key] = middle
                children[middle * size + word] = middle + 1
                children[middle * size + words[start + length]] = below
                first += start, at
                last += start + length, n
                link += 0, 0
                first[below] = start + length
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return children, first, last


class CommonLength:
    """How many words from two places on are the same, through the lowest common ancestor of their leaves.

    An Euler tour of the tree meets the leaves in the order of their suffixes.  Between two leaves, the node nearest to
    the root is their lowest common ancestor, so the tour is kept as the depth of that node between each leaf and the
    next one, with minima over all stretches of 1, 2, 4, ... of them.
    """

    def __init__(self, words: list[int]) -> None:
        children, first, last = build(words)
        n, size = len(words), max(words) + 1
        keys = np.fromiter(children.keys(), dtype=np.int64, count=len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), dtype=np.int64, count=len(children))[order].tolist()
        ends = np.searchsorted(keys[order] // size, np.arange(len(first)), side="right").tolist()
        leaves, depths = [], []
        stack = [(0, 0, 0)]  # node, depth of its parent, depth where the tour turned to it (-1: no turn)
        turned = 0
        while stack:
            node, above, turn = stack.pop()
            if turn >= 0:
                turned = turn
            start, end = ends[node - 1] if node else 0, ends[node]
            if start == end:
                leaves.append(first[node] - above)
                depths.append(turned)
                continue
            depth = above + last[node] - first[node]
            stack += [(child, depth, depth) for child in below[end - 1:start:-1]]
            stack.append((below[start], depth, -1))
        self.rank = np.empty(n, dtype=np.int64)
        self.rank[leaves] = np.arange(n)
        self.least = [np.array(depths, dtype=np.int64)]
        width = 1
        while 2 * width <= n:
            shorter = self.least[-1]
            self.least.append(np.minimum(shorter[:-width], shorter[width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places."""
        ranks = self.rank[a], self.rank[b]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for depth in np.unique(level):
            at = level == depth
            table = self.least[depth]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(depth))])
        return out
