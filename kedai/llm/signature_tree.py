"""Signature trees: similarity links between sets of hashes.

A node of the tree stands for a run of sets. It holds their token bitmaps
joined by OR, their least and greatest size, and the most tokens that share
bits in any of them, which together bound the overlap that any set below it
can have with any set below another node. Two trees are walked in step from
their roots; a pair of nodes goes when the bound is under what a link needs,
or when all sets below both are already connected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 64


@dataclass
class Node:
    first: int
    end: int
    bits: np.ndarray
    smallest: int
    largest: int
    shared_bits: int
    parts: tuple["Node", ...] = ()


class Forest:
    """The sets, their bitmaps, and which of them links connect so far."""

    def __init__(self, sets: list[np.ndarray], label: np.ndarray):
        self.sets, self.label = sets, label
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.links: list[tuple[int, int]] = []
        wide = 1 << int(np.clip(4 * np.median(self.sizes), 512, 16384) - 1).bit_length()
        self.bits = np.zeros((len(sets), wide // 64), np.uint64)
        for i, s in enumerate(sets):
            row = np.zeros(wide, np.uint8)
            row[(s & np.uint64(wide - 1)).astype(np.int64)] = 1
            self.bits[i] = np.packbits(row).view(np.uint64)
        self.shared_bits = self.sizes - np.bitwise_count(self.bits).sum(1, dtype=np.int64)

    def tree(self, first: int, end: int) -> Node:
        """The tree over the sets from ``first`` to ``end``."""
        if end - first > LEAF:
            middle = (first + end) // 2
            parts = (self.tree(first, middle), self.tree(middle, end))
            bits = parts[0].bits | parts[1].bits
        else:
            parts, bits = (), np.bitwise_or.reduce(self.bits[first:end], axis=0)
        sizes = self.sizes[first:end]
        return Node(first, end, bits, int(sizes.min()), int(sizes.max()),
                    int(self.shared_bits[first:end].max()), parts)

    def join(self, left: Node, right: Node) -> None:
        """Link the sets under two nodes that share three quarters of their union."""
        pairs = [(left, right)]
        while pairs:
            u, v = pairs.pop()
            if 4 * u.largest < 3 * v.smallest or 4 * v.largest < 3 * u.smallest:
                continue
            overlap = int(np.bitwise_count(u.bits & v.bits).sum()) + min(u.shared_bits, v.shared_bits)
            if 7 * overlap < 3 * (u.smallest + v.smallest):
                continue
            here = self.label[u.first]
            if (self.label[u.first:u.end] == here).all() and (self.label[v.first:v.end] == here).all():
                continue
            if u is v and u.parts:
                pairs += [(u.parts[0], u.parts[1]), (u.parts[1], u.parts[1]), (u.parts[0], u.parts[0])]
            elif u.parts and u.end - u.first >= v.end - v.first:
                pairs += [(part, v) for part in u.parts]
            elif v.parts:
                pairs += [(u, part) for part in v.parts]
            else:
                self._compare(u, v)

    def _compare(self, u: Node, v: Node) -> None:
        sizes = self.sizes[u.first:u.end, None] + self.sizes[None, v.first:v.end]
        overlap = np.bitwise_count(self.bits[u.first:u.end, None] & self.bits[None, v.first:v.end]).sum(2, dtype=np.int64)
        overlap += np.minimum(self.shared_bits[u.first:u.end, None], self.shared_bits[None, v.first:v.end])
        possible = 7 * overlap >= 3 * sizes
        if u is v:
            possible = np.triu(possible, 1)
        for i, j in np.argwhere(possible).tolist():
            i, j = i + u.first, j + v.first
            if self.label[i] != self.label[j]:
                both = np.concatenate((self.sets[i], self.sets[j]))
                both.sort()
                if 7 * int((both[1:] == both[:-1]).sum()) >= 3 * len(both):
                    self.label[self.label == self.label[j]] = self.label[i]
                    self.links.append((i, j))


def links(sets: list[np.ndarray], groups: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is 0.75 or more.

    Sets of equal ``parts`` count as connected from the start.

    ``groups`` holds one value, or two: then only links between the two
    groups are looked for. The links form a forest: a pair that others
    already connect isn't repeated.
    """
    order = sorted(range(len(sets)), key=lambda i: (
        groups[i], int(np.log(max(1, len(sets[i]))) * 4), int(sets[i][0]) if len(sets[i]) else 0))
    forest = Forest([sets[i] for i in order], np.array(parts)[order])
    cut = int(np.searchsorted(groups[order], groups[order[0]], "right"))
    if cut == len(sets):
        root = forest.tree(0, cut)
        forest.join(root, root)
    else:
        forest.join(forest.tree(0, cut), forest.tree(cut, len(sets)))
    return [(order[i], order[j]) for i, j in forest.links]
