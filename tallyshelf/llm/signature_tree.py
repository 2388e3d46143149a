"""Set similarity join using a signature tree and dual-tree traversal."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

# Signature bits per token of an average-sized set. The signatures use a quarter as much memory as the sets.
BITS_PER_TOKEN = 16


@dataclass
class Node:
    """The signature and bounds of all sets in a subtree. A leaf is a single set, and `member` is its index.

    A token unique to one set cannot contribute to an overlap, so only `shared` tokens are assigned bits. `hidden`
    counts the tokens of a set that collide with a bit it already uses; a node stores the maximum over its sets.
    """

    bitmap: int
    min_size: int
    max_size: int
    shared: int
    hidden: int
    member: int
    children: tuple["Node", ...] = ()
    # Whether all sets in the subtree are known to be in the same connected component.
    united: bool = True

    def max_overlap(self, other: "Node") -> int:
        """Return an upper bound on the overlap between any set in this subtree and any set in `other`."""
        bitmap_bound = (self.bitmap & other.bitmap).bit_count() + min(
            self.hidden, other.hidden
        )
        return min(bitmap_bound, self.shared, other.shared)


class SignatureJoin:
    """Finds pairs of sets, each an array of distinct tokens, whose Jaccard similarity is at least `percent` / 100.

    With `every_link` it yields all such pairs. Otherwise it yields only enough to form the same connected components,
    and skips node pairs that are already connected, so a cluster of near-duplicates takes roughly linear time.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], percent: int, every_link: bool = False
    ):
        self.sets = sets
        self.percent = percent
        self.every_link = every_link
        self.leaves = _build_leaves(sets)
        self.comparisons = 0
        self._parents = list(range(len(sets)))

    def within(self) -> Iterator[tuple[int, int]]:
        """Yield similar pairs among all sets (a self-join)."""
        return self._within(_build_tree(self.leaves))

    def across(self, first: int) -> Iterator[tuple[int, int]]:
        """Yield similar pairs between `sets[:first]` and `sets[first:]`."""
        return self._between(
            _build_tree(self.leaves[:first]), _build_tree(self.leaves[first:])
        )

    def group_of(self, member: int) -> int:
        """Return the union-find root of `member`: the lowest set index in its current component."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def _within(self, node: Node) -> Iterator[tuple[int, int]]:
        if node.children and self._may_link(node, node):
            for child in node.children:
                yield from self._within(child)
            yield from self._between(*node.children)

    def _between(self, left: Node, right: Node) -> Iterator[tuple[int, int]]:
        """Descend the two trees alternately, pruning node pairs that cannot produce a new link."""
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            if not self._may_link(left, right) or self._connected(left, right):
                continue
            if left.children or right.children:
                expanded, other = (left, right) if left.children else (right, left)
                stack.extend((other, child) for child in expanded.children)
            elif self._similar(left, right):
                roots = self.group_of(left.member), self.group_of(right.member)
                self._parents[max(roots)] = min(roots)
                yield left.member, right.member

    def _reaches(self, overlap: int, total_size: int) -> bool:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _may_link(self, left: Node, right: Node) -> bool:
        if 100 * min(left.max_size, right.max_size) < self.percent * max(
            left.min_size, right.min_size
        ):
            return False
        return self._reaches(left.max_overlap(right), left.min_size + right.min_size)

    def _similar(self, left: Node, right: Node) -> bool:
        self.comparisons += 1
        merged = np.sort(
            np.concatenate([self.sets[left.member], self.sets[right.member]])
        )
        return self._reaches(
            int(np.count_nonzero(merged[1:] == merged[:-1])), len(merged)
        )

    def _connected(self, left: Node, right: Node) -> bool:
        if self.every_link or self.group_of(left.member) != self.group_of(right.member):
            return False
        return self._united(left) and self._united(right)

    def _united(self, node: Node) -> bool:
        node.united = node.united or self._connected(*node.children)
        return node.united


def _build_leaves(sets: Sequence[np.ndarray]) -> list[Node]:
    """Build one leaf per set, assigning bits to shared tokens round-robin. Bitmaps are exact if they all fit."""
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    width = max(
        1, min(int(is_shared.sum()), BITS_PER_TOKEN * len(token_ids) // len(sets))
    )
    token_bits = np.where(is_shared, np.cumsum(is_shared) % width, -1)[token_ids]
    leaves = []
    for member, bits in enumerate(
        np.split(token_bits, np.cumsum([len(tokens) for tokens in sets])[:-1])
    ):
        shared = bits[bits >= 0]
        flags = np.zeros(width, bool)
        flags[shared] = True
        bitmap = int.from_bytes(np.packbits(flags).tobytes())
        leaves.append(
            Node(
                bitmap,
                len(bits),
                len(bits),
                len(shared),
                len(shared) - bitmap.bit_count(),
                member,
            )
        )
    return leaves


def _build_tree(leaves: list[Node]) -> Node:
    """Split recursively at the median size or shared token count, whichever varies more, to keep bounds tight."""
    if len(leaves) == 1:
        return leaves[0]
    split_keys = attrgetter("min_size"), attrgetter("shared")
    ordered = sorted(
        leaves,
        key=max(
            split_keys, key=lambda key: max(map(key, leaves)) - min(map(key, leaves))
        ),
    )
    left = _build_tree(ordered[: len(leaves) // 2])
    right = _build_tree(ordered[len(leaves) // 2 :])
    return Node(
        bitmap=left.bitmap | right.bitmap,
        min_size=min(left.min_size, right.min_size),
        max_size=max(left.max_size, right.max_size),
        shared=max(left.shared, right.shared),
        hidden=max(left.hidden, right.hidden),
        member=left.member,
        children=(left, right),
        united=False,
    )
