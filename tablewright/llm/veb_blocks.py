"""Aligned blocks of a Merkle tree, stored in van Emde Boas layout.

The tree is split at half its height. The top subtree is stored first, followed by each bottom
subtree, all laid out recursively (Prokop, 1999). The layout is cache-oblivious: a leaf-to-root
path touches few cache lines or pages, regardless of their size. Node addresses are computed
arithmetically, and incomplete trees need no padding.
"""

from __future__ import annotations

import hashlib
from binascii import hexlify
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

DIGEST_DTYPE = np.dtype("V32")


def _ceil_div(count, divisor):
    return -(-count // divisor)


def node_count(n_leaves, n_levels: int, fan_out: int):
    """Return the number of nodes in the bottom ``n_levels`` levels of a tree with ``n_leaves``."""
    return sum(_ceil_div(n_leaves, fan_out**level) for level in range(n_levels))


def address(
    depth: int, indices: np.ndarray, n_leaves, n_levels: int, fan_out: int
) -> np.ndarray:
    """Return the storage offsets of the nodes at ``depth`` with these left-to-right ``indices``."""
    if n_levels == 1:
        return np.zeros_like(indices)
    upper = n_levels // 2
    lower = n_levels - n_levels // 2
    upper_leaves = _ceil_div(n_leaves, fan_out**lower)
    subtree_leaves = fan_out ** (lower - 1)
    if depth < upper:
        return address(depth, indices, upper_leaves, upper, fan_out)
    subtree, local_indices = np.divmod(indices, fan_out ** (depth - upper))
    local_leaves = np.minimum(n_leaves - subtree * subtree_leaves, subtree_leaves)
    return (
        node_count(upper_leaves, upper, fan_out)
        + subtree * node_count(subtree_leaves, lower, fan_out)
        + address(depth - upper, local_indices, local_leaves, lower, fan_out)
    )


@dataclass(frozen=True)
class Block:
    """The digests of a subtree with ``height`` levels above its ``leaves``, stored root first."""

    nodes: np.ndarray
    leaves: int
    height: int
    fan_out: int

    @staticmethod
    def build(digests: np.ndarray, height: int, fan_out: int) -> Block:
        """Build a block bottom-up. Each parent is the SHA-256 of its children's hex digests."""
        nodes = np.zeros(node_count(len(digests), height + 1, fan_out), DIGEST_DTYPE)
        block = Block(nodes, len(digests), height, fan_out)
        nodes[block.addresses(0, np.arange(len(digests)))] = digests
        for level in range(1, height + 1):
            parents = np.arange(block.width(level))
            hashes = [
                hashlib.sha256(group).digest()
                for group in block.children(level, parents)
            ]
            nodes[block.addresses(level, parents)] = np.frombuffer(
                b"".join(hashes), DIGEST_DTYPE
            )
        return block

    def width(self, level: int) -> int:
        """Return the number of nodes at ``level``, where the leaves are level 0."""
        return _ceil_div(self.leaves, self.fan_out**level)

    def addresses(self, level: int, indices: np.ndarray) -> np.ndarray:
        """Return the offsets in ``nodes`` of the nodes with these ``indices`` at ``level``."""
        return address(
            self.height - level, indices, self.leaves, self.height + 1, self.fan_out
        )

    def spelled(
        self, level: int, indices: np.ndarray, group_size: int = 1
    ) -> list[bytes]:
        """Return the hex digests of the given nodes, concatenated in groups of ``group_size``."""
        text = hexlify(self.nodes[self.addresses(level, indices)].tobytes())
        step = 64 * group_size
        return [text[start : start + step] for start in range(0, len(text), step)]

    def children(self, level: int, parents: np.ndarray) -> list[bytes]:
        """Return the concatenated child hex digests for each of the sorted, unique ``parents``."""
        indices = (parents[:, None] * self.fan_out + np.arange(self.fan_out)).ravel()
        return self.spelled(
            level - 1, indices[indices < self.width(level - 1)], self.fan_out
        )

    def siblings(
        self, level: int, indices: np.ndarray
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield the concatenated hex digests of each node's left and right siblings."""
        parents, inverse = np.unique(indices // self.fan_out, return_inverse=True)
        groups = self.children(level + 1, parents)
        for parent, offset in zip(
            inverse.tolist(), (64 * (indices % self.fan_out)).tolist()
        ):
            yield groups[parent][:offset], groups[parent][offset + 64 :]
