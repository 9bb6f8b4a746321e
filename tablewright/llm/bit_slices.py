"""A bit-sliced index that finds words at edit distance 1 using bitset operations.

Bit ``i`` of a bitset represents word ``i``, so one machine operation advances 64 comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets

_ONE = np.uint64(1)


def _bitsets_by_label(labels: np.ndarray, label_count: int, width: int) -> np.ndarray:
    """Build one bitset per label, marking the indices where that label occurs."""
    bitsets = np.zeros((label_count, width), np.uint64)
    indices = np.arange(len(labels))
    np.bitwise_or.at(
        bitsets, (labels, indices >> 6), _ONE << (indices & 63).astype(np.uint64)
    )
    return bitsets


def count_set_bits(bitsets: np.ndarray) -> np.ndarray:
    """Count the set bits in each bitset."""
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)


def lowest_set_bits(bitsets: np.ndarray) -> np.ndarray:
    """Return the index of the lowest set bit in each bitset. All bitsets must be non-empty."""
    block_index = (bitsets != 0).argmax(axis=1)
    bits = bitsets[np.arange(len(bitsets)), block_index]
    return 64 * block_index + np.bitwise_count(~bits & (bits - _ONE))


class PositionIndex:
    """Index from a (position, character) pair to the bitset of matching words."""

    def __init__(self, words: Sequence[str]):
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self._alphabet, self._letters = np.unique(code_points, return_inverse=True)
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._width = -(-len(words) // 64)

    def _slices(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's character at ``position`` and the bitset of words for each character.

        All positions past the end of a word hold a padding character.
        """
        in_bounds = self._lengths > position
        chars = np.full(len(in_bounds), len(self._alphabet))
        chars[in_bounds] = self._letters[self._starts[in_bounds] + position]
        return chars, _bitsets_by_label(chars, len(self._alphabet) + 1, self._width)

    def one_edit_apart(
        self, groups: np.ndarray, prefix_ends: np.ndarray, is_anchor: np.ndarray
    ) -> np.ndarray:
        """Return, for each word, the bitset of words in its group at edit distance exactly 1.

        A pair matches only if at least one word is flagged in ``is_anchor`` and the first mismatch
        is before the position in ``prefix_ends``. All words are scanned in lockstep. Each tracks the
        candidates that match exactly so far and those that match after one substitution, deletion or
        insertion; the last two are compared at a shifted position.
        """
        exact = _bitsets_by_label(groups, groups.max() + 1, self._width)[groups]
        exact[~is_anchor] &= _bitsets_by_label(is_anchor.astype(int), 2, self._width)[1]
        substituted, deleted, inserted, neighbors = np.zeros(
            (4, *exact.shape), np.uint64
        )
        active, position = np.arange(len(groups)), 0
        chars, current_bitsets = self._slices(0)
        prev_bitsets = current_bitsets
        while len(active):
            next_chars, next_bitsets = self._slices(position + 1)
            char = chars[active]
            mismatched = np.where(
                position < prefix_ends[active, None], exact & ~current_bitsets[char], 0
            )
            exact = exact & current_bitsets[char]
            substituted = substituted & current_bitsets[char] | mismatched
            deleted = deleted & prev_bitsets[char] | mismatched
            inserted = (inserted | mismatched) & next_bitsets[char]
            # After two padding characters, all candidates of the wrong length have been eliminated.
            if (done := self._lengths[active] < position).any():
                neighbors[active[done]] = (substituted | deleted | inserted)[done]
                state = (active, exact, substituted, deleted, inserted)
                active, exact, substituted, deleted, inserted = (
                    array[~done] for array in state
                )
            chars = next_chars
            prev_bitsets = current_bitsets
            current_bitsets = next_bitsets
            position = position + 1
        return neighbors
