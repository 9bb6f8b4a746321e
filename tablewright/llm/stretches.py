"""Segments of overlapping byte windows, used to shuffle text to suffix array shards.

Adjacent windows usually share a minimizer, the minimum hash over their short substrings (Roberts
et al., 2004). Partitioning by minimizer co-locates identical windows, while a run of consecutive
windows can be shuffled as a single text segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from tablewright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    ranges,
    find_runs,
)
from tablewright.llm.suffix_array import ngram_offsets, encode_ngrams

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BLOCK_BYTES = 2**15


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash that mixes the high and low bits."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _sliding_minimizers(text: np.ndarray, size: int, width: int) -> np.ndarray:
    ngram_hashes = mix_hash64(encode_ngrams(text))
    hashes = np.zeros(len(text) - size + 1, np.uint64)
    for offset in ngram_offsets(size):
        hashes += ngram_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    span, target_span = 1, width - size + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def compress_locations(locations: np.ndarray) -> bytes:
    """Compress :attr:`DocumentSegments.places` rows by byte plane, delta-encoding the documents."""
    encoded = locations.astype("<i8")
    encoded[1:, 0] -= locations[:-1, 0]
    return zstandard.compress(encoded.view(np.uint8).T.tobytes(), 1)


def decompress_locations(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_locations`."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(32, -1)
    locations = planes.T.copy().view("<i8")
    locations[:, 0] = locations[:, 0].cumsum()
    return locations


@dataclass(frozen=True)
class DocumentSegments:
    """Document segments concatenated in ``text``. Windows are identified by their offset in it.

    ``places`` has one row per segment: document, variant, offset in the document, window count.
    """

    width: int
    text: np.ndarray
    places: np.ndarray

    @classmethod
    def joined(
        cls, width: int, texts: Sequence[bytes], locations: np.ndarray
    ) -> DocumentSegments:
        """Concatenate the segments of several buffers into one instance."""
        return cls(width, np.frombuffer(b"".join(texts), np.uint8), locations)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "_begins", lengths_to_offsets(self.places[:, 3] + self.width - 1)[:-1]
        )

    def windows(self) -> np.ndarray:
        """Return all window offsets in ascending order. Windows never cross segment boundaries."""
        return ranges(self._begins, self.places[:, 3])

    def slices(self, batch_size: int) -> Iterator[DocumentSegments]:
        """Yield batches of consecutive whole segments, about ``batch_size`` windows each."""
        bounds = np.append(self._begins, len(self.text))
        for first, count in zip(
            *find_runs(lengths_to_offsets(self.places[:, 3])[:-1] // batch_size)
        ):
            text = self.text[bounds[first] : bounds[first + count]]
            yield DocumentSegments(self.width, text, self.places[first : first + count])

    def owners(self) -> np.ndarray:
        """Return the source document of each window."""
        return np.repeat(self.places[:, 0], self.places[:, 3])

    def minimizers(self, windows: np.ndarray, size: int) -> np.ndarray:
        """Return the minimum ``size``-byte substring hash in each of the sorted ``windows``."""
        result = np.empty(len(windows), np.uint64)
        start = 0
        while start < len(windows):
            block = windows[
                start : np.searchsorted(windows, windows[start] + _CACHE_BLOCK_BYTES)
            ]
            text = self.text[block[0] : block[-1] + self.width]
            min_hashes = _sliding_minimizers(text, size, self.width)
            result[start : start + len(block)] = min_hashes[block - block[0]]
            start += len(block)
        return result

    def locate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window and location of each consecutive run in sorted ``windows``."""
        run_starts, counts = find_runs(windows - np.arange(len(windows)))
        first_windows = windows[run_starts]
        rows = np.searchsorted(self._begins, first_windows, "right") - 1
        locations = self.places[rows]
        locations[:, 2] += first_windows - self._begins[rows]
        locations[:, 3] = counts
        return first_windows, locations

    def only(self, windows: np.ndarray) -> DocumentSegments:
        """Return new segments containing only the given sorted ``windows``, preserving order."""
        first_windows, locations = self.locate(windows)
        text = self.text[ranges(first_windows, locations[:, 3] + self.width - 1)]
        return DocumentSegments(self.width, text, locations)

    def distinct(self) -> tuple[DocumentSegments, np.ndarray]:
        """Deduplicate segments, assigning each to the lowest document among its duplicates.

        Also returns the index of each original window among the deduplicated windows.
        """
        texts = to_binary_array(self.text, np.append(self._begins, len(self.text)))
        codes = texts.dictionary_encode().indices.to_numpy()
        _, rows = np.unique(codes, return_index=True)
        locations = self.places[rows]
        np.minimum.at(locations[:, 0], codes, self.places[:, 0])
        deduped = DocumentSegments(
            self.width, to_bytes_and_offsets(texts.take(rows))[0], locations
        )
        return deduped, ranges(
            lengths_to_offsets(locations[:, 3])[codes], self.places[:, 3]
        )
