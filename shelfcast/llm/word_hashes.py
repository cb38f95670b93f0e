"""Vectorized word and n-gram hashing for a batch of texts."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from shelfcast.llm.workers import sizes_to_offsets

# Odd multipliers from the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Minimizers(NamedTuple):
    """Runs of consecutive windows that share a minimizer (the n-gram with the smallest hash)."""

    first_windows: np.ndarray
    n_windows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class WordHashes:
    """The concatenated word hashes of a batch of texts. Word positions are global to the batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[list[bytes]]) -> "WordHashes":
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64) for words in texts
        ]
        return cls(
            np.concatenate(hashes),
            sizes_to_offsets([len(text_hashes) for text_hashes in hashes]),
        )

    def grams(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        ngrams, width = self.hashes, 1
        while width < size:
            step = min(width, size - width)
            ngrams = combine_hashes(ngrams[:-step], ngrams[step:])
            width = width + step
        return ngrams

    def minimizers(self, window: int, gram: int) -> Minimizers:
        """Find the ``gram``-word n-gram with the smallest hash in each ``window`` words of a text.

        Ties go to the leftmost n-gram, so identical windows always select the same relative offset.
        """
        ngrams = self.grams(gram)
        minima = ngrams & ~LOW_32_BITS_MASK | np.arange(len(ngrams), dtype=np.uint64)
        width, ngrams_per_window = 1, window - gram + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        windows = np.flatnonzero(
            np.arange(window, len(text_ends) + window) <= text_ends
        )
        positions = (minima[windows] & LOW_32_BITS_MASK).astype(np.int64)
        run_starts = np.flatnonzero(np.diff(positions, prepend=-1) != 0)
        n_windows = np.diff(run_starts, append=len(windows))
        positions = positions[run_starts]
        return Minimizers(
            windows[run_starts], n_windows, positions, ngrams[positions].view(np.int64)
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert batch positions to text indices and offsets within each text."""
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return text_idx, positions - self.offsets[text_idx]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into an order-sensitive hash."""
    mixed = first * GOLDEN + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= MIXER
    return mixed
