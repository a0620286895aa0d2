"""An FM-index over one shard's word ids, with every step vectorised across phrases."""

import numpy as np

from tollbook.llm.arrays import lengths_to_offsets
from tollbook.llm.suffix_array import build_suffix_array

SAMPLE_RATE = 16
NO_SYMBOL = -1


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """Counts a symbol's occurrences before a position, with one rank query per bit of the symbol.

    The nodes of a level share one bit vector, with all left children before all right children
    (the wavelet matrix layout).
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels = []
        for bit in range((n_symbols - 1).bit_length()):
            is_right = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_right))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )
        self._leaf_starts = self._descend(
            np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_right = level.at(positions)
            symbols |= is_right.astype(np.int64) << bit
            positions = _child_positions(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in enumerate(self._levels):
            positions = _child_positions(level, positions, symbols >> bit & 1)
        return positions


def _child_positions(
    level: RankBitVector, positions: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    n_ones = level.rank(positions)
    return np.where(is_right, level.n_zeros + n_ones, positions - n_ones)


class FMIndex:
    """A phrase search index over a text of symbols in the range ``[1, n_symbols)``.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with a suffix array sampled at
    every ``sample_rate``-th text position.
    """

    def __init__(
        self, text: np.ndarray, n_symbols: int, sample_rate: int = SAMPLE_RATE
    ) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._n_rows = len(text)
        self._first_row = lengths_to_offsets(np.bincount(text, minlength=n_symbols))
        self._preceding = WaveletTree(text[suffixes - 1], n_symbols)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first index row and occurrence count, using backward search.

        ``phrases`` has one phrase per row; shorter phrases are padded with ``NO_SYMBOL``.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._n_rows)
        for column in phrases.T[::-1]:
            active = np.flatnonzero((column != NO_SYMBOL) & (low < high))
            symbols = column[active]
            for bound in (low, high):
                bound[active] = self._first_row[symbols] + self._preceding.rank(
                    symbols, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each index row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
