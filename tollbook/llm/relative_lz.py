"""Relative Lempel-Ziv parsing, vectorized across the texts in a reference block."""

import numpy as np

from tollbook.llm.arrays import lengths_to_offsets, concat_ranges
from tollbook.llm.suffix_array import build_suffix_array
from tollbook.llm.words import Words


class ReferenceBlock:
    """A suffix array over concatenated texts, each stored as word ids plus a unique sentinel.

    A factor may copy from any position in the block, including within its own text, except for
    its own start position.
    """

    def __init__(self, words: Words) -> None:
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self._symbols = np.insert(words.ids, words.bounds[1:], sentinels)
        self._starts = lengths_to_offsets(words.counts + 1)[:-1]
        self._ends = self._starts + words.counts
        self._suffixes = build_suffix_array(self._symbols)
        self._rows = np.empty_like(self._suffixes)
        self._rows[self._suffixes] = np.arange(len(self._suffixes))

    def factors(
        self, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parse texts greedily and return each factor's text index, start offset and length.

        Offsets are relative to the text. A length of 0 marks a word with no other occurrence.
        """
        results = [np.empty((3, 0), np.int64)]
        positions = self._starts[text_idx]
        while (unfinished := positions < self._ends[text_idx]).any():
            text_idx = text_idx[unfinished]
            positions = positions[unfinished]
            lengths = self._longest_match(positions)
            results.append(
                np.stack((text_idx, positions - self._starts[text_idx], lengths))
            )
            positions = positions + np.maximum(lengths, 1)
        return tuple(np.concatenate(results, axis=1))

    def repeats(
        self, text_idx: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text, start, end) spans covering exactly the repeated ``window``-word n-grams.

        Factors of at least ``window`` words qualify directly. A greedy parse can also split a
        repeat, so every n-gram that crosses a factor boundary is checked as well.
        """
        text_idx, starts, lengths = self.factors(text_idx)
        ends = starts + lengths
        is_long = lengths >= window

        first_start = np.maximum(starts + 1, ends - window + 1)
        last_start = np.minimum(
            ends - 1, (self._ends - self._starts)[text_idx] - window
        )
        n_ngrams = np.maximum(last_start - first_start + 1, 0)
        ngram_text_idx = np.repeat(text_idx, n_ngrams)
        ngram_starts = concat_ranges(first_start, n_ngrams)
        is_repeated = (
            self._longest_match(self._starts[ngram_text_idx] + ngram_starts) >= window
        )
        return (
            np.append(text_idx[is_long], ngram_text_idx[is_repeated]),
            np.append(starts[is_long], ngram_starts[is_repeated]),
            np.append(ends[is_long], ngram_starts[is_repeated] + window),
        )

    def _longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest match for each position.

        The longest match is always one of the position's two neighbours in the suffix array.
        """
        longest = np.zeros(len(positions), np.int64)
        for ranks in (self._rows[positions] - 1, self._rows[positions] + 1):
            active = np.flatnonzero((ranks >= 0) & (ranks < len(self._suffixes)))
            query_pos = positions[active]
            source_pos = self._suffixes[ranks[active]]
            length = 0
            while len(active):
                is_match = (
                    self._symbols[query_pos + length]
                    == self._symbols[source_pos + length]
                )
                longest[active[~is_match]] = np.maximum(
                    longest[active[~is_match]], length
                )
                active = active[is_match]
                query_pos = query_pos[is_match]
                source_pos = source_pos[is_match]
                length = length + 1
        return longest
