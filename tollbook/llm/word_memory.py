"""A bounded cache of per-word results that a worker reuses across tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.words import hash_values


class WordCache:
    """Caches binary values for the first ``max_words`` words of at most ``max_word_bytes`` bytes.

    Frequent words tend to appear early, so a full cache rejects new entries instead of evicting.
    Lookups search sorted hashes and then compare the word itself, so a hash collision only causes
    a cache miss.
    """

    def __init__(self, max_words: int, max_word_bytes: int) -> None:
        self._max_words = max_words
        self._max_word_bytes = max_word_bytes
        # The empty word is a sentinel with the maximum hash, which keeps every search in bounds.
        self._words = self._values = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._words) - 1

    def recall(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return a value for each of the distinct ``words``, using ``compute`` for cache misses."""
        hashes = hash_values(words)
        sort_order = np.argsort(hashes)
        words = words.take(sort_order)
        hashes = hashes[sort_order]
        entry_indices = self._places[np.searchsorted(self._hashes, hashes)]
        is_miss = pc.not_equal(self._words.take(entry_indices), words)
        new_words = words.filter(is_miss)
        new_values = compute(new_words)
        values = pc.replace_with_mask(
            self._values.take(entry_indices), is_miss, new_values
        )
        self._remember(new_words, new_values, hashes[is_miss.to_numpy(False)])
        return values.take(np.argsort(sort_order))

    def _remember(
        self, words: pa.Array, values: pa.Array, sorted_hashes: np.ndarray
    ) -> None:
        is_cacheable = pc.binary_length(words).to_numpy() <= self._max_word_bytes
        to_cache = np.flatnonzero(is_cacheable)[: self._max_words - len(self)]
        if len(to_cache):
            positions = np.searchsorted(self._hashes, sorted_hashes[to_cache])
            self._hashes = np.insert(self._hashes, positions, sorted_hashes[to_cache])
            self._places = np.insert(
                self._places, positions, len(self._words) + np.arange(len(to_cache))
            )
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._values = pa.concat_arrays([self._values, values.take(to_cache)])
