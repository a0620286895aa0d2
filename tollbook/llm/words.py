"""Vectorized word splitting for batches of UTF-8 texts, without a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tollbook.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    splitmix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def hash_values(column: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value in a binary column."""
    hashes = (xxhash.xxh3_64_intdigest(value, seed) for value in column.to_numpy(False))
    return np.fromiter(hashes, np.uint64, len(column))


class Words:
    """A batch of texts split into words on ``separators``, indexed across the whole batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``. ``fold_case`` lowercases
    ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes, fold_case: bool = False
    ) -> None:
        self._data, self._text_offsets = to_flat_bytes(texts)
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self._data.translate(word_byte_table), bool)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self._text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(in_word[boundaries[:-1]])
        self._starts = boundaries[start_indices]

        self.bounds = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.bounds)
        word_bytes = self._data.translate(
            bytes(range(256)).lower() if fold_case else None, separators
        )
        self.values = from_flat_bytes(
            word_bytes, lengths_to_offsets(boundaries[start_indices + 1] - self._starts)
        )

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return each word's hash, which is stable across batches."""
        return hash_values(self.vocabulary)[self.ids]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every ``length``-word window within a text."""
        windows_per_text = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], windows_per_text), parent_row_indices(
            windows_per_text
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words of each given span, joined by single spaces."""
        span_words = self.values.take(concat_ranges(starts, lengths))
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), span_words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))

    def without(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the original texts with word spans and their trailing separators removed.

        Spans must be sorted and disjoint. ``texts`` holds each span's text index; ``starts`` and
        ``ends`` are word indices relative to the start of that text.
        """
        word_starts = np.append(self._starts, len(self._data))
        byte_starts = word_starts[self.bounds[texts] + starts]
        byte_ends = np.minimum(
            word_starts[self.bounds[texts] + ends], self._text_offsets[texts + 1]
        )
        retained_ranges = zip(
            [0, *byte_ends.tolist()],
            [*byte_starts.tolist(), len(self._data)],
            strict=True,
        )
        sizes = np.diff(self._text_offsets)
        np.subtract.at(sizes, texts, byte_ends - byte_starts)
        return from_flat_bytes(
            b"".join(self._data[start:end] for start, end in retained_ranges),
            lengths_to_offsets(sizes),
        )


class RollingHashes:
    """Computes a 64-bit hash of any range in a sequence of hashes, using polynomial prefix sums."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(hashes), ROLLING_HASH_BASE, np.uint64))
        self._unshift = np.cumprod(
            np.full(len(hashes), pow(ROLLING_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(hashes * powers))
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each given range."""
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )
