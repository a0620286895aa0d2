"""A keyed pseudorandom permutation of ``range(size)``, computed per index with no lookup table."""

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np

from tollbook.llm.arrays import splitmix64

ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the smallest power-of-four domain that holds ``size`` values.

    A result of ``size`` or more is permuted again until it is in range (cycle-walking), which
    takes under four steps on average and keeps the mapping bijective.
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        digest = blake2b(key.encode(), digest_size=8 * ROUNDS).digest()
        self._round_keys = np.frombuffer(digest, "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._round_keys)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(
        self, values: np.ndarray, round_keys: Sequence[np.uint64]
    ) -> np.ndarray:
        half_mask = np.uint64((1 << self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & half_mask)
        return (right << self._half_bits) | left
