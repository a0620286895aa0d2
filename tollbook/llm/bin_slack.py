"""Minimum bin slack packing: fill each window in turn as tightly as the remaining pieces allow."""

from bisect import insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` tokens at token offset ``start`` in the document with index ``doc``."""

    doc: int
    start: int
    length: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many pieces of each length give the largest total within ``capacity``.

    Reachable sums are kept in a bitset, where bit ``n`` is set if some subset sums to ``n``, so
    adding a length takes one shift. Counts are split into groups of 1, 2, 4 and so on (binary
    splitting). Backtracking selects a group only if the sum was unreachable without it, which
    favours the lengths that come first in ``length_counts``.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            count -= group_size
            group_size = min(2 * group_size, count)
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected_counts = {}
    for prev_reachable, length, group_size in reversed(history):
        if total and not prev_reachable >> total & 1:
            selected_counts[length] = selected_counts.get(length, 0) + group_size
            total -= length * group_size
    return selected_counts


def pack_windows(
    doc_lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack all document tokens into windows of at most ``capacity`` tokens.

    A long document fills whole windows first, and its remainder is packed with the other pieces.
    A piece is split further only if the best fit would leave over ``max_slack`` tokens unused.
    """
    unpacked = _UnpackedPieces()
    for doc, length in enumerate(doc_lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            yield [Piece(doc, start, capacity)]
        if remainder:
            unpacked.add(Piece(doc, length - remainder, remainder))

    while unpacked:
        counts = solve_subset_sum(unpacked.longest_first(), capacity)
        window = [
            unpacked.take(length)
            for length in reversed(counts)
            for _ in range(counts[length])
        ]
        slack = capacity - sum(piece.length for piece in window)
        if slack > max_slack and unpacked:
            doc, start, length = unpacked.take_longest()
            window.append(Piece(doc, start, slack))
            unpacked.add(Piece(doc, start + slack, length - slack))
        yield window


class _UnpackedPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self) -> None:
        self._pieces: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def longest_first(self) -> Iterator[tuple[int, int]]:
        return (
            (length, len(self._pieces[length])) for length in reversed(self._lengths)
        )

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)

    def take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length]
            self._lengths.remove(length)
        return piece

    def take_longest(self) -> Piece:
        return self.take(self._lengths[-1])
