"""Bit-sliced Hamming distance checks on 64 fingerprints at a time."""

from collections.abc import Iterator

import numpy as np

from tollbook.llm.arrays import slice_by_size, parent_row_indices, concat_ranges

LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
PLANES_PER_CHECK = 8
PAIR_BATCH_SIZE = 1 << 15


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[b, k]`` holds bit ``b`` of the ``k``-th block of 64."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = [
        np.packbits(padded >> bit & 1 == 1, bitorder="little") for bit in range(64)
    ]
    return np.stack(planes).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, limits: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs ``i < j < limits[i]`` within the Hamming ``radius``."""
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(1, len(limits) + 1) < limits)
    first_blocks = (probes + 1) // LANES
    n_blocks = (limits[probes] - 1) // LANES - first_blocks + 1
    for batch_slice in slice_by_size(n_blocks, PAIR_BATCH_SIZE):
        left = probes[batch_slice][parent_row_indices(n_blocks[batch_slice])]
        blocks = concat_ranges(first_blocks[batch_slice], n_blocks[batch_slice])
        base = blocks * LANES
        excluded = _low_lanes_mask(left + 1 - base) | ~_low_lanes_mask(
            limits[left] - base
        )
        matched, lane_masks = _match_within_radius(
            planes, fingerprints[left], blocks, excluded, radius
        )
        hits = np.flatnonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little")
        )
        yield left[matched][hits // LANES], base[matched][hits // LANES] + hits % LANES


def _low_lanes_mask(counts: np.ndarray) -> np.ndarray:
    mask = (np.uint64(1) << np.clip(counts, 0, LANES - 1).astype(np.uint64)) - 1
    return np.where(counts >= LANES, ALL_LANES_MASK, mask)


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (probe, block) pairs with matches within ``radius``.

    Each lane counts its differing bits in a bit-sliced counter, one binary digit per entry of
    ``counter``. A carry-save adder consumes two planes per step. Counters are initialised to
    overflow once the count exceeds the radius, which sets the lane in ``excluded``. A pair is
    pruned when all of its lanes are excluded.
    """
    n_digits = max(1, radius.bit_length())
    bias = 2**n_digits - 1 - radius
    counter = [
        np.full(len(probes), ALL_LANES_MASK * (bias >> i & 1)) for i in range(n_digits)
    ]
    active = np.arange(len(probes))
    for bit in range(0, 64, 2):
        first_diff = planes[bit][blocks] ^ (probes >> bit & 1) * ALL_LANES_MASK
        second_diff = (
            planes[bit + 1][blocks] ^ (probes >> (bit + 1) & 1) * ALL_LANES_MASK
        )
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for i in range(1, n_digits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        excluded = excluded | carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            candidates = np.flatnonzero(excluded != ALL_LANES_MASK)
            state = (active, probes, blocks, excluded, *counter)
            active, probes, blocks, excluded, *counter = (
                column[candidates] for column in state
            )
    return active, ~excluded
