"""Suffix array construction for the per-task text indexes."""

import numpy as np

from tollbook.llm.arrays import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of small non-negative integers.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes
    that are still tied.
    """
    n = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    radix = max(n, rank.max()) + 1
    suffix_array = np.arange(n)
    tied = np.arange(n)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * radix + rank[np.minimum(suffixes + prefix_length, n)]
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton]
        prefix_length = 2 * prefix_length
    return suffix_array
