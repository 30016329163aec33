"""Find token runs shared across pages using a suffix array over their concatenated token streams."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative `tokens` by their first `depth` tokens (Manber and Myers, 1993).

    Returns the start index of each suffix in sorted order, and its interval id. Suffixes in the same interval
    share a prefix of at least `depth` tokens. Each pass doubles the sorted prefix length. Sorting deeper is
    unnecessary here, since any longer repeat is a chain of repeats of length `depth`.
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:] + 1
        suffix_array = np.argsort(keys)
        interval_ids = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0) - 1
        prefix_length += step
        if prefix_length >= depth:
            return suffix_array, interval_ids
        ranks[suffix_array] = interval_ids


def count_pages_per_run(
    tokens: np.ndarray, page_ids: np.ndarray, min_run_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the pages containing the run of `min_run_length` tokens that starts at each position.

    Returns the counts and one start index per distinct run. `page_ids` gives the page of each token. Every page must
    end in a unique sentinel token so that no shared run crosses a page boundary.
    """
    suffix_array, interval_ids = build_suffix_array(tokens, min_run_length)
    interval_page_keys = np.sort(interval_ids << 32 | page_ids[suffix_array])
    pages_per_interval = np.bincount(
        interval_page_keys[np.diff(interval_page_keys, prepend=-1) != 0] >> 32
    )
    page_counts = np.empty(len(tokens), np.int32)
    page_counts[suffix_array] = pages_per_interval[interval_ids]
    return page_counts, suffix_array[np.diff(interval_ids, prepend=-1) != 0]


def max_covering_counts(run_counts: np.ndarray, min_run_length: int) -> np.ndarray:
    """Return the maximum count among the runs covering each token, given `run_counts` indexed by start position."""
    max_counts = run_counts.copy()
    for shift in range(1, min_run_length):
        np.maximum(max_counts[shift:], run_counts[:-shift], out=max_counts[shift:])
    return max_counts


def count_shared_pages(
    tokens: np.ndarray, page_ids: np.ndarray, min_run_length: int
) -> np.ndarray:
    """For each token, return the maximum number of pages sharing a run of `min_run_length` tokens that covers it."""
    return max_covering_counts(
        count_pages_per_run(tokens, page_ids, min_run_length)[0], min_run_length
    )
