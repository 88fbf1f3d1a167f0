"""Find repeated substrings in a token stream using a suffix array."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and their interval IDs.

    Suffixes in the same interval share that prefix and are ordered by position. Sorting deeper
    would not change which positions long repeats cover. Uses prefix doubling (Manber and Myers,
    1993). Tokens must be integers in ``[0, 2**31)``.
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        shifted_ranks = np.append(ranks, np.zeros(step, np.int64))[step:]
        rank_pairs = (ranks << 32) | shifted_ranks
        sorted_depth += step
        order = np.argsort(rank_pairs)
        intervals = np.cumsum(np.diff(rank_pairs[order], prepend=-1) != 0)
        if sorted_depth == depth:
            return np.sort((intervals << 32) | order) & 0xFFFFFFFF, intervals - 1
        ranks[order] = intervals


def count_substring_pages(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each position, count the pages containing the ``length``-token substring starting there.

    ``page_ids`` gives each token's page and must be non-decreasing. Each page must end in a unique
    sentinel token so that repeats cannot cross page boundaries.
    """
    order, intervals = suffix_array(tokens, length)
    is_new_page = (np.diff(intervals, prepend=-1) != 0) | (
        np.diff(page_ids[order], prepend=-1) != 0
    )
    page_counts = np.empty(len(tokens), np.int64)
    page_counts[order] = np.bincount(intervals[is_new_page])[intervals]
    return page_counts


def max_page_frequency(
    tokens: np.ndarray,
    page_ids: np.ndarray,
    min_length: int,
    external_counts: np.ndarray | int = 0,
) -> np.ndarray:
    """For each token, return the highest page count of any ``min_length`` substring covering it.

    ``external_counts`` is added to the result of :func:`count_substring_pages` to account for pages
    outside this stream.
    """
    page_counts = count_substring_pages(tokens, page_ids, min_length) + external_counts
    max_counts = page_counts.copy()
    for offset in range(1, min_length):
        np.maximum(max_counts[offset:], page_counts[:-offset], out=max_counts[offset:])
    return max_counts
