"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive set sketch with one byte per register.

Each element draws an exponential arrival time for every register. A register stores the minimum
arrival time over the set, quantized to a power of ``BASE``. The probability that two sets match in
a register is at least their Jaccard similarity, so LSH banding finds similar sets, as with MinHash.
"""

import numpy as np

from pedalflow.llm.words import mix64

REGISTERS = 256
BASE = 1.1
_RATE = 20.0
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRID = np.linspace(0, 1, 41)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element's arrival times are generated in ascending order from exponential spacings, until
    they can no longer lower any register. A large set therefore costs about one draw per element.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    min_arrivals = np.full((len(sets), REGISTERS), np.inf)
    last_arrivals = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64
        )
        bits = mix64(elements + draw_indices[:, None] * _STREAM_STEP)
        spacings = -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) / 2.0**52)
        spacings[0] += last_arrivals
        arrivals = np.cumsum(spacings, axis=0)
        register_indices = set_ids * REGISTERS + (bits & np.uint64(REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(
            min_arrivals.reshape(-1), register_indices.reshape(-1), arrivals.reshape(-1)
        )
        active = arrivals[-1] < min_arrivals.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_arrivals = arrivals[-1][active]
        num_draws += len(draw_indices)
    levels = np.floor(1 - np.log(min_arrivals / (REGISTERS * _RATE)) / np.log(BASE))
    return np.clip(levels, 0, 255).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest band, in registers, that meets ``miss_rate`` at ``threshold``, or 1."""
    widths = range(1, REGISTERS + 1)
    valid_widths = (
        w for w in widths if (1 - threshold**w) ** (REGISTERS // w) <= miss_rate
    )
    return max(valid_widths, default=1)


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    at: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum-likelihood Jaccard similarity and log-likelihood ratio.

    The likelihood models the counts of greater, smaller and equal registers, given the set sizes.
    The ratio compares the maximum likelihood with the likelihood at the similarity ``at``.
    """
    n_greater = np.count_nonzero(left > right, axis=1)[:, None]
    n_smaller = np.count_nonzero(left < right, axis=1)[:, None]
    left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
    max_similarity = np.minimum(left_share, 1 - left_share) / np.maximum(
        left_share, 1 - left_share
    )
    similarity = np.hstack([max_similarity * _GRID, np.minimum(max_similarity, at)])
    p_greater = _exceedance_probability(left_share - (1 - left_share) * similarity)
    p_smaller = _exceedance_probability(1 - left_share - left_share * similarity)
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_smaller * np.log(p_smaller)
        + (REGISTERS - n_greater - n_smaller) * np.log1p(-p_greater - p_smaller)
    )
    best_indices = np.arange(len(log_likelihood)), log_likelihood.argmax(axis=1)
    return (
        similarity[best_indices],
        log_likelihood[best_indices] - log_likelihood[:, -1],
    )


def _exceedance_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union unique to that set."""
    return -np.log1p(-np.maximum(exclusive_share, 1e-12) * (BASE - 1) / BASE) / np.log(
        BASE
    )
