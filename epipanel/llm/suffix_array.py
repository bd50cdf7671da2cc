"""Depth-limited suffix arrays and the longest previous factor (LPF) arrays derived from them."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the indices into `starts` in suffix
    order and the longest common prefix (LCP) array: the number of leading bytes each suffix shares
    with its predecessor, capped at `depth`.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(mismatches)), first_mismatch], first_mismatch, depth
    )
    return suffix_array, np.append(0, lcp)


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of the longest match starting at an earlier position.

    That match is with the previous or the next smaller position in suffix order (Crochemore and
    Ilie, "Computing Longest Previous Factor in linear time and applications", 2008).
    """
    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], np.append(0, lcp[:0:-1]))[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def longest_next_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each position's longest later match, as the LPF of mirrored positions."""
    return longest_previous_factors(len(suffix_array) - 1 - suffix_array, lcp)[::-1]


def _lcp_with_previous_smaller(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping: a suffix whose neighbor has a larger position follows that
    neighbor's pointer, skipping every entry the neighbor has already ruled out.
    """
    neighbor = np.arange(len(suffix_array)) - 1
    length = lcp.copy()
    active = np.flatnonzero(length)
    while len(active := active[suffix_array[neighbor[active]] > suffix_array[active]]):
        skipped = neighbor[active]
        length[active] = np.minimum(length[active], length[skipped])
        neighbor[active] = neighbor[skipped]
        active = active[length[active] > 0]
    return length
