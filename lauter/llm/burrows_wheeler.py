"""Find duplicate windows in a block of bytes using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed breadth first, following Beller, Gog, Ohlebusch
and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform"
(2013). The block is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

from __future__ import annotations

import numpy as np

from lauter.llm.arrays import uint64_windows, run_offsets


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first `depth` bytes.

    Each pass packs as many ranks from the previous pass as fit into a 64-bit sort key.
    """
    size = len(data)
    keys = uint64_windows(np.resize(data, size + 8))[:size].byteswap()
    sorted_bytes = 8
    rank_bits = size.bit_length()
    while True:
        order = np.argsort(keys)
        if sorted_bytes >= depth:
            return order
        keys = keys[order]
        ranks = np.zeros(size, np.uint64)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        keys = ranks.copy()
        for step in range(1, 64 // rank_bits):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * sorted_bytes)
        sorted_bytes *= 64 // rank_bits


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `limit`.

    Suffixes with a common prefix form an interval of rows. Iteration `length` extends each queued
    interval backwards by every byte that precedes it. If a new interval ends at a boundary that no
    shorter prefix reached, the LCP there is `length`. Only these intervals are queued for the next
    iteration. Boundaries not reached within `limit` iterations keep the value `limit`.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size, dtype=np.int32)
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0

    # All rows of the queued intervals, each paired with the end of its interval.
    rows = np.arange(size, dtype=np.int32)
    interval = np.full(size, size, np.int32)
    for length in range(limit):
        preceding = bwt.take(rows)
        order = np.argsort(preceding, kind="stable")
        rows = lf_mapping.take(rows).take(order)
        interval_offsets = run_offsets(interval.take(order), preceding.take(order))
        ends = rows.take(interval_offsets[1:] - 1) + 1
        widths = np.diff(interval_offsets)
        is_new = lcp.take(ends) == limit
        ends = ends.compress(is_new)
        lcp[ends] = length
        rows = rows.compress(is_new.repeat(widths))
        interval = ends.repeat(widths.compress(is_new))
    return lcp[:size]


def min_label_per_window(
    data: np.ndarray, labels: np.ndarray, width: int
) -> np.ndarray:
    """For each `width`-byte window, return the minimum label across all its occurrences."""
    order = suffix_array(data, width)
    group_starts = np.flatnonzero(compute_lcp_array(data[order - 1], width) < width)
    min_labels = np.empty_like(labels)
    sizes = np.diff(group_starts, append=len(data))
    min_labels[order] = np.repeat(
        np.minimum.reduceat(labels[order], group_starts), sizes
    )
    return min_labels
