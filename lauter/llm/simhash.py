"""64-bit SimHash fingerprints and an index for Hamming radius search.

The index uses multi-index hashing, following Norouzi, Punjani and Fleet, "Fast Search in Hamming
Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math

import numpy as np

from lauter.llm.arrays import lengths_to_offsets, concat_ranges

BITS = 64


def cumulative_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the weighted +1/-1 votes per bit. Row i covers the first i hashes."""
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).view(np.int8) * 2 - 1
    votes = np.zeros((len(hashes) + 1, BITS), np.int32)
    np.cumsum(
        signs * weights.astype(np.int8)[:, None], axis=0, dtype=np.int32, out=votes[1:]
    )
    return votes


def window_fingerprints(
    votes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's fingerprint from the cumulative votes, in constant time per window."""
    return np.packbits(votes.take(stops, 0) > votes.take(starts, 0)).view(np.uint64)


def min_hamming_radius(cosine: float, miss_rate: float) -> int:
    """Return the smallest radius missing at most `miss_rate` of pairs with this cosine similarity.

    Each bit differs with probability theta / pi, where theta is the angle between the two vectors.
    """
    flip_prob = math.acos(min(cosine, 1)) / math.pi
    tail_prob = 0.0
    for radius in range(BITS, 0, -1):
        tail_prob += (
            math.comb(BITS, radius)
            * flip_prob**radius
            * (1 - flip_prob) ** (BITS - radius)
        )
        if tail_prob > miss_rate:
            return radius
    return 0


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance `radius` of a query.

    Fingerprints are split into blocks. Two fingerprints within the radius differ by at most
    `radius // num_blocks` bits in at least one block, so each block is indexed under every value
    within that distance. Larger radii use more blocks, which caps the per-block distance at two
    bits and keeps the posting lists short.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        num_blocks = max(6, radius // 3 + 1)
        self._stored = fingerprints
        self._radius = radius
        self._tables = []
        boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
        for shift, stop in zip(boundaries, boundaries[1:]):
            num_buckets = 2 ** (stop - shift)
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(num_buckets)) <= radius // num_blocks
            )
            buckets = (
                _extract_block(fingerprints, shift, num_buckets)[:, None] ^ flip_masks
            ).ravel()
            postings = (np.argsort(buckets) // len(flip_masks)).astype(np.int32)
            offsets = lengths_to_offsets(
                np.bincount(buckets, minlength=num_buckets)
            ).astype(np.int32)
            self._tables.append((shift, num_buckets, offsets, postings))

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of distinct pairs within the radius."""
        pairs = []
        for shift, num_buckets, offsets, postings in self._tables:
            buckets = _extract_block(queries, shift, num_buckets)
            counts = offsets[buckets + 1] - offsets[buckets]
            query_idx = np.repeat(np.arange(len(queries)), counts)
            candidate_idx = postings[concat_ranges(offsets[buckets], counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._stored[candidate_idx])
                <= self._radius
            )
            pairs.append(
                query_idx[is_match] * len(self._stored) + candidate_idx[is_match]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._stored))


def _extract_block(
    fingerprints: np.ndarray, shift: int, num_buckets: int
) -> np.ndarray:
    return (fingerprints >> shift & num_buckets - 1).view(np.int64)
