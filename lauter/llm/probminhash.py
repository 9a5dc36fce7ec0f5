"""Probability Jaccard similarity of weighted sets, computed exactly or estimated by ProbMinHash.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). With equal weights the similarity is the ordinary Jaccard index.
"""

from __future__ import annotations

import numpy as np

from lauter.llm.arrays import GOLDEN_GAMMA, mix64, row_numbers
from lauter.llm.words import TermBags

_EMPTY_REGISTER = np.iinfo(np.uint64).max
_ARRIVAL_BATCH_SIZE = 2**17


def compute_signatures(bags: TermBags, size: int) -> np.ndarray:
    """Compute `size` registers per bag. A register's collision probability equals the similarity.

    Each term is a Poisson process seeded only by the term, with its weight as the rate. Each
    arrival is assigned to a random register, which keeps the earliest term. A term stops once its
    arrival time exceeds all of its bag's registers, so most terms in a large bag need one arrival.
    """
    # Registers pack the arrival time (float bits preserve order) above the term's low 32 bits.
    registers = np.full((len(bags.offsets) - 1, size), _EMPTY_REGISTER)
    rows = row_numbers(bags.offsets)
    terms = bags.terms.view(np.uint64)
    inv_weights = (1 / bags.counts).astype(np.float32)
    elapsed = np.zeros(len(terms), np.float32)
    num_arrivals = 0
    while len(terms):
        batch_size = max(1, min(num_arrivals, _ARRIVAL_BATCH_SIZE // len(terms)))
        counters = np.arange(
            num_arrivals + 1, num_arrivals + batch_size + 1, dtype=np.uint64
        )
        random_bits = mix64(terms + (counters * GOLDEN_GAMMA)[:, None])
        uniform = (
            (random_bits >> 41).view(np.int64).astype(np.float32) + 0.5
        ) * 2.0**-23
        intervals = -np.log(uniform)
        intervals[0] += elapsed
        times = np.cumsum(intervals, axis=0) if batch_size > 1 else intervals
        entries = (times * inv_weights).view(np.uint32).astype(
            np.uint64
        ) << 32 | terms & 0xFFFFFFFF
        register_idx = ((random_bits & 0xFFFFFFFF) * size >> 32).view(
            np.int64
        ) + rows * size
        np.minimum.at(registers.reshape(-1), register_idx.ravel(), entries.ravel())

        active = np.flatnonzero(entries[-1] < registers.max(axis=1)[rows])
        rows = rows[active]
        terms = terms[active]
        inv_weights = inv_weights[active]
        elapsed = times[-1][active]
        num_arrivals += batch_size
    return registers.astype(np.uint32)


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key, salted with the band index."""
    by_band = registers.reshape(len(registers), bands, registers.shape[1] // bands)
    keys = np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    for register in np.moveaxis(by_band, 2, 0):
        keys = mix64(keys + register)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over common terms i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).

    Each argument is a (distinct terms, weights) tuple. The first ratio is larger exactly when
    x_j / y_j exceeds x_i / y_i, so all inner sums can be computed with a single sort.
    """
    (left_terms, left_weights), (right_terms, right_weights) = left, right
    _, left_idx, right_idx = np.intersect1d(
        left_terms, right_terms, True, return_indices=True
    )
    x = left_weights[left_idx]
    y = right_weights[right_idx]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_above = left_weights.sum() - np.cumsum(x)
    y_below = right_weights.sum() - y.sum() + np.cumsum(y)
    # Round so that floating-point error cannot push a similarity of exactly 4/5 below 0.8.
    return round(float(np.sum(1 / (x_above / x + y_below / y))), 12)
