"""Random one-dimensional projections for finding candidate pairs of similar unit vectors.

Collision counting follows Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate
Nearest Neighbor Search" (2015). Each window contains a fixed fraction of all vectors, so counting
over the whole corpus would be quadratic. It is therefore done within fixed-size cells, partitioned
by the signs of additional projections. Both steps are calibrated for a pair at the threshold.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_COUNTED = 48

# Small enough that comparing a batch against all points and projections fits in the CPU cache.
_QUERY_BATCH_SIZE = 8

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_REACH = 1.5


class Projections(NamedTuple):
    """LSH parameters: `tables` hash tables of `signs` sign bits each, and a collision threshold."""

    tables: int
    signs: int
    half_window: float
    min_collisions: int
    seed: int

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        sign_bits = self._project(unit_vectors, self.tables * self.signs, purpose=0) > 0
        return sign_bits.reshape(len(unit_vectors), self.tables, self.signs) @ (
            1 << np.arange(self.signs)
        )

    def collisions(
        self, queries: np.ndarray, points: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the projections in which each point falls within each query's window.

        If `points` is omitted, self-join the queries and fill only the strict upper triangle.
        All other counts are 0.
        """
        is_self_join = points is None
        ranks, starts, widths = self._windows(
            queries, queries if is_self_join else points
        )
        counts = np.zeros((len(queries), ranks.shape[1]), np.uint8)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_slice = slice(offset, offset + _QUERY_BATCH_SIZE)
            point_slice = slice(offset * is_self_join, None)
            # Unsigned ranks below the window wrap to large values, so one comparison suffices.
            in_window = (
                ranks[:, None, point_slice] - starts[:, query_slice, None]
                < widths[:, query_slice, None]
            )
            counts[query_slice, point_slice] = in_window.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
        return np.triu(counts, 1) if is_self_join else counts

    def _windows(
        self, queries: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the point ranks and each query window's start rank and width, per projection."""
        centres, values = (
            self._project(vectors, _COUNTED, purpose=1).T
            for vectors in (queries, points)
        )
        rank_dtype = np.min_scalar_type(len(points))
        ranks = np.empty(values.shape, rank_dtype)
        bounds = np.empty((2, *centres.shape), rank_dtype)
        for i, (point_order, query_order) in enumerate(
            zip(np.argsort(values), np.argsort(centres))
        ):
            ranks[i, point_order] = np.arange(len(points))
            sorted_values = values[i, point_order]
            sorted_centres = centres[i, query_order]
            bounds[0, i, query_order] = np.searchsorted(
                sorted_values, sorted_centres - self.half_window, "left"
            )
            bounds[1, i, query_order] = np.searchsorted(
                sorted_values, sorted_centres + self.half_window, "right"
            )
        return ranks, bounds[0], bounds[1] - bounds[0]

    def _project(
        self, unit_vectors: np.ndarray, num_projections: int, purpose: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, purpose])
        return unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], num_projections)
        )


def calibrate(
    threshold: float, recall: float, num_vectors: int, cell_size: int, seed: int = 0
) -> Projections:
    """Return the cheapest parameters that achieve `recall` at cosine similarity `threshold`."""
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    miss_prob = (1 - recall) / 2

    signs = (max(num_vectors - 1, 0) // cell_size).bit_length()
    same_cell_prob = (1 - math.acos(threshold) / math.pi) ** signs
    tables = (
        math.ceil(math.log(miss_prob) / math.log1p(-same_cell_prob)) if signs else 1
    )

    collision_prob = math.erf(_REACH / math.sqrt(2))
    binomial_pmf = [
        math.comb(_COUNTED, k)
        * collision_prob**k
        * (1 - collision_prob) ** (_COUNTED - k)
        for k in range(_COUNTED + 1)
    ]
    min_collisions = int(np.searchsorted(np.cumsum(binomial_pmf), miss_prob, "right"))
    return Projections(
        tables, signs, _REACH * math.sqrt(2 - 2 * threshold), min_collisions, seed
    )
