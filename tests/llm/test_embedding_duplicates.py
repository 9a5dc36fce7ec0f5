"""Test embedding links and connected components against all-pairs cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from lauter.llm.embedding_duplicates import embedding_components
from lauter.llm.projections import calibrate
from lauter.sources.inputs import literal_frame
from tests.llm.corpus import (
    records,
    find_connected_components,
    create_df_with_conflicting_columns,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    return literal_frame(spark, rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("corpus_size", [10, 10**5, 10**9])
def test_calibration_meets_recall_at_threshold_and_rejects_unrelated_pairs(corpus_size):
    rng = np.random.default_rng(7)
    left = normalize_vectors(rng.normal(size=(2000, 64)))
    right = sample_vectors_at_cosine(left, 0.9, rng)
    projections = calibrate(0.9, 0.98, corpus_size, 1024)
    shares_cell = (projections.cells(left) == projections.cells(right)).any(axis=1)
    passes_filter = projections.collisions(left, right) >= projections.min_collisions
    assert np.mean(shares_cell & passes_filter.diagonal()) > 0.97
    assert np.triu(passes_filter, 1).mean() < 0.001


@pytest.mark.parametrize("size", [0, 1, 9, 255, 256, 300])
def test_collision_counts_match_brute_force(size):
    vectors = normalize_vectors(np.random.default_rng(size).normal(size=(size, 4)))
    projections = calibrate(0.9, 0.995, size, 1024, seed=3)
    projected = vectors @ np.random.default_rng([3, 1]).standard_normal((4, 48))
    expected = (np.abs(projected[:, None] - projected) <= projections.half_window).sum(
        axis=2
    )
    assert np.array_equal(projections.collisions(vectors[:20], vectors), expected[:20])
    assert np.array_equal(projections.collisions(vectors), np.triu(expected, 1))


@pytest.mark.parametrize(("recall", "cell_size"), [(1 - 1e-9, 64), (0.995, 256)])
def test_links_and_components_match_brute_force(spark, recall, cell_size):
    rng = np.random.default_rng(8)
    base_vectors = normalize_vectors(rng.normal(size=(300, 32)))
    cluster = sample_vectors_at_cosine(
        np.repeat(base_vectors[:1], 280, axis=0), 0.95, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(sample_vectors_at_cosine(chain[-1], 0.93, rng))
    above_threshold = sample_vectors_at_cosine(base_vectors[2:60], 0.9001, rng)
    below_threshold = sample_vectors_at_cosine(base_vectors[60:99], 0.8999, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                *chain,
                above_threshold,
                below_threshold,
                cluster[:30],
                7 * above_threshold[:5],
            ]
        )
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    expected = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )

    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = records(embedding_components(embeddings_df, 0.9, recall, cell_size))
    ids, link_counts, components, is_kept = np.array(sorted(actual)).T
    assert (link_counts <= adjacency.sum(axis=1) - 1).all() and (
        is_kept == (ids == components)
    ).all()
    assert link_counts.sum() >= recall * (adjacency.sum() - len(vectors))
    assert np.mean(components == list(expected.values())) >= recall


def test_result_is_independent_of_hash_table_batch_size(spark):
    rng = np.random.default_rng(9)
    centroids = np.repeat(normalize_vectors(rng.normal(size=(20, 16))), 5, axis=0)
    embeddings_df = embeddings(
        spark, enumerate(sample_vectors_at_cosine(centroids, 0.95, rng).tolist())
    )
    assert calibrate(0.9, 0.995, len(centroids), 32).tables == 5
    batched, unbatched = (
        sorted(
            records(
                embedding_components(
                    embeddings_df, cell_size=32, tables_at_a_time=batch_size
                )
            )
        )
        for batch_size in (2, 5)
    )
    assert batched == unbatched and any(link_count for _, link_count, *_ in batched)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2)) + [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    actual = records(
        embedding_components(
            create_df_with_conflicting_columns(embeddings(spark, rows))
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 23, 24, None]]
    assert Counter(actual) == Counter(
        singletons + [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)]
    )


def test_handles_empty_input(spark):
    assert embedding_components(embeddings(spark, [])).count() == 0
