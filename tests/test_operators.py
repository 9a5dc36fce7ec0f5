"""Test the distributed operators against brute-force reference implementations.

Thresholds are set far below their defaults so that small inputs exercise the skew-handling paths.
"""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest

from lauter.functions.geo import EARTH_RADIUS_KM
from lauter.operators import proximity
from lauter.operators.components import connected_components
from lauter.operators.edit_pairs import find_edit_distance_pairs
from lauter.operators.joins import join_lookup
from lauter.operators.medians import exact_median
from lauter.operators.proximity import cluster_dbscan, find_nearest_neighbours
from lauter.operators.ranking import top_per_key, with_exclusive_running_sum
from tests.samples import create_df, collect_sorted


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its component using min-label propagation."""
    labels = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


@pytest.fixture
def scattered(spark):
    """Disable AQE coalescing so that small shuffles span many partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("edges_in_memory", [1_000_000, 50])
def test_connected_components_handles_long_chain_star_and_small_components(
    spark, scattered, edges_in_memory
):
    rng = Random(5)
    chain = [f"n{number}" for number in rng.sample(range(1000), 200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("🍺", f"leaf{number}") for number in range(100)),
    ]
    edges += [("", "é"), ("é", ""), ("self", "self"), ("\N{FULLWIDTH DIGIT ONE}", "🍻")]
    edges_df = create_df(spark, edges, "a string, b string")
    components_df = connected_components(edges_df, "a", "b", edges_in_memory)
    assert collect_sorted(components_df) == sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )


def levenshtein(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        diagonal, costs[0] = costs[0], i
        for j, char_b in enumerate(b, 1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (char_a != char_b)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


@pytest.mark.parametrize(("max_edits", "block_side"), [(2, 1000), (2, 4), (1, 2)])
def test_find_edit_distance_pairs_returns_each_match_once(spark, max_edits, block_side):
    rng = Random(max_edits)
    names = [
        "".join(rng.choices("abé🍺", k=rng.randrange(6)))
        + rng.choice(["", " co", " ales"])
        for _ in range(260)
    ]
    cities = ["x", "x", "y", None]
    rows = [
        (f"{index:03}", rng.choice(cities), name) for index, name in enumerate(names)
    ]
    listings_df = create_df(
        spark, [*rows, ("none", "x", None)], "id string, city string, name string"
    )
    assert collect_sorted(
        find_edit_distance_pairs(
            listings_df, "id", "name", ["city"], max_edits, block_side
        )
    ) == [
        (a[0], b[0], distance)
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (distance := levenshtein(a[2], b[2])) <= max_edits
    ]


@pytest.mark.parametrize("sortable_rows", [1_000_000, 3])
def test_exact_median_matches_reference(spark, sortable_rows):
    rng = Random(2)
    groups = {
        "hot": [rng.gauss(40, 5) for _ in range(30_000)],
        "tied": [1.0] * 5000 + [2.0] * 5000,
        "one": [-7.0],
        None: [3.0, 1.0, 2.0, 100.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = exact_median(
        create_df(spark, rows, "key string, x double"), ["key"], "x", sortable_rows
    )
    assert dict(collect_sorted(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def great_circle_km(a, b) -> float:
    half_dlat, half_dlon = (math.radians(b[axis] - a[axis]) / 2 for axis in (0, 1))
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    half_chord = math.sqrt(
        math.sin(half_dlat) ** 2 + cos_lat_product * math.sin(half_dlon) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(half_chord)


@pytest.fixture(scope="module")
def points() -> dict[str, tuple[float, float]]:
    """Generate clusters of varying size, plus antimeridian, polar, duplicate and isolated points."""
    rng = Random(11)
    coordinates = [
        (rng.gauss(lat, stddev), (rng.gauss(lon, stddev) + 180) % 360 - 180)
        for lat, lon, stddev, count in [
            (44, -121, 0.0002, 60),
            (44, -121, 0.012, 150),
            (44, -121, 0.1, 80),
            (-10, 180, 0.004, 25),
        ]
        for _ in range(count)
    ]
    coordinates += [(89.997, rng.uniform(-180, 180)) for _ in range(6)]
    coordinates += (
        [(10.0, 10.0)] * 5 + [(20.0, 20.0)] * 2 + [(-50.0, 3.0)] + coordinates[:3]
    )
    return dict(
        zip(
            (f"p{number}" for number in rng.sample(range(999), len(coordinates))),
            coordinates,
        )
    )


def find_neighbours_within(points, radius_km) -> dict[str, list[tuple[float, str]]]:
    neighbours_by_id = defaultdict(list)
    for a, b in combinations(points, 2):
        if (distance_km := great_circle_km(points[a], points[b])) <= radius_km:
            neighbours_by_id[a].append((distance_km, b))
            neighbours_by_id[b].append((distance_km, a))
    return {point_id: neighbours_by_id[point_id] for point_id in sorted(points)}


def create_point_df(spark, points):
    rows = [(point_id, *coordinates) for point_id, coordinates in points.items()]
    return create_df(spark, rows, "id string, latitude double, longitude double")


@pytest.mark.parametrize("cell_sites", [1000, 12])
def test_nearest_neighbours_match_brute_force(spark, points, cell_sites):
    expected = [
        (
            point_id,
            len(neighbours),
            *(
                (min(neighbours)[1], pytest.approx(min(neighbours)[0]))
                if neighbours
                else (None, None)
            ),
        )
        for point_id, neighbours in find_neighbours_within(points, 10).items()
    ]
    assert (
        collect_sorted(
            find_nearest_neighbours(
                create_point_df(spark, points), "id", 10, cell_sites
            )
        )
        == expected
    )


@pytest.mark.parametrize("cell_sites", [1000, 6])
def test_dbscan_matches_brute_force(spark, points, cell_sites):
    adjacency = {
        point_id: [b for _, b in neighbours]
        for point_id, neighbours in find_neighbours_within(points, 0.5).items()
    }
    core_ids = {point_id for point_id in adjacency if len(adjacency[point_id]) >= 3}
    labels = find_connected_components(
        [(a, b) for a in core_ids for b in [a, *adjacency[a]] if b in core_ids]
    )

    def build_expected_row(point_id: str) -> tuple:
        cluster_id = min(
            (
                labels[other_id]
                for other_id in [point_id, *adjacency[point_id]]
                if other_id in core_ids
            ),
            default=None,
        )
        return (
            point_id,
            len(adjacency[point_id]),
            "core" if point_id in core_ids else "border" if cluster_id else "alone",
            cluster_id,
        )

    actual = collect_sorted(
        cluster_dbscan(create_point_df(spark, points), "id", 0.5, 3, cell_sites)
    )
    assert actual == list(map(build_expected_row, adjacency))
    assert {role for _, _, role, _ in actual} == {"core", "border", "alone"}


def test_dense_region_neighbour_counts_are_exact_with_few_comparisons(
    spark, monkeypatch
):
    rng, comparison_counts = Random(12), []
    dense_points = {
        f"p{n}": (0.36 * rng.random(), 0.36 * rng.random()) for n in range(20_000)
    }

    def count_and_compare(pairs, radius_km, compare=proximity._compare):
        comparison_counts.append(pairs.count())
        return compare(pairs, radius_km)

    monkeypatch.setattr(proximity, "_compare", count_and_compare)
    neighbour_counts = dict(
        collect_sorted(
            find_nearest_neighbours(create_point_df(spark, dense_points), "id", 10),
            "id",
            "neighbour_count",
        )
    )
    assert sum(comparison_counts) < sum(neighbour_counts.values()) / 4
    for point_id in rng.sample(sorted(dense_points), 10):
        assert (
            neighbour_counts[point_id]
            == sum(
                great_circle_km(dense_points[point_id], coordinates) <= 10
                for coordinates in dense_points.values()
            )
            - 1
        )


def test_exclusive_running_sum_accumulates_across_blocks(spark):
    positions = sorted(Random(4).sample(range(-50, 50), 40))
    rows = [
        (key, position, abs(position)) for key in (None, "a") for position in positions
    ]
    amounts_df = create_df(spark, rows, "key string, at bigint, amount bigint")
    totals_df = with_exclusive_running_sum(
        amounts_df, ["key"], "at", "amount", "before", block_size=7
    )
    prefix_sums = list(accumulate(map(abs, positions), initial=0))[:-1]
    assert collect_sorted(totals_df) == [
        (*row, total) for row, total in zip(rows, prefix_sums * 2, strict=True)
    ]


def test_ranking_and_lookup_join_are_null_safe(spark):
    df = create_df(
        spark, [(None, 3), (None, 1), (None, 2), ("", 9)], "key string, x bigint"
    )
    top_df = top_per_key(df, ["key"], ["x"], 2, "rank")
    assert collect_sorted(top_df) == [(None, 1, 1), (None, 2, 2), ("", 9, 1)]
    labels_df = create_df(spark, [(None, "none")], "key string, label string")
    assert collect_sorted(join_lookup(df, labels_df, ["key"], "left"), "label") == [
        None,
        "none",
        "none",
        "none",
    ]
