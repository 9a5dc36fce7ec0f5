"""Exact fixed-radius neighbour search for geographic points of any density.

Points with the same coordinates are merged into one weighted *site*. Sites are indexed in a 3D
grid whose oversized cells are subdivided recursively. Each site then traverses the index from its
surrounding cells, with one join per level: cells outside the radius are pruned, cells fully inside
it are counted in aggregate, and small cells on the boundary are split into leaves of a few sites.
Only leaves that intersect the boundary are compared site by site. An exact count requires those
comparisons, so a site with k neighbours costs about O(sqrt(k)), and a dense cluster of n sites
about O(n^1.5).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from lauter.functions.geo import arc_to_chord_km, distance_km, to_cartesian_km
from lauter.operators.components import connected_components
from lauter.operators.joins import join_lookup, union_all, with_prefix
from lauter.sources.scratch import materialize, materialize_counting

_AXES = ("x", "y", "z")
_SITE_COLUMNS = ("site", "latitude", "longitude", *_AXES)
# Number of subdivisions along the longest edge of an oversized cell.
_SPLITS_PER_AXIS = 4
# One micrometre, well above distance rounding error. Closer cases are never decided at cell level.
_TOLERANCE_KM = 1e-9

# SQL expressions for a bounding box of sites, its longest edge, and the subcell containing a site.
_BOUNDING_BOX_EXPRS = [
    f"{agg}({axis}) AS {agg}_{axis}" for axis in _AXES for agg in ("min", "max")
]
_LONGEST_EDGE_EXPR = (
    "greatest(" + ", ".join(f"max_{axis} - min_{axis}" for axis in _AXES) + ")"
)
_SUBCELL_INDEX_EXPR = ", ".join(
    f"least(floor(try_divide({axis} - min_{axis}, {_LONGEST_EDGE_EXPR}) * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})"
    for axis in _AXES
)


def find_nearest_neighbours(
    points: DataFrame, key: str, radius_km: float, max_cell_sites: int = 256
) -> DataFrame:
    """Return each point's `neighbour_count`, `nearest_id` and `nearest_km` within the radius.

    `points` must have a unique `key`, plus `latitude` and `longitude`. Ties go to the smallest key.
    """
    point_sites, sites = _group_points_into_sites(points, key)
    nearest = F.min(when(col("other_site") != col("site"), struct("km", "other_site")))
    site_stats = (
        _find_site_neighbours(sites, radius_km, max_cell_sites, with_nearest=True)
        .groupBy("site")
        .agg(F.sum("weight").alias("within"), nearest.alias("nearest"))
    )
    second_ids = (
        point_sites.filter("id != site")
        .groupBy("site")
        .agg(F.min("id").alias("second"))
    )
    return (
        join_lookup(point_sites, site_stats.join(second_ids, "site", "left"), ["site"])
        .withColumn("same_place", expr("if(id = site, second, site)"))
        .selectExpr(
            f"id AS `{key}`",
            "within - 1 AS neighbour_count",
            "coalesce(same_place, nearest.other_site) AS nearest_id",
            "if(same_place IS NULL, nearest.km, 0) AS nearest_km",
        )
    )


def cluster_dbscan(
    points: DataFrame,
    key: str,
    radius_km: float,
    min_neighbours: int,
    max_cell_sites: int = 64,
) -> DataFrame:
    """Run DBSCAN and return each point's `neighbour_count`, `role` and `group_id`.

    A point with at least `min_neighbours` other points within the radius is `core`. Connected core
    points form a cluster, identified by its smallest core key. Any other point is a `border` point
    of the neighbouring cluster with the smallest ID, or noise (`alone`) if there is none.
    """
    point_sites, sites = _group_points_into_sites(points, key)
    # A site represents a cell only if all the cell's points are core, so one edge to it is enough.
    neighbours = materialize(
        _find_site_neighbours(
            sites, radius_km, max_cell_sites, lightest_whole=min_neighbours + 1
        )
        .groupBy("site", "other_site")
        .agg(F.sum("weight").alias("weight"))
    )
    counts = materialize(
        neighbours.groupBy("site").agg(expr("sum(weight) - 1 AS neighbour_count"))
    )
    is_core = col("neighbour_count") >= min_neighbours
    core_sites = counts.filter(is_core).selectExpr("site AS other_site")
    edges = join_lookup(neighbours, core_sites, ["other_site"], "left_semi").join(
        counts, "site"
    )

    roots = connected_components(edges.filter(is_core), "site", "other_site")
    clusters = (
        join_lookup(
            edges, roots.withColumnRenamed("node", "other_site"), ["other_site"], "left"
        )
        .groupBy("site")
        .agg(F.min(coalesce("root", "other_site")).alias("group_id"))
    )
    role = (
        when(is_core, "core").when(isnotnull("group_id"), "border").otherwise("alone")
    )
    return join_lookup(
        point_sites, counts.join(clusters, "site", "left"), ["site"]
    ).select(col("id").alias(key), "neighbour_count", role.alias("role"), "group_id")


def _group_points_into_sites(
    points: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return each point's `site` (the smallest key at its location) and the sites with `weight`."""
    coord_cols = ["latitude", "longitude"]
    lon = col("longitude")
    # Normalize longitude at the poles and the antimeridian, where one location has several values.
    normalized_lon = (
        when(F.abs("latitude") == 90, 0).when(lon == -180, 180).otherwise(lon)
    )
    coords = materialize(
        points.select(key, "latitude", normalized_lon).toDF("id", *coord_cols)
    )
    sites = coords.groupBy(*coord_cols).agg(
        F.min("id").alias("site"), count("*").alias("weight")
    )
    sites = materialize(sites.withColumns(to_cartesian_km()))
    return join_lookup(coords, sites, coord_cols).select("id", "site"), sites


def _find_site_neighbours(
    sites: DataFrame,
    radius_km: float,
    max_cell_sites: int,
    *,
    with_nearest: bool = False,
    lightest_whole: int = 1,
) -> DataFrame:
    """Return each site's neighbours as (`site`, `other_site`, `km`, `weight`) rows.

    A site's weights sum to the number of points within the radius, including its own. A cell is
    *dense* if it has at least `lightest_whole` points, all within the radius of one another. One
    site then represents the cell, and a dense cell fully inside the radius yields a single row.
    `with_nearest` also searches inside such cells, so that the nearest other site gets a row with
    its own ID, with weight 0 if it was already counted.
    """
    chord_km = arc_to_chord_km(radius_km)
    cell_size = 2 * (chord_km + _TOLERANCE_KM)
    probes = _assign_initial_cells(sites, cell_size)
    neighbour_dfs = []
    for level, (members, cells, is_last) in enumerate(
        _levels(sites, cell_size, max_cell_sites)
    ):
        if level == 0 and is_last:
            probes = probes.selectExpr("*", "parent AS cell", "NULL AS stand_in")
            other_sites = with_prefix(
                members.select("cell", "weight", *_SITE_COLUMNS), "other_", ["cell"]
            )
            return _compare(probes.join(other_sites, "cell"), radius_km)
        matches = materialize(
            _match_probes_to_cells(
                probes, cells, chord_km, lightest_whole, with_nearest
            )
        )
        neighbour_dfs.append(
            matches.filter("whole").select("site", "other_site", "km", "weight")
        )
        frontier = matches.filter("descend").selectExpr(
            *_SITE_COLUMNS,
            "cell",
            "crowded",
            "counted OR whole AS counted",
            "bound",
            "stand_in",
        )
        leaf_matches = join_lookup(
            frontier.filter("NOT crowded"), _build_leaf_cells(members, cells), ["cell"]
        )
        neighbour_dfs.append(
            _compare(
                _expand_leaf_cells(
                    leaf_matches, chord_km, lightest_whole, with_nearest
                ),
                radius_km,
            )
        )
        probes = (
            frontier.filter("crowded")
            .drop("crowded")
            .withColumnRenamed("cell", "parent")
        )
    return union_all(neighbour_dfs)


def _assign_initial_cells(sites: DataFrame, cell_size: float) -> DataFrame:
    """Pair each site with the eight top-level cells that can be within `cell_size / 2` of it."""
    offsets = ", ".join(
        f"({x}, {y}, {z})" for x in (0, 1) for y in (0, 1) for z in (0, 1)
    )
    cell = ", ".join(
        f"floor({axis} / {cell_size!r}D - 0.5D) + step_{axis}" for axis in _AXES
    )
    exploded = sites.selectExpr(
        "*", f"inline(array({offsets})) AS (step_x, step_y, step_z)"
    )
    return exploded.selectExpr(
        *_SITE_COLUMNS,
        f"xxhash64({cell}) AS parent",
        "false AS counted",
        "double('inf') AS bound",
    )


def _levels(
    sites: DataFrame, cell_size: float, max_cell_sites: int
) -> Iterator[tuple[DataFrame, DataFrame, bool]]:
    """Yield (sites with their `cell`, cells with their bounds, is last level) per grid level."""
    top_cell = xxhash64(*(floor(col(axis) / cell_size) for axis in _AXES))
    members = sites.withColumns({"parent": top_cell, "cell": top_cell})
    while True:
        cells = members.groupBy("parent", "cell").agg(
            count("*").alias("sites"),
            F.sum("weight").alias("weight"),
            F.min(struct("site", "latitude", "longitude")).alias("sample"),
            *map(expr, _BOUNDING_BOX_EXPRS),
        )
        is_oversized = expr(f"sites > {max_cell_sites} AND {_LONGEST_EDGE_EXPR} > 0")
        cells, num_oversized = materialize_counting(
            cells.withColumn("crowded", is_oversized), is_oversized
        )
        yield members, cells, not num_oversized
        if not num_oversized:
            return
        members = materialize(
            join_lookup(
                members, cells.filter("crowded").drop("parent", "weight"), ["cell"]
            ).selectExpr(
                *_SITE_COLUMNS,
                "weight",
                "cell AS parent",
                f"xxhash64(cell, {_SUBCELL_INDEX_EXPR}) AS cell",
            )
        )


def _match_probes_to_cells(
    probes: DataFrame,
    cells: DataFrame,
    chord_km: float,
    lightest_whole: int,
    with_nearest: bool,
) -> DataFrame:
    """Join probes to cells on `parent`, then flag each match `whole` or `descend`, or prune it."""
    min_dist, is_dense, is_contained = _compare_to_bounding_box(
        chord_km, lightest_whole
    )
    matches = (
        join_lookup(probes, cells, ["parent"])
        .filter(min_dist <= chord_km + _TOLERANCE_KM)
        .withColumns(
            {
                "whole": is_dense & is_contained & ~col("counted"),
                "stand_in": when(is_dense & lit(not with_nearest), col("sample.site")),
                "other_site": col("sample.site"),
                "km": distance_km(
                    "latitude", "longitude", "sample.latitude", "sample.longitude"
                ),
            }
        )
    )
    descend = ~col("counted") & ~col("whole")
    if with_nearest:
        # The best distance so far is an upper bound on the nearest neighbour's distance. Pruning by
        # chord length is safe because a chord is never longer than its arc.
        best_km = F.min(when(col("other_site") != col("site"), col("km")))
        matches = matches.withColumn(
            "bound", least("bound", best_km.over(Window.partitionBy("site")))
        )
        descend |= min_dist <= col("bound") + _TOLERANCE_KM
    state_cols = [
        "cell",
        "crowded",
        "counted",
        "whole",
        "bound",
        "stand_in",
        descend.alias("descend"),
    ]
    return matches.select(
        *_SITE_COLUMNS, *state_cols, "other_site", "km", "weight"
    ).filter("whole OR descend")


def _compare_to_bounding_box(
    chord_km: float, lightest_whole: int
) -> tuple[Column, Column, Column]:
    """Return a probe's distance to a box, plus flags for dense and for fully inside the radius."""
    min_dist = _length("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)")
    max_dist = _length("greatest({axis} - min_{axis}, max_{axis} - {axis})")
    diagonal = _length("max_{axis} - min_{axis}")
    is_dense = (diagonal < chord_km - _TOLERANCE_KM) & (col("weight") >= lightest_whole)
    return min_dist, is_dense, max_dist < chord_km - _TOLERANCE_KM


def _build_leaf_cells(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Split non-`crowded` cells into leaves, each with a bounding box and its sites in `others`."""
    other_site = struct(
        *(col(name).alias(f"other_{name}") for name in (*_SITE_COLUMNS, "weight"))
    )
    representative = array_min("others").withField("other_weight", col("weight"))
    return (
        join_lookup(
            members, cells.filter("NOT crowded").drop("parent", "weight"), ["cell"]
        )
        .groupBy("cell", expr(f"xxhash64({_SUBCELL_INDEX_EXPR}) AS part"))
        .agg(
            collect_list(other_site).alias("others"),
            F.sum("weight").alias("weight"),
            *map(expr, _BOUNDING_BOX_EXPRS),
        )
        .withColumn("as_one", array(representative))
    )


def _expand_leaf_cells(
    leaf_matches: DataFrame, chord_km: float, lightest_whole: int, with_nearest: bool
) -> DataFrame:
    """Pair probes with a leaf's sites, or its representative if dense and fully in the radius."""
    min_dist, is_dense, is_contained = _compare_to_bounding_box(
        chord_km, lightest_whole
    )
    may_be_nearest = lit(with_nearest) & (min_dist <= col("bound") + _TOLERANCE_KM)
    other_sites = when(
        is_dense & is_contained & ~may_be_nearest, col("as_one")
    ).otherwise(col("others"))
    candidates = leaf_matches.filter(
        (min_dist <= chord_km + _TOLERANCE_KM) & (may_be_nearest | ~col("counted"))
    )
    return candidates.select(*_SITE_COLUMNS, "counted", "stand_in", inline(other_sites))


def _compare(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Filter candidate pairs of a probe and an `other_` site to those within the radius."""
    return (
        pairs.filter(
            _length("{axis} - other_{axis}")
            <= arc_to_chord_km(radius_km) + _TOLERANCE_KM
        )
        .withColumn(
            "km",
            distance_km("latitude", "longitude", "other_latitude", "other_longitude"),
        )
        .filter(col("km") <= radius_km)
        .withColumn("other_site", coalesce("stand_in", "other_site"))
        .selectExpr(
            "site", "other_site", "km", "if(counted, 0, other_weight) AS weight"
        )
    )


def _length(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component on each `{axis}`."""
    squares = (f"pow({component_template.format(axis=axis)}, 2)" for axis in _AXES)
    return expr(f"sqrt({' + '.join(squares)})")
