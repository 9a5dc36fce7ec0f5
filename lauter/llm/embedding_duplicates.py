"""Groups of near-duplicate embeddings, by collision counting and exact cosine verification.

Equal vectors are merged first. A cell with more vectors than a task should hold is cut into slices,
and each two slices are a task of their own. A task returns link counts and a spanning forest, never
the pairs, so a huge group of near copies costs arithmetic but few rows.

Every table of cells shuffles the vectors anew, and a larger corpus needs more tables. They are
taken a few at a time, so the disks hold only one step's shuffle and a lost executor costs no more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from lauter.llm.arrays import list_array
from lauter.llm.frames import fingerprint, short_lived_shuffles
from lauter.llm.projections import Projections, calibrate
from lauter.operators.components import connected_components, compute_component_roots
from lauter.operators.joins import join_lookup, materialize_lookup, union_all
from lauter.sources.scratch import IterationCheckpoint, materialize

_LINKS_SCHEMA = (
    "content struct<high: long, low: long>, links long, node long, root long"
)


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    cell_size: int = 1024,
    tables_at_a_time: int = 3,
) -> DataFrame:
    """For each row of `vec_id` and `embedding`: its `n_links`, its `component_id` and `kept`.

    Two rows are linked if their cosine in double precision is at least `threshold`. A pair right at
    the threshold is found with probability `recall`, closer ones more often and equal ones always.
    The component's id is its smallest `vec_id`, and that vector is kept. `tables_at_a_time` trades
    disk for steps and does not change the result.

    A vector that is null, empty or zero, or has a null or non-finite element, links with nothing;
    nor do vectors of different lengths. Rows that share an id are separate vectors in one
    component. A row without an id links with nothing, has a null component and is kept.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    rows = rows.withColumn(
        "content", when(_is_valid_embedding(), fingerprint(col("embedding")))
    )
    stored = IterationCheckpoint(rows.sparkSession)
    seen = Observation()
    with short_lived_shuffles(rows.sparkSession):
        vectors = stored.store(
            rows.filter(col("content").isNotNull())
            .groupBy("content", "embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
            .observe(seen, count("*").alias("vectors"))
        )
        projections = calibrate(threshold, recall, seen.get["vectors"], cell_size)
        vectors = stored.store(vectors.withColumn("codes", _lsh_codes(projections)))
        found = _find_links(
            vectors, projections, threshold, 2 * cell_size, tables_at_a_time
        )

    own = vectors.select("content", (col("copies") - 1).alias("links"), "node")
    counted = own.union(found.drop("root"))
    totals = counted.groupBy("content", "node").agg(F.sum("links").alias("links"))
    rows = materialize(
        join_lookup(rows.drop("embedding"), totals, ["content"], "left").drop("content")
    )
    edges = found.select("node", "root").union(rows.select("vec_id", "node"))
    roots = connected_components(edges, "node", "root").withColumnRenamed(
        "node", "vec_id"
    )
    return join_lookup(rows, roots, ["vec_id"], "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("root", "vec_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def _is_valid_embedding() -> Column:
    # NaN counts as larger than infinity.
    largest = greatest(array_max("embedding"), -array_min("embedding"))
    is_whole = size(array_compact("embedding")) == size("embedding")
    return (
        col("vec_id").isNotNull() & is_whole & (largest > 0) & (largest < float("inf"))
    )


def _to_scaled_matrix(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length and their norms. A power of two keeps their squares within range."""
    values = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1, keepdims=True)


def _lsh_codes(projections: Projections) -> Column:
    """The cell of `embedding` in each table."""

    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            codes = np.zeros((len(lists), projections.tables), np.int64)
            lengths = lists.value_lengths().to_numpy()
            for length in np.unique(lengths):
                values, norms = _to_scaled_matrix(lists.filter(lengths == length))
                codes[lengths == length] = projections.cells(values / norms)
            yield list_array(
                codes.ravel(), np.arange(len(lists) + 1) * projections.tables
            )

    return arrow_udf(cells, "array<long>")("embedding")


def _find_links(
    vectors: DataFrame,
    projections: Projections,
    threshold: float,
    slice_size: int,
    step: int,
) -> DataFrame:
    """`_FOUND` for all tables, of which `step` at a time are searched and stored."""

    def link(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, projections, threshold)

    tables = range(projections.tables)
    slices = ceil(count("*") / slice_size).alias("slices")
    sizes = _assign_cells(vectors, tables).groupBy("cell").agg(slices)
    crowded = materialize_lookup(sizes.filter("slices > 1"), 32)
    found = []
    for first in tables[::step]:
        tiles = _replicate_to_tiles(
            _assign_cells(vectors, tables[first : first + step]), crowded
        )
        found.append(
            materialize(
                tiles.groupBy("cell", "low", "high").applyInArrow(link, _LINKS_SCHEMA)
            )
        )
    return union_all(found)


def _assign_cells(vectors: DataFrame, tables: range) -> DataFrame:
    """Each vector once for each `table`, with its `cell` there."""
    placed = vectors.withColumn(
        "table", explode(sequence(lit(tables[0]), lit(tables[-1])))
    )
    code = get("codes", "table").alias("code")
    length = size("embedding").alias("length")
    return placed.withColumn("cell", struct("table", code, length))


def _replicate_to_tiles(placed: DataFrame, crowded: DataFrame) -> DataFrame:
    """Each placed vector once for each slice of its cell that its own `slice` must meet."""
    slices = coalesce("slices", lit(1))
    return (
        join_lookup(placed, crowded, ["cell"], "left")
        .withColumn("slice", pmod("content.low", slices))
        .withColumn("partner", explode(sequence(lit(0), slices - 1)))
        .select(
            "content",
            "embedding",
            "node",
            "copies",
            "cell",
            "slice",
            least("slice", "partner").alias("low"),
            greatest("slice", "partner").alias("high"),
            F.slice("codes", 1, col("table")).alias("earlier_codes"),
        )
    )


def _find_tile_links(
    tile: pa.Table, projections: Projections, threshold: float
) -> pa.Table:
    """`_FOUND` for the links in one slice or between two, but not those of earlier tables."""
    values, norms = _to_scaled_matrix(tile["embedding"].combine_chunks())
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    own = tile["slice"].to_numpy()
    queries = np.flatnonzero(own == low)
    points = np.flatnonzero(own == high)

    units = values / norms
    collisions = projections.collisions(
        units[queries], None if low == high else units[points]
    )
    linked = collisions >= projections.min_collisions
    has_query = linked.any(axis=1)
    has_point = linked.any(axis=0)
    queries = queries[has_query]
    points = points[has_point]
    linked = linked[has_query][:, has_point]
    earlier_codes = tile["earlier_codes"].combine_chunks().flatten().to_numpy()
    for codes in earlier_codes.reshape(len(tile), -1).T:
        linked &= codes[queries, None] != codes[points]
    linked &= (
        values[queries] @ values[points].T / (norms[queries] * norms[points].T)
        >= threshold
    )

    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    links[queries] += linked @ copies[points]
    links[points] += copies[queries] @ linked
    query, point = np.nonzero(linked)
    ends = np.stack([queries.astype(np.int32)[query], points.astype(np.int32)[point]])
    roots = nodes[compute_component_roots(ends, len(tile))]
    found = pa.table(
        {"content": tile["content"], "links": links, "node": nodes, "root": roots}
    )
    return found.filter(links > 0)
