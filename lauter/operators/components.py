"""Connected components for graphs of any size and topology.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). It never increases the edge count and shortens long
paths geometrically. After each iteration, every task also contracts the edges in its own partition,
which eliminates most iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, least, when

from lauter.operators.joins import join_lookup, broadcast_if_small
from lauter.sources.scratch import IterationCheckpoint

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Map each `node` to its component's `root` (smallest node). Roots have no row of their own.

    Each task holds at most about `edges_in_memory` edges at a time, regardless of component size.
    """
    links = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    # Rebalancing co-locates each root's edges while splitting skewed partitions.
    links = links.hint("rebalance", "root")
    checkpoint = IterationCheckpoint(edges.sparkSession)
    row_bytes = expr("48 + octet_length(string(node)) + octet_length(string(root))")
    while True:
        observation = Observation()
        contracted = _contract_edges_locally(links, edges_in_memory)
        links = checkpoint.store(
            contracted.observe(observation, F.sum(row_bytes).alias("bytes"))
        )
        conflict_count, duplicate_count = _count_star_violations(links)
        if not conflict_count:
            return links.distinct() if duplicate_count else links
        links = _small_star(
            _large_star(links, observation.get["bytes"]), observation.get["bytes"]
        )


def compute_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest connected node for each node from 0 to `num_nodes - 1`.

    `endpoints` has one column per edge.
    """
    roots = np.arange(num_nodes, dtype=endpoints.dtype)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _count_star_violations(links: DataFrame) -> tuple[int, int]:
    """Count the nodes with conflicting roots and the nodes with multiple outgoing links.

    A node has a conflict if it has several different roots, or is a root and also has one.
    """
    assignments = links.selectExpr("stack(2, node, root, root, root) AS (node, root)")
    nodes = assignments.groupBy("node").agg(
        expr("min(root) < max(root) AS tangled"),
        expr("count_if(node != root) > 1 AS repeated"),
    )
    return nodes.agg(count_if("tangled"), count_if("repeated")).first()


def _get_min_roots(links: DataFrame, link_bytes: int) -> DataFrame:
    """Return each node's smallest root. `link_bytes` is an upper bound on the result's size."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return broadcast_if_small(min_roots, link_bytes)


def _large_star(links: DataFrame, link_bytes: int) -> DataFrame:
    """Relink each node to its root's smallest root, if there is one."""
    next_roots = _get_min_roots(links, link_bytes).withColumnRenamed("node", "root")
    joined = join_lookup(links, next_roots, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame, link_bytes: int) -> DataFrame:
    """Keep only each node's smallest root and link its other roots to that root."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_lookup(links, _get_min_roots(links, link_bytes), ["node"])
    return joined.select(new_node.alias("node"), col("smallest").alias("root"))


def _contract_edges_locally(links: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each chunk of edges with star graphs that preserve its connectivity."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
        ).sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in chunk.columns]
        )
        roots = compute_component_roots(endpoints, len(nodes))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        star_edges = [nodes.take(non_roots), nodes.take(roots[non_roots])]
        return pa.record_batch(star_edges, schema=chunk.schema)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            if chunk and sum(map(len, chunk)) >= edges_in_memory:
                yield contract_chunk(pa.Table.from_batches(chunk))
                chunk = []
            chunk.append(batch)
        if chunk:
            yield contract_chunk(pa.Table.from_batches(chunk))

    return links.mapInArrow(contract_partition, links.schema)
