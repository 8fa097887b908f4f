"""Connected components of a graph given as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path
length. Each step is a per-node minimum followed by a join, so adjacency lists are never collected.
Between iterations, path compression within each partition eliminates most of the iterations
without requiring a shuffle.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.operators.joins import join_lookup
from mailyield.sources.scratch import materialize

# Number of Arrow batches a task processes at once: two million edges at the default batch size.
_MAX_BATCHES_IN_MEMORY = 200


def add_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest node in the connected component of ``node_col``.

    ``edges`` must have two columns of the node type. An isolated node forms its own component.
    """
    roots = _find_component_roots(edges).toDF(node_col, output_col)
    return join_lookup(df, roots, [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its component."""
    parent_edges = materialize(_compress_paths_per_partition(_normalize_edges(edges)))
    while not _has_converged(parent_edges):
        parent_edges = materialize(
            _compress_paths_per_partition(_small_star(_large_star(parent_edges)))
        )
    return parent_edges.distinct()


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``parent``; drop self-loops and duplicates."""
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return directed_edges.filter("node != parent").distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    with_grandparents = join_lookup(
        edges, _get_min_parents(edges).toDF("parent", "lowest"), ["parent"]
    )
    return with_grandparents.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    joined = join_lookup(edges, _get_min_parents(edges), ["node"], "inner")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _normalize_edges(joined.select(child.alias("child"), "lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    memberships = edges.select(
        F.explode(F.array("node", "parent")).alias("member"), "parent"
    )
    return (
        memberships.distinct().groupBy("member").count().filter("count > 1").isEmpty()
    )


def _compress_paths_per_partition(edges: DataFrame) -> DataFrame:
    """Point each node directly at its smallest connected node within each chunk of a partition."""

    def compress_paths(table: pa.Table) -> pa.RecordBatch:
        nodes = (
            pa.chunked_array(table["node"].chunks + table["parent"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(column, nodes).to_numpy() for column in table.columns]
        )
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BATCHES_IN_MEMORY)):
            yield compress_paths(pa.Table.from_batches(chunk))

    return edges.mapInArrow(compress_partition, edges.schema)
