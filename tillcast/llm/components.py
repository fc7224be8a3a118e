"""Distributed connected components.

Each iteration alternates the two operations of Kiveris et al. (2014). First, the smaller endpoint
of each edge is replaced by its smallest known root. Then edges are partitioned by their larger
endpoint, and each task contracts its edges into stars. A component's smallest node is only used as
a salted join key, so no task receives a whole component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.workers import prepare_workers
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list.

    Returns ``node, root``, where ``root`` is the smallest id in the node's component. Nodes that
    are their own root are omitted. Self-loops and edges with a null endpoint are ignored.
    """
    prepare_workers(edges.sparkSession)
    a = F.col("a").cast("long")
    b = F.col("b").cast("long")
    valid_edges = edges.toDF("a", "b").where(a != b)
    star_edges = _contract(
        valid_edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    )
    while not (conflicts := _find_root_conflicts(star_edges)).isEmpty():
        joined = join_lookup(star_edges, conflicts, ["root"], stored=True)
        star_edges = _contract(
            joined.select("node", F.coalesce("lowest", "root").alias("root"))
        )
    return star_edges.distinct()


def _find_root_conflicts(star_edges: DataFrame) -> DataFrame:
    """Return nodes with multiple roots and their ``lowest`` root. A root counts as its own root."""
    assignments = star_edges.union(star_edges.select("root", "root")).toDF(
        "root", "claim"
    )
    root_ranges = assignments.groupBy("root").agg(
        F.min("claim").alias("lowest"), F.max("claim").alias("top")
    )
    return materialize(root_ranges.where("lowest < top").drop("top"))


def _contract(edges: DataFrame) -> DataFrame:
    partitioned = edges.repartition("node").sortWithinPartitions("node")
    return materialize(
        partitioned.mapInArrow(_contract_partition, "node long, root long")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    roots = ids[find_component_roots(len(ids), *node_indices.reshape(endpoints.shape))]
    is_leaf = ids != roots
    return pa.record_batch({"node": ids[is_leaf], "root": roots[is_leaf]})
