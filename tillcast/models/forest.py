"""Trained trees stored as arrays of 16-byte nodes, so that even deep trees can be broadcast.

At a split node, a row goes to the left child at ``second - 1`` if feature ``input_no`` is at most
``number``, and otherwise to the right child at ``second``. At a leaf, ``number`` is the prediction,
``input_no`` is the negated training row count, and ``second - 1`` points to the leaf itself.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillcast.models.nodes import TreeNode
from tillcast.models.shipping import register_pickle_by_value
from tillcast.sources import files

register_pickle_by_value(__name__)

NODE_DTYPE = np.dtype([("number", "<f8"), ("input_no", "<i4"), ("second", "<i4")])
MAX_LEAF_ROWS = 2**31
BYTE_SHIFTS = range(0, 64, 8)


@dataclass(frozen=True, eq=False)
class Forest:
    """An additive tree ensemble with each feature's total gain (reduction in squared error)."""

    trees: list[np.ndarray]
    error_drops: np.ndarray

    @classmethod
    def of(
        cls,
        roots: Sequence[TreeNode],
        edges: Sequence[np.ndarray],
        subtrees: Mapping[tuple[int, int], tuple[np.ndarray, np.ndarray]] | None = None,
    ) -> Self:
        """Build a forest by flattening ``roots`` into node arrays.

        ``subtrees`` maps (tree index, node ID) to the (subtree, gains) that replace that leaf.
        """
        trees, feature_gains = [], np.zeros(len(edges))
        for tree_idx, root in enumerate(roots):
            nodes = root.numbered()
            position_by_id = {
                node_id: position for position, node_id in enumerate(nodes)
            }
            top_nodes = np.empty(len(nodes), NODE_DTYPE)
            parts, size = [top_nodes], len(top_nodes)
            for position, (node_id, node) in enumerate(nodes.items()):
                if node.children:
                    threshold = edges[node.input_no][node.last_bin]
                    top_nodes[position] = (
                        threshold,
                        node.input_no,
                        position_by_id[2 * node_id + 1],
                    )
                    feature_gains[node.input_no] += node.error_drop
                elif subtrees and (tree_idx, node_id) in subtrees:
                    subtree, gains = subtrees[tree_idx, node_id]
                    parts.append(subtree.copy())
                    parts[-1]["second"] += size
                    top_nodes[position] = parts[-1][0]
                    size = size + len(subtree)
                    feature_gains = feature_gains + gains
                else:
                    top_nodes[position] = (
                        node.value,
                        -min(node.rows, MAX_LEAF_ROWS),
                        position + 1,
                    )
            trees.append(np.concatenate(parts))
        return cls(trees, feature_gains)

    def prediction(self, feature_cols: Sequence[str]) -> Column:
        """Return the sum of all tree predictions, treating nulls as 0 and skipping unused features.

        Transferring a column to Python takes longer than scoring it, so each feature is encoded as
        its rank among its split thresholds and packed into one byte of a shared column.
        """
        broadcast = self._shared
        num_features = len(feature_cols)
        thresholds = self._thresholds

        @F.arrow_udf("double")
        def score(*packed_cols: pa.Array) -> pa.Array:
            num_rows = len(packed_cols[0])
            ranks = (
                col.to_numpy() >> shift & 255
                for col in packed_cols
                for shift in BYTE_SHIFTS
            )
            # A leaf's negative feature index clips to the -inf at index 0, so rows stay in the leaf.
            values = np.full(1 + num_features * num_rows, -np.inf)
            for (feature, edges), rank in zip(thresholds.items(), ranks):
                values[1:].reshape(num_features, num_rows)[feature] = np.take(
                    [*edges, np.inf], rank
                )
            return pa.array(
                sum(_leaf_values(tree, values, num_rows) for tree in broadcast.value)
            )

        used_features, packed_cols = list(thresholds), []
        for start in range(0, len(used_features), len(BYTE_SHIFTS)):
            feature_shifts = zip(used_features[start:], BYTE_SHIFTS)
            exprs = (
                _rank(feature_cols[i], thresholds[i], shift)
                for i, shift in feature_shifts
            )
            packed_cols.append(F.expr(" | ".join(exprs)))
        return score(*packed_cols or [F.lit(0)])

    def importances(self) -> list[float]:
        """Return each feature's share of the total gain, or all zeros if there are no splits."""
        return (self.error_drops / (self.error_drops.sum() or 1)).tolist()

    def outline(self, tree_idx: int, position: int = 0) -> TreeNode:
        """Return a tree's structure with the training row count of each node."""
        value, feature, right_idx = self.trees[tree_idx][position].item()
        if feature < 0:
            return TreeNode(-feature, value=value)
        children = self.outline(tree_idx, right_idx - 1), self.outline(
            tree_idx, right_idx
        )
        return TreeNode(
            sum(child.rows for child in children), children=children, input_no=feature
        )

    def roots(self, edges: Sequence[np.ndarray]) -> list[TreeNode]:
        """Rebuild each tree as a ``TreeNode``, mapping thresholds back to the training bins."""

        def build_node(tree: np.ndarray, position: int) -> TreeNode:
            value, feature, right_idx = tree[position].item()
            if feature < 0:
                return TreeNode(-feature, value=value)
            children = build_node(tree, right_idx - 1), build_node(tree, right_idx)
            num_rows = sum(child.rows for child in children)
            last_bin = edges[feature].searchsorted(value).item()
            return TreeNode(
                num_rows, children=children, input_no=feature, last_bin=last_bin
            )

        return [build_node(tree, 0) for tree in self.trees]

    def save(self, spark: SparkSession, path: str) -> None:
        broadcast = self._shared

        def dump(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in batch["id"].to_pylist():
                    yield pa.record_batch(
                        {"id": [i], "nodes": [broadcast.value[i].tobytes()]}
                    )

        spark.range(len(self.trees)).mapInArrow(
            dump, "id bigint, nodes binary"
        ).write.parquet(path)
        files.write_text(
            spark, f"{path}/_error_drops.json", json.dumps(self.error_drops.tolist())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the forest saved at ``path``, or return ``None`` if it does not contain one."""
        if not files.exists(spark, f"{path}/_error_drops.json"):
            return None
        blobs = dict(spark.read.parquet(path).toLocalIterator())
        gains = json.loads(files.read_text(spark, f"{path}/_error_drops.json"))
        return cls(
            [np.frombuffer(blobs[i], NODE_DTYPE) for i in sorted(blobs)],
            np.array(gains),
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast(self.trees)

    @cached_property
    def _thresholds(self) -> dict[int, list[float]]:
        """Sorted split thresholds for each used feature. These are bin edges, so there are few."""
        thresholds = {}
        for tree in self.trees:
            splits = tree[tree["input_no"] >= 0]
            for feature in np.unique(splits["input_no"]).tolist():
                values = np.unique(splits["number"][splits["input_no"] == feature])
                thresholds.setdefault(feature, set()).update(values.tolist())
        return {feature: sorted(thresholds[feature]) for feature in sorted(thresholds)}


def _rank(column: str, thresholds: Sequence[float], shift: int, offset: int = 0) -> str:
    """Build binary search SQL for the count of ``thresholds`` below ``column``, left-shifted."""
    if not thresholds:
        return f"{offset << shift}L"
    middle = len(thresholds) // 2
    lower = _rank(column, thresholds[:middle], shift, offset)
    upper = _rank(column, thresholds[middle + 1 :], shift, offset + middle + 1)
    # Null fails both comparisons, so pick the one that sends it down the same branch as 0.
    if thresholds[middle] < 0:
        return f"if(double({column}) <= {thresholds[middle]!r}D, {lower}, {upper})"
    return f"if(double({column}) > {thresholds[middle]!r}D, {upper}, {lower})"


def _leaf_values(
    tree: np.ndarray, feature_values: np.ndarray, num_rows: int
) -> np.ndarray:
    rows = np.arange(1, num_rows + 1)
    nodes = tree.take(np.zeros(num_rows, np.intp))
    while (offsets := nodes["input_no"].astype(np.intp) * num_rows).max(
        initial=-1
    ) >= 0:
        is_left = feature_values.take(offsets + rows, mode="clip") <= nodes["number"]
        nodes = tree.take(nodes["second"].astype(np.intp) - is_left)
    return nodes["number"]
