"""Prune trees trained by MLlib and combine them into an ensemble.

MLlib only exposes tree nodes on the JVM. All access to them is confined to this module.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel

from tillcast.models.forest import Forest
from tillcast.models.nodes import TreeNode


@dataclass(frozen=True)
class MLlibNode(TreeNode):
    """A tree node that references its underlying JVM node in ``source``."""

    source: JavaObject | None = field(default=None, repr=False)

    @classmethod
    def read(cls, java_node: JavaObject) -> Self:
        row_count = java_node.impurityStats().rawCount()
        if java_node.numDescendants() == 0:
            return cls(row_count, source=java_node)
        children = (cls.read(java_node.leftChild()), cls.read(java_node.rightChild()))
        return cls(row_count, java_node.gain() * row_count, children, source=java_node)

    def rebuilt(self) -> JavaObject:
        java_node = self.source
        if java_node.numDescendants() == self._descendants():
            return java_node
        node_args = java_node.prediction(), java_node.impurity()
        if not self.children:
            return _get_mllib_class("tree.LeafNode")(
                *node_args, java_node.impurityStats()
            )
        children = (child.rebuilt() for child in self.children)
        node_class = _get_mllib_class("tree.InternalNode")
        return node_class(
            *node_args,
            java_node.gain(),
            *children,
            java_node.split(),
            java_node.impurityStats(),
        )

    def _descendants(self) -> int:
        return sum(1 + child._descendants() for child in self.children)


@dataclass(frozen=True)
class Tree:
    """A regression tree. Trees are equal if they come from the same fit with the same pruning."""

    root: TreeNode
    input_count: int

    @classmethod
    def of(cls, forest: RandomForestRegressionModel | Forest) -> Self:
        """Return the first tree of ``forest``."""
        if isinstance(forest, Forest):
            return cls(forest.outline(0), len(forest.error_drops))
        return cls(
            MLlibNode.read(forest._java_obj.trees()[0].rootNode()), forest.numFeatures
        )

    def pruned(self, gamma: float) -> Self:
        return replace(self, root=self.root.pruned(gamma))

    def allows(self, least_rows: int) -> bool:
        return self.root.allows(least_rows)

    @cached_property
    def model(self) -> JavaObject:
        model_class = _get_mllib_class("regression.DecisionTreeRegressionModel")
        return model_class(self.root.rebuilt(), self.input_count)


def build_additive_ensemble(trees: Sequence[Tree]) -> GBTRegressionModel:
    """Build an MLlib model that sums the predictions of ``trees``."""
    gateway = SparkContext._gateway
    java_trees = gateway.new_array(
        _get_mllib_class("regression.DecisionTreeRegressionModel"), len(trees)
    )
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for index, tree in enumerate(trees):
        java_trees[index], weights[index] = tree.model, 1.0
    model_class = _get_mllib_class("regression.GBTRegressionModel")
    return GBTRegressionModel(
        model_class("boosted_trees", java_trees, weights, trees[0].input_count)
    )


def _get_mllib_class(name: str):
    return getattr(SparkContext._jvm, f"org.apache.spark.ml.{name}")
