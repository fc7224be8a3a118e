"""Immutable regression trees that can be pruned, compared and serialized to executors."""

from dataclasses import dataclass, replace
from typing import Self

from tillcast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Node ids use binary heap indexing: node ``n`` has children ``2n`` and ``2n + 1``.
ROOT = 1


@dataclass(frozen=True)
class TreeNode:
    """A node with its training row count and its split's reduction in the sum of squared errors.

    In a tree trained on binned rows, ``value`` is the node's mean label, and a row goes to the left
    child if its bin for the feature at index ``input_no`` is at most ``last_bin``.
    """

    rows: int
    error_drop: float = 0.0
    children: tuple["TreeNode", ...] = ()
    value: float = 0.0
    input_no: int = 0
    last_bin: int = 0

    def pruned(self, gamma: float) -> Self:
        """Return a copy in which splits that reduce the error by under ``gamma`` become leaves."""
        children = self.children if self.error_drop >= gamma else ()
        return replace(self, children=tuple(child.pruned(gamma) for child in children))

    def scaled(self, factor: float) -> Self:
        """Return a copy with the same splits and all predictions multiplied by ``factor``."""
        children = tuple(child.scaled(factor) for child in self.children)
        return replace(self, value=self.value * factor, children=children)

    def allows(self, least_rows: int) -> bool:
        """Return whether every split has at least ``least_rows`` rows in each child."""
        return all(
            child.rows >= least_rows and child.allows(least_rows)
            for child in self.children
        )

    def numbered(self) -> dict[int, Self]:
        """Return this node and its descendants keyed by node id, in breadth-first order."""
        nodes = [(ROOT, self)]
        for node_id, node in nodes:
            nodes += enumerate(node.children, start=2 * node_id)
        return dict(nodes)


def node_depth(node_id: int) -> int:
    return node_id.bit_length() - 1
