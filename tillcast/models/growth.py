"""Train regression trees from histograms that Spark aggregates over all binned rows.

Each pass handles one level of every tree. Only the smaller sibling's histogram is computed; the
other is derived by subtracting it from the parent's. Histogram cells are complex numbers, so one
addition updates both the row count (real part) and the label sum (imaginary part).

Sampling is determined by row hashes and all sums are exact, so the trees do not depend on how the
rows are partitioned.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel

from tillcast.models.binned import MOST_DRAWS, BinnedRows, Block
from tillcast.models.bundles import (
    BINS,
    BlockBins,
    Rules,
    get_node_paths,
    take_rows,
    rules_of,
)
from tillcast.models.nodes import ROOT, TreeNode, node_depth
from tillcast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum histogram cells per pass, at 16 bytes each. Remaining nodes are deferred to a later pass.
CELLS_PER_PASS = 2_500_000

# Poisson(1) CDF: the probability that a bootstrap draws a row at most 0, 1, 2, ... times.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(MOST_DRAWS)])

# Number of hash buckets used for row sampling.
_LOTS = 2**32

# (weight, prior trees, step): fit to label - weight * prior predictions, quantized to the step.
Target = tuple[float, list[Rules], float]


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for one tree. ``seed`` and ``number`` determine all random sampling."""

    seed: int
    number: int
    max_depth: int
    least_rows: int = 1
    bootstrap: bool = False
    row_share: float = 1.0
    input_share: float = 1.0

    def __post_init__(self):
        if not (0 < self.row_share <= 1 and 0 < self.input_share <= 1):
            raise ValueError(
                "The shares of rows and inputs must be above 0 and at most 1"
            )
        if self.max_depth < 0 or self.least_rows < 1:
            raise ValueError(
                "A tree needs a depth of at least 0 and leaves of at least one row"
            )

    @property
    def takes_all(self) -> bool:
        return not self.bootstrap and self.row_share == 1

    def sample(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the sampled row indices and, when bootstrapping, every row's draw count."""
        if self.takes_all:
            return np.arange(len(hashes)), None
        mixed = hashes + self.random(0).integers(2**64, dtype=np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed ^= mixed >> shift
            mixed *= np.uint64(factor)
        buckets = (mixed >> 32).astype(np.uint32)
        if not self.bootstrap:
            return np.flatnonzero(buckets < math.ceil(self.row_share * _LOTS)), None
        counts = np.zeros(len(buckets), np.uint8)
        bounds = np.ceil(_POISSON * _LOTS)
        for bound in bounds[bounds <= buckets.max(initial=0)]:
            counts += (buckets >= int(bound)).view(np.uint8)
        return np.flatnonzero(counts > 0), counts

    def eligible(self, rng: np.random.Generator, nodes: int, inputs: int) -> np.ndarray:
        """Sample the candidate split features for each node."""
        shuffled = rng.random((nodes, inputs)).argsort()
        return np.sort(shuffled[:, : math.ceil(self.input_share * inputs)])

    def random(self, node: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, self.number, node])


def grow_trees(
    rows: BinnedRows,
    recipes: Sequence[TreeConfig],
    stop_size: int = 1,
    prior_ensembles: Sequence[tuple[Sequence[TreeNode], float]] = (),
    whole: BinnedRows | None = None,
) -> list[TreeNode]:
    """Grow one tree per config in ``recipes``, falling back to all rows if its sample is empty.

    Two siblings stay leaves if neither has more than ``stop_size`` rows. ``prior_ensembles`` may
    give earlier trees and their weight for each config; the new tree is fitted to their residuals.
    If ``rows`` is already the sample for a single tree, ``whole`` is the full dataset.
    """
    if not recipes:
        raise ValueError("A model needs at least one tree")
    recipes, trees = list(recipes), [{} for _ in recipes]
    targets = [
        (
            weight,
            [*map(rules_of, prior_trees)],
            rows.less(prior_trees, weight).label_step,
        )
        for prior_trees, weight in prior_ensembles
    ] or [(0.0, [], rows.label_step)] * len(recipes)
    nodes_per_pass = max(1, CELLS_PER_PASS // (len(rows.edges) * BINS))
    # Process deeper nodes first to bound the number of parent histograms held on the driver.
    pending = [(tree_idx, ROOT, None) for tree_idx in range(len(recipes))]
    while pending:
        pending, batch = pending[:-nodes_per_pass], pending[-nodes_per_pass:]
        histograms = _histograms(
            rows, recipes, targets, trees, [entry[:2] for entry in batch]
        )
        for tree_idx, node, parent in batch:
            node_hist = histograms[tree_idx, node]
            config = recipes[tree_idx]
            if node == ROOT and not node_hist.any():
                recipes[tree_idx] = replace(config, bootstrap=False, row_share=1.0)
                rows = whole or rows
                pending.append((tree_idx, ROOT, None))
                continue
            siblings = (
                {node: node_hist}
                if parent is None
                else {node: node_hist, node ^ 1: parent - node_hist}
            )
            for node_id, histogram in siblings.items():
                trees[tree_idx][node_id] = split = _split_node(
                    config, node_id, histogram
                )
                sizes = [child.rows for child in split.children]
                if (
                    sizes
                    and max(sizes) > stop_size
                    and node_depth(node_id) + 1 < config.max_depth
                ):
                    pending.append(
                        (
                            tree_idx,
                            2 * node_id + (sizes[1] < sizes[0]),
                            histogram.copy(),
                        )
                    )
    return [_assemble_tree(nodes, ROOT) for nodes in trees]


def grow_tree(rows: BinnedRows, config: TreeConfig) -> TreeNode:
    """Grow a single tree, with the same result as ``grow_trees``.

    Rows are subsampled once and cached without their hashes, so each level reads less data.
    """
    if config.bootstrap or config.takes_all:
        return grow_trees(rows, [config])[0]

    def sample_block(block: Block) -> Block:
        bundles, labels, hashes = block
        indices, _ = config.sample(hashes)
        return (
            [take_rows(bundle, indices) for bundle in bundles],
            labels.take(indices),
            hashes[:0],
        )

    sample = replace(
        rows, blocks=rows.blocks.map(sample_block).persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return grow_trees(sample, [replace(config, row_share=1.0)], whole=rows)[0]
    finally:
        sample.blocks.unpersist()


def to_histogram_cells(
    labels: np.ndarray, step: float, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Return each row's histogram contribution, rounding its label to a multiple of ``step``."""
    cells = np.empty(len(labels), complex)
    cells.real = counts
    cells.imag = np.rint(labels / step) * (step * counts)
    return cells


def find_best_splits(histograms: np.ndarray, least_rows: int) -> tuple[np.ndarray, ...]:
    """Return the gain, candidate index, last bin and left child's cell of each node's best split.

    Each histogram has shape (candidate features, bins). Gain is the reduction in squared error, and
    is 0 if no split improves it.
    """
    cumulative = histograms.cumsum(axis=2).reshape(len(histograms), -1)
    total = cumulative[:, -1]
    gains = np.zeros(cumulative.shape)
    # Skip empty bins: they duplicate the previous split, and most bins of a small node are empty.
    nonempty = np.flatnonzero(histograms.real > 0)
    left = cumulative.take(nonempty)
    right = total.take(nonempty // cumulative.shape[1]) - left
    mean_diff = left.imag / left.real - right.imag / np.maximum(right.real, 1)
    is_valid = np.minimum(left.real, right.real) >= least_rows
    gains.put(nonempty, left.real * right.real * mean_diff**2 * is_valid)
    best = np.arange(len(gains)), gains.argmax(axis=1)
    return gains[best] / total.real, *np.divmod(best[1], BINS), cumulative[best]


def _split_node(config: TreeConfig, node_id: int, histogram: np.ndarray) -> TreeNode:
    """Return a node with its best split and two leaves, or a leaf if no split reduces the error."""

    def make_leaf(cell: complex) -> TreeNode:
        return TreeNode(int(cell.real), value=cell.imag / cell.real)

    total = histogram[0].sum().item()
    features = config.eligible(config.random(node_id), 1, len(histogram))
    best = find_best_splits(histogram[features], config.least_rows)
    gain, best_idx, last_bin, left = (values.item() for values in best)
    if gain == 0 or config.max_depth == 0:
        return make_leaf(total)
    return replace(
        make_leaf(total),
        error_drop=gain,
        children=(make_leaf(left), make_leaf(total - left)),
        input_no=features[0, best_idx].item(),
        last_bin=last_bin,
    )


def _assemble_tree(nodes: Mapping[int, TreeNode], node_id: int) -> TreeNode:
    leaves = enumerate(nodes[node_id].children, start=2 * node_id)
    children = (
        _assemble_tree(nodes, child) if child in nodes else leaf
        for child, leaf in leaves
    )
    return replace(nodes[node_id], children=tuple(children))


def _histograms(
    rows: BinnedRows,
    recipes: Sequence[TreeConfig],
    targets: Sequence[Target],
    trees: Sequence[Mapping[int, TreeNode]],
    due: Sequence[tuple[int, int]],
) -> dict[tuple[int, int], np.ndarray]:
    """Compute a feature-by-bin histogram for each (tree index, node ID) in ``due`` in one pass."""
    nodes_by_tree = defaultdict(list)
    for tree_idx, node_id in due:
        nodes_by_tree[tree_idx].append(node_id)
    paths = {
        i: get_node_paths(node_ids, trees[i]) for i, node_ids in nodes_by_tree.items()
    }
    num_features = len(rows.edges)

    def aggregate_partition(
        blocks: Iterable[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        sums = {
            i: np.zeros((num_features, len(nodes_by_tree[i]) * BINS), complex)
            for i in nodes_by_tree
        }
        for bundles, labels, hashes in blocks:
            bins = BlockBins(bundles, len(labels))
            for tree_idx, node_ids in nodes_by_tree.items():
                positions = bins.places(paths[tree_idx], node_ids)
                indices, counts = np.flatnonzero(positions > 0), 1
                if not recipes[tree_idx].takes_all:
                    sampled, draws = recipes[tree_idx].sample(hashes.take(indices))
                    indices = indices.take(sampled)
                    counts = 1 if draws is None else draws.take(sampled)
                (weight, prior_trees, step), residuals = targets[tree_idx], labels.take(
                    indices
                )
                if prior_trees:
                    residuals -= weight * bins.summed_leaves(prior_trees, indices)
                cells = to_histogram_cells(residuals, step, counts)
                bins.add_up(
                    sums[tree_idx],
                    indices,
                    (positions.take(indices) - 1).astype(np.intp),
                    cells,
                )
        yield from sums.items()

    sums_rdd = rows.blocks.mapPartitions(aggregate_partition)
    num_partitions = sums_rdd.getNumPartitions()
    if num_partitions * len(due) * num_features * BINS > CELLS_PER_PASS:
        sums_rdd = sums_rdd.reduceByKey(
            operator.add, min(num_partitions, len(nodes_by_tree)), partitionFunc=int
        )
    totals = defaultdict(int)
    for tree_idx, partial_sums in sums_rdd.collect():
        totals[tree_idx] += partial_sums
    return {
        (tree_idx, node_id): totals[tree_idx][
            :, position * BINS : (position + 1) * BINS
        ]
        for tree_idx, node_ids in nodes_by_tree.items()
        for position, node_id in enumerate(node_ids)
    }
