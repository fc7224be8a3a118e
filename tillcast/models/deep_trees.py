"""Train deep trees on the full binned dataset.

Deep levels have nearly as many nodes as rows, so their histograms would be larger than the data.
Only the top of each tree is therefore grown from distributed histograms. Rows are then shuffled by
the branch they reach, and each branch, which has a bounded row count, is finished in a single task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD

from tillcast.models.binned import BinnedRows, Block
from tillcast.models.bundles import BINS, BlockBins, get_node_paths
from tillcast.models.forest import NODE_DTYPE, Forest
from tillcast.models.growth import (
    TreeConfig,
    to_histogram_cells,
    find_best_splits,
    grow_trees,
)
from tillcast.models.nodes import TreeNode, node_depth
from tillcast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum rows per branch and minimum branches per tree.
BRANCH_ROWS, LEAST_BRANCHES = 250_000, 4

# Each tree shuffles every row, so trees are batched to cap the shuffled rows on disk at once.
SHUFFLED_ROWS = 40_000_000

# Node and row batch sizes for building histograms within a task, chosen to fit the CPU cache.
NODES_AT_ONCE = 128
ROWS_AT_ONCE = 8192
WHOLE_ROWS_AT_ONCE = 1024

# Minimum rows for histogram subtraction (larger sibling = parent - smaller sibling).
SUBTRACTED_ROWS = 400

# Nodes with at least this many rows are split individually and aggregated two features at a time.
LONE_ROWS = 600


def grow_deep_trees(
    rows: BinnedRows, trees: int, max_depth: int, input_share: float, seed: int
) -> Forest:
    """Grow trees on all rows, considering a random ``input_share`` of the features per split."""
    configs = [
        TreeConfig(seed, i, max_depth, input_share=input_share) for i in range(trees)
    ]
    max_branch_rows = max(1, min(BRANCH_ROWS, rows.count // LEAST_BRANCHES))
    roots = grow_trees(rows, configs, max_branch_rows)
    batch_size = max(1, SHUFFLED_ROWS // rows.count)
    forests = []
    for start in range(0, trees, batch_size):
        batch = slice(start, start + batch_size)
        forests.append(
            _grow_subtrees(rows, configs[batch], roots[batch], max_branch_rows)
        )
    gains = sum(forest.error_drops for forest in forests)
    return Forest([tree for forest in forests for tree in forest.trees], gains)


def _grow_subtrees(
    rows: BinnedRows,
    configs: Sequence[TreeConfig],
    roots: Sequence[TreeNode],
    max_branch_rows: int,
) -> Forest:
    """Grow the leaves of ``roots`` that have at most ``max_branch_rows`` rows to full depth."""
    branches = []
    paths = []
    partition_by_branch = {}
    assigned_rows = 0
    for tree_idx, root in enumerate(roots):
        nodes, node_ids = root.numbered(), []
        for node_id, node in nodes.items():
            can_grow = (
                not node.children and node_depth(node_id) < configs[tree_idx].max_depth
            )
            if can_grow and 1 < node.rows <= max_branch_rows:
                node_ids.append(node_id)
                partition_by_branch[tree_idx, node_id] = assigned_rows // (
                    2 * max_branch_rows
                )
                assigned_rows += node.rows
        branches.append(node_ids)
        paths.append(get_node_paths(node_ids, nodes))
    if not partition_by_branch:
        return Forest.of(roots, rows.edges)
    edges = np.array(
        [np.pad(bin_edges, (0, BINS - len(bin_edges))) for bin_edges in rows.edges]
    )
    step = rows.label_step

    def key_by_partition(blocks: Iterable[Block]) -> Iterator[tuple[int, tuple]]:
        for bundles, labels, _ in blocks:
            bins = BlockBins(bundles, len(labels))
            row_bins = bins.by_row()
            for tree_idx, node_ids in enumerate(branches):
                for node_id, indices in zip(
                    node_ids, bins.members(paths[tree_idx], node_ids)
                ):
                    if len(indices):
                        chunk = row_bins.take(indices, axis=0), labels.take(indices)
                        yield partition_by_branch[tree_idx, node_id], (
                            (tree_idx, node_id),
                            chunk,
                        )

    def grow_branches(records: Iterable[tuple[int, tuple]]) -> Iterator[tuple]:
        chunks_by_branch = defaultdict(list)
        for _, (branch, chunk) in records:
            chunks_by_branch[branch].append(chunk)
        while chunks_by_branch:
            (tree_idx, node_id), chunks = chunks_by_branch.popitem()
            bins, labels = map(np.concatenate, zip(*chunks))
            cells = to_histogram_cells(labels, step)
            yield (tree_idx, node_id), _grow_branch(
                bins, cells, edges, configs[tree_idx], node_id
            )

    shuffled = rows.blocks.mapPartitions(key_by_partition).partitionBy(
        max(partition_by_branch.values()) + 1, int
    )
    try:
        return Forest.of(
            roots, rows.edges, shuffled.mapPartitions(grow_branches).collectAsMap()
        )
    finally:
        shuffled.cleanShuffleDependencies(blocking=True)


def _grow_branch(
    bins: np.ndarray,
    cells: np.ndarray,
    edges: np.ndarray,
    config: TreeConfig,
    node_id: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow the subtree rooted at ``node_id`` and return it with each feature's total gain.

    At each level, ``totals`` holds each node's summed cell and ``starts`` its offset in ``rows``.
    ``cache`` holds the histograms of all features for large nodes and their siblings.
    """
    rng = config.random(node_id)
    num_features = bins.shape[1]
    tree = np.empty(2 * len(cells), NODE_DTYPE)
    size = 1
    feature_gains = np.zeros(num_features)
    rows = _BranchRows(bins, cells)
    totals = cells.sum(keepdims=True)
    positions = starts = np.arange(1)
    cache = {0: rows.histogram(0, len(cells))}
    for depth in range(node_depth(node_id), config.max_depth + 1):
        sizes = totals.real.astype(np.intp)
        tree[positions] = np.rec.fromarrays(
            [totals.imag / sizes, -sizes, positions + 1], NODE_DTYPE
        )
        if (
            depth == config.max_depth
            or not (impure := rows.mixed(starts, totals)).any()
        ):
            break
        totals, positions, starts, sizes = (
            totals[impure],
            positions[impure],
            starts[impure],
            sizes[impure],
        )
        features = config.eligible(rng, len(sizes), num_features)
        cached = np.isin(positions, list(cache))
        uncached_args = (
            rows.of(starts[~cached], sizes[~cached]),
            sizes[~cached],
            features[~cached],
        )
        batches = [
            *_level_splits(bins, cells, *uncached_args),
            *_splits_from_histograms(
                [cache[pos] for pos in positions[cached]], features[cached]
            ),
        ]
        order = cached.argsort(kind="stable").argsort()
        gains, best_idx, last_bins, left_totals = (
            np.concatenate(part)[order] for part in zip(*batches)
        )

        has_gain = gains > 0
        split_features = features[has_gain, best_idx[has_gain]]
        last_bins = last_bins[has_gain]
        right_idx = size + 1 + 2 * np.arange(len(split_features))
        splits = edges[split_features, last_bins], split_features, right_idx
        tree[positions[has_gain]] = np.rec.fromarrays(splits, NODE_DTYPE)
        np.add.at(feature_gains, split_features, gains[has_gain])

        totals = np.concatenate(
            [left_totals[has_gain], (totals - left_totals)[has_gain]]
        )
        parents = positions[has_gain]
        positions, size = np.concatenate([right_idx - 1, right_idx]), size + 2 * len(
            right_idx
        )
        if depth + 1 < config.max_depth:
            starts = rows.split(
                starts[has_gain], sizes[has_gain], split_features, last_bins
            )
            parent_hists = {
                i: cache[parents[i]] for i in np.flatnonzero(cached[has_gain])
            }
            child_hists = _child_histograms(
                rows, starts, totals.real.astype(np.intp), parent_hists
            )
            cache = {positions[child]: histogram for child, histogram in child_hists}
    return tree[:size].copy(), feature_gains


class _BranchRows:
    """The rows of a branch, ordered so that each node's rows at a level are contiguous."""

    def __init__(self, bins: np.ndarray, cells: np.ndarray):
        self._bins = bins
        self._cells = cells
        self._labels = cells.imag.copy()
        self._order = np.arange(len(cells))
        self._lines = bins.T.copy()
        self._pairs = self._lines[::2] * np.uint16(BINS)
        self._pairs[: len(self._lines) // 2] += self._lines[1::2]

    def of(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the given nodes."""
        offsets = starts + sizes - sizes.cumsum()
        return self._order.take(np.arange(sizes.sum()) + offsets.repeat(sizes))

    def mixed(self, starts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return a mask of impure nodes, scanning only those whose first label equals the mean."""
        impure = (
            self._labels.take(self._order.take(starts)) * totals.real != totals.imag
        )
        sizes = totals.real[~impure].astype(np.intp)
        labels = self._labels.take(self.of(starts[~impure], sizes))
        offsets = sizes.cumsum() - sizes
        impure[~impure] = np.minimum.reduceat(labels, offsets) < np.maximum.reduceat(
            labels, offsets
        )
        return impure

    def histogram(self, start: int, size: int) -> np.ndarray:
        """Sum a node's cells by feature and bin."""
        rows = self._order[start : start + size]
        if size < LONE_ROWS:
            return _histogram(self._bins, self._labels, rows)
        joint = np.zeros((len(self._pairs), BINS, BINS), complex)
        cells = self._cells.take(rows)
        for sums, pair_bins in zip(joint, self._pairs):
            np.add.at(
                sums.ravel(), pair_bins.take(rows, mode="clip").astype(np.intp), cells
            )
        marginals = np.hstack([joint.sum(axis=2), joint.sum(axis=1)]).reshape(-1, BINS)
        return marginals[: len(self._lines)]

    def split(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        features: np.ndarray,
        last_bins: np.ndarray,
    ) -> np.ndarray:
        """Split the given nodes and return the start offsets of all left, then right, children."""
        is_small = sizes < LONE_ROWS
        child_starts = np.empty((2, len(sizes)), np.intp)
        small_sizes = sizes[is_small]
        num_features = len(self._lines)
        rows = self.of(starts[is_small], small_sizes)
        row_bins = self._bins.take(
            rows * num_features + features[is_small].repeat(small_sizes)
        )
        is_left = row_bins <= last_bins[is_small].repeat(small_sizes)
        parts = [rows.compress(is_left), rows.compress(~is_left)]
        offset = len(rows)
        left_sizes = np.add.reduceat(
            is_left, small_sizes.cumsum() - small_sizes, dtype=np.intp
        )
        child_sizes = np.concatenate([left_sizes, small_sizes - left_sizes])
        child_starts[:, is_small] = np.split(child_sizes.cumsum() - child_sizes, 2)
        for node in np.flatnonzero(~is_small).tolist():
            rows = self._order[starts[node] : starts[node] + sizes[node]]
            is_left = self._lines[features[node]].take(
                rows, mode="clip"
            ) <= last_bins.item(node)
            parts += rows.compress(is_left), rows.compress(~is_left)
            child_starts[:, node] = offset, offset + len(parts[-2])
            offset += len(rows)
        self._order = np.concatenate(parts)
        return child_starts.ravel()


def _histogram(bins: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count ``rows`` and sum their labels by feature and bin."""
    num_features = bins.shape[1]
    sums = np.zeros(num_features * BINS, complex)
    offsets = np.arange(num_features) * BINS
    for start in range(0, len(rows), WHOLE_ROWS_AT_ONCE):
        batch_rows = rows[start : start + WHOLE_ROWS_AT_ONCE]
        keys = bins.take(batch_rows, axis=0) + offsets
        values = labels.take(batch_rows)
        sums.real += np.bincount(keys.ravel(), minlength=len(sums))
        nonzero = np.flatnonzero(values)
        sums.imag += np.bincount(
            keys[nonzero].ravel(), values[nonzero].repeat(num_features), len(sums)
        )
    return sums.reshape(num_features, BINS)


def _child_histograms(
    rows: _BranchRows,
    starts: np.ndarray,
    sizes: np.ndarray,
    parents: Mapping[int, np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index in ``sizes``, histogram) for large nodes and their siblings.

    ``sizes`` lists all left children, then all right ones. ``parents`` is keyed by the left child.
    """
    for left_idx, parent_hist in parents.items():
        smaller, larger = sorted((left_idx, left_idx + len(sizes) // 2), key=sizes.item)
        if sizes[larger] >= SUBTRACTED_ROWS:
            smaller_hist = rows.histogram(starts[smaller], sizes[smaller])
            yield from ((smaller, smaller_hist), (larger, parent_hist - smaller_hist))


def _splits_from_histograms(
    histograms: Sequence[np.ndarray], inputs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run ``find_best_splits`` on ``histograms``, limited to each node's candidate ``inputs``."""
    candidates = [
        histogram[features] for histogram, features in zip(histograms, inputs)
    ]
    for start in range(0, len(candidates), NODES_AT_ONCE):
        yield find_best_splits(
            np.array(candidates[start : start + NODES_AT_ONCE]), least_rows=1
        )


def _level_splits(
    bins: np.ndarray,
    cells: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    inputs: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Build histograms of the candidate ``inputs`` and run ``find_best_splits`` per node batch."""
    cursor = 0
    for node_start in range(0, len(sizes), NODES_AT_ONCE):
        candidates = np.ascontiguousarray(
            inputs[node_start : node_start + NODES_AT_ONCE].T
        )
        nodes = np.arange(candidates.shape[1]).repeat(
            sizes[node_start : node_start + NODES_AT_ONCE]
        )
        sums = np.zeros(candidates.size * BINS, complex)
        for start in range(0, len(nodes), ROWS_AT_ONCE):
            row_nodes = nodes[start : start + ROWS_AT_ONCE]
            batch = rows[cursor : cursor + len(row_nodes)]
            cursor = cursor + len(row_nodes)
            batch_cells = cells.take(batch)
            offsets = row_nodes * (len(candidates) * BINS)
            batch_bins = bins.take(batch, axis=0)
            row_starts = np.arange(len(row_nodes)) * bins.shape[1]
            for i, features in enumerate(candidates):
                row_bins = batch_bins.take(
                    row_starts + features.take(row_nodes, mode="clip"), mode="clip"
                )
                np.add.at(sums[i * BINS :], offsets + row_bins, batch_cells)
        yield find_best_splits(sums.reshape(-1, len(candidates), BINS), least_rows=1)
