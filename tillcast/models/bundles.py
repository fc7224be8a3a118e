"""Feature bundling: store and aggregate the correlated binned features of a block together.

Correlated features, such as the lags of one item, have far fewer distinct bin combinations than
there are rows. A bundle dictionary-encodes them, storing each combination once and a code per row.
Rows are pre-aggregated by code, and only those sums are added to each feature's histogram.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tillcast.models.nodes import ROOT, TreeNode
from tillcast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BINS = 32

# Pre-aggregating by code costs as much as two feature histograms, so it only helps if codes repeat.
LEAST_INPUTS, LEAST_ROWS_PER_CODE = 3, 4

# Above this many (node, code) pairs, pre-aggregation is skipped to save memory.
MOST_PAIRS = 2**22

# (feature indices, feature-by-code bin table, row codes). Codes are None for a per-row table.
Bundle = tuple[list[int], np.ndarray, np.ndarray | None]

# Maps a node ID to its split: (feature index, last bin of the left child).
Paths = dict[int, tuple[int, int]]

# A tree's (splits, leaf IDs, leaf values).
Rules = tuple[Paths, list[int], list[float]]


def bundle_features(bins: np.ndarray) -> list[Bundle]:
    """Group ``bins``, of shape (features, rows), into bundles. The grouping never affects results.

    Features are sorted by how often they change between consecutive rows. A feature joins the
    current bundle if it takes at most a third as many bytes there as it would on its own.
    """
    num_rows = bins.shape[1]
    bundles = []
    features = []
    codes = np.zeros(num_rows, np.intp)
    num_codes = 1
    change_counts = [np.count_nonzero(values[1:] != values[:-1]) for values in bins]
    for feature in np.argsort(change_counts).tolist():
        new_codes, new_count = _refine_codes(codes, num_codes, bins[feature])
        extra_bytes = new_count * (len(features) + 1) - num_codes * len(features)
        if (
            features
            and max(3 * extra_bytes, LEAST_ROWS_PER_CODE * new_count) > num_rows
        ):
            bundles.append(_build_bundle(bins, features, codes, num_codes))
            features, (new_codes, new_count) = [], _refine_codes(
                np.zeros_like(codes), 1, bins[feature]
            )
        features = [*features, feature]
        codes = new_codes
        num_codes = new_count
    return [*bundles, _build_bundle(bins, features, codes, num_codes)]


def take_rows(bundle: Bundle, rows: np.ndarray) -> Bundle:
    features, table, codes = bundle
    if codes is None:
        return features, table.take(rows, axis=1), None
    return features, table, codes.take(rows)


def get_node_paths(node_ids: Sequence[int], nodes: Mapping[int, TreeNode]) -> Paths:
    """Return the splits of all ancestors of ``node_ids``."""
    paths = {}
    for node_id in node_ids:
        while (node_id := node_id // 2) and node_id not in paths:
            paths[node_id] = nodes[node_id].input_no, nodes[node_id].last_bin
    return paths


def rules_of(tree: TreeNode) -> Rules:
    nodes = tree.numbered()
    leaf_ids = [node_id for node_id, node in nodes.items() if not node.children]
    return (
        get_node_paths(leaf_ids, nodes),
        leaf_ids,
        [nodes[node_id].value for node_id in leaf_ids],
    )


class BlockBins:
    """A view of the ``bundles`` of ``count`` rows, shared by all trees in one pass."""

    def __init__(self, bundles: Sequence[Bundle], count: int):
        self.count = count
        self._bundles = [
            (features, table, None if codes is None else codes.astype(np.intp))
            for features, table, codes in bundles
        ]
        self._lines = {
            feature: (feature_bins, codes)
            for features, table, codes in self._bundles
            for feature, feature_bins in zip(features, table)
        }
        self._sides: dict[tuple[int, int], np.ndarray] = {}
        self._row_of_pair = np.empty(0, np.int32)

    def line(self, input_no: int) -> np.ndarray:
        """Return each row's bin for one feature."""
        feature_bins, codes = self._lines[input_no]
        if codes is not None:
            feature_bins = feature_bins.take(codes, mode="clip")
            self._lines[input_no] = feature_bins, None
        return feature_bins

    def by_row(self) -> np.ndarray:
        return np.array([*map(self.line, range(len(self._lines)))]).T.copy()

    def places(self, paths: Paths, node_ids: Sequence[int]) -> np.ndarray:
        """Return the 1-based position in ``node_ids`` of the node each row reaches, or 0 if none.

        No node may be an ancestor of another. Row sets are stored as bitmaps during traversal.
        """
        position_by_id = {
            node_id: position for position, node_id in enumerate(node_ids, start=1)
        }
        all_rows = np.full(-(-self.count // 8), 255, np.uint8)
        bit_planes = [
            np.zeros_like(all_rows) for _ in range(len(node_ids).bit_length())
        ]
        stack = [(ROOT, all_rows)]
        while stack:
            node_id, row_mask = stack.pop()
            if node_id in paths:
                left_mask = row_mask & self._first_side(paths[node_id])
                stack += (2 * node_id, left_mask), (
                    2 * node_id + 1,
                    row_mask ^ left_mask,
                )
            elif position := position_by_id.get(node_id):
                for bit, plane in enumerate(bit_planes):
                    if position >> bit & 1:
                        plane |= row_mask
        positions = np.zeros(self.count, np.min_scalar_type(len(node_ids)))
        for plane in reversed(bit_planes):
            positions += positions + np.unpackbits(plane, count=self.count)
        return positions

    def members(self, paths: Paths, node_ids: Sequence[int]) -> list[np.ndarray]:
        """Return the indices of the rows that reach each node in ``node_ids``."""
        positions = self.places(paths, node_ids)
        ends = np.bincount(positions, minlength=len(node_ids) + 1).cumsum()
        return np.split(positions.argsort(kind="stable"), ends)[1:-1]

    def summed_leaves(
        self, trees: Sequence[Rules], rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the predictions of ``trees`` for ``rows``, or for all rows by default."""
        total = np.zeros(self.count if rows is None else len(rows))
        for paths, leaf_ids, values in trees:
            positions = self.places(paths, leaf_ids)
            total += np.take(
                [0.0, *values], positions if rows is None else positions.take(rows)
            )
        return total

    def add_up(
        self,
        histograms: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        cells: np.ndarray,
    ) -> None:
        """Add the ``cells`` of ``rows`` to ``histograms``, of shape (features, nodes * BINS)."""
        for features, table, codes in self._bundles:
            columns = rows if codes is None else codes.take(rows)
            node_indices = nodes
            values = cells
            num_pairs = histograms.shape[1] // BINS * table.shape[1]
            if codes is not None and num_pairs <= MOST_PAIRS:
                keys, values = self._merged(
                    nodes * table.shape[1] + columns, num_pairs, cells
                )
                node_indices = keys // table.shape[1]
                columns = keys - node_indices * table.shape[1]
            offsets = node_indices * BINS
            for feature, bins in zip(features, table):
                np.add.at(
                    histograms[feature],
                    offsets + bins.take(columns, mode="clip"),
                    values,
                )

    def _merged(
        self, keys: np.ndarray, num_pairs: int, cells: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct ``keys`` (all below ``num_pairs``) and their summed ``cells``."""
        if num_pairs <= 2 * len(keys):
            sums = np.zeros(num_pairs, complex)
            np.add.at(sums, keys, cells)
            distinct_keys = np.flatnonzero(sums.real > 0)
            return distinct_keys, sums.take(distinct_keys)
        # Keys are sparse, so aggregate each at one of its row indices (last write wins).
        if len(self._row_of_pair) < num_pairs:
            self._row_of_pair = np.empty(num_pairs, np.int32)
        self._row_of_pair[keys] = np.arange(len(keys), dtype=np.int32)
        rows, sums = self._merged(self._row_of_pair.take(keys), len(keys), cells)
        return keys.take(rows), sums

    def _first_side(self, split: tuple[int, int]) -> np.ndarray:
        if split not in self._sides:
            self._sides[split] = np.packbits(self.line(split[0]) <= split[1])
        return self._sides[split]


def _refine_codes(
    codes: np.ndarray, num_codes: int, bins: np.ndarray
) -> tuple[np.ndarray, int]:
    """Assign consecutive codes to distinct (code, bin) pairs; return row codes and cardinality."""
    pairs = codes * BINS + bins
    seen = np.zeros(num_codes * BINS, bool)
    seen[pairs] = True
    distinct_pairs = np.flatnonzero(seen)
    code_by_pair = np.empty(len(seen), np.intp)
    code_by_pair[distinct_pairs] = np.arange(len(distinct_pairs))
    return code_by_pair.take(pairs), len(distinct_pairs)


def _build_bundle(
    bins: np.ndarray, inputs: list[int], codes: np.ndarray, num_codes: int
) -> Bundle:
    if len(inputs) < LEAST_INPUTS:
        return inputs, bins[inputs], None
    code_rows = np.empty(num_codes, np.intp)
    code_rows[codes] = np.arange(len(codes))
    return (
        inputs,
        bins[inputs].take(code_rows, axis=1),
        codes.astype(np.min_scalar_type(num_codes)),
    )
