"""Tests that storing and aggregating correlated features as one bundle preserves histogram sums."""

import pickle

import numpy as np
import pytest

from tests.planted import INPUTS
from tillcast.models import bundles
from tillcast.models.bundles import BINS, BlockBins, bundle_features
from tillcast.models.training_set import TrainingSet


@pytest.fixture(scope="module")
def panel():
    """Return bins for 200 items by 30 shops, with eight item, five shop and two noise features."""
    rng = np.random.default_rng(5)
    item_bins = rng.integers(BINS, size=(8, 200)).repeat(30, axis=1)
    shop_bins = np.tile(rng.integers(4, size=(5, 30)), 200)
    return np.vstack([item_bins, shop_bins, rng.integers(BINS, size=(2, 6000))]).astype(
        np.uint8
    )


@pytest.mark.parametrize("count", [1, 13, 6000])
def test_bundling_is_lossless(panel, count):
    bins = panel[:, :count]
    assert np.array_equal(BlockBins(bundle_features(bins), count).by_row(), bins.T)


@pytest.mark.parametrize("most_pairs", [0, bundles.MOST_PAIRS])
@pytest.mark.parametrize("node_count, drawn", [(1, 6000), (3, 4000), (50, 700), (2, 0)])
def test_bundled_histograms_match_row_wise_sums(
    panel, monkeypatch, most_pairs, node_count, drawn
):
    monkeypatch.setattr(bundles, "MOST_PAIRS", most_pairs)
    rng = np.random.default_rng(6)
    rows = rng.permutation(6000)[:drawn]
    nodes = rng.integers(node_count, size=drawn)
    cells = rng.integers(1, 4, drawn) + 1j * rng.integers(-9, 9, drawn)
    actual, expected = np.zeros((2, len(panel), node_count * BINS), complex)
    BlockBins(bundle_features(panel), 6000).add_up(actual, rows, nodes, cells)
    for histogram, bins in zip(expected, panel):
        np.add.at(histogram, nodes * BINS + bins[rows], cells)
    assert np.array_equal(actual, expected)


def test_node_membership_matches_tree_traversal(panel):
    splits = {
        node_id: (node_id % len(panel), node_id % 19) for node_id in range(1, 512)
    }
    node_ids, leaf_ids = list(range(600, 1024)), []
    for row in panel.T:
        node_id = 1
        while node_id in splits:
            node_id = 2 * node_id + int(row[splits[node_id][0]] > splits[node_id][1])
        leaf_ids.append(node_id)
    members = BlockBins(bundle_features(panel), 6000).members(splits, node_ids)
    for node_id, rows in zip(node_ids, members, strict=True):
        assert np.array_equal(rows, np.flatnonzero(np.equal(leaf_ids, node_id)))


def test_cached_blocks_deduplicate_item_level_features(spark):
    lags = {f"lag{i}": f"pmod(hash(id DIV 50, {i}), 20) AS lag{i}" for i in range(40)}
    df = spark.range(20_000).selectExpr(
        "id", "'train' AS split", "1 AS label", *lags.values()
    )
    with TrainingSet(df, list(lags)) as data:
        assert len(pickle.dumps(data.binned().blocks.collect())) < 20 * 20_000


def test_binning_receives_all_features_in_one_column(planted, monkeypatch):
    column_counts = []
    original_map_in_arrow = type(planted).mapInArrow

    def spy_map_in_arrow(df, *args):
        column_counts.append(len(df.columns))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(planted), "mapInArrow", spy_map_in_arrow)
    with TrainingSet(planted, INPUTS) as data:
        assert data.binned().count == 600 and column_counts == [2]
