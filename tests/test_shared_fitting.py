"""Tests that forecast training avoids redundant work without changing the fitted models."""

import json
import threading

import numpy as np
import pytest

from tests.planted import INPUTS, collect_predictions
from tillcast.models import deep_trees
from tillcast.models.bundles import BINS
from tillcast.models.growth import TreeConfig, to_histogram_cells
from tillcast.models.presets import ExtraTrees
from tillcast.models.training import fit_model
from tillcast.models.training_set import TrainingSet


@pytest.mark.parametrize("large", [False, True])
def test_fits_on_shared_training_set_match_separate_fits(planted, request, large):
    if large:
        request.getfixturevalue("always_binned")
    df = planted.selectExpr("*", "1000 * slope AS units")
    settings = ExtraTrees(2, max_depth=3)
    with TrainingSet(df, INPUTS, other_labels=["units"]) as data:
        models = {
            "label": settings.fit(data),
            "units": settings.fit(data.labelled("units")),
        }
    for label, model in models.items():
        separate_model = fit_model(settings, df, INPUTS, label)
        assert collect_predictions(model, df) == collect_predictions(separate_model, df)


@pytest.mark.parametrize("width", [1, 4, 11])
def test_large_nodes_use_feature_pair_histograms_without_changing_tree(
    monkeypatch, width
):
    rng = np.random.default_rng(5)
    bins = rng.integers(BINS, size=(20_000, width), dtype=np.uint8)
    cells = to_histogram_cells(
        rng.poisson(bins[:, 0] / 40 + (bins[:, -1] > 25)) / 3 - 1, 2.0**-20
    )
    edges = np.tile(np.arange(BINS) + 0.5, (width, 1))
    config = TreeConfig(0, 0, 14, input_share=1 / 3)
    row_counts = [0]
    original_histogram = deep_trees._histogram

    def spy_histogram(bins, labels, rows):
        row_counts.append(len(rows))
        return original_histogram(bins, labels, rows)

    def grow_serialized_tree() -> list[bytes]:
        return [
            part.tobytes()
            for part in deep_trees._grow_branch(bins, cells, edges, config, 1)
        ]

    monkeypatch.setattr(deep_trees, "_histogram", spy_histogram)
    pairwise_tree = grow_serialized_tree()
    assert max(row_counts) < 1000
    monkeypatch.setattr(deep_trees, "LONE_ROWS", len(cells) + 1)
    assert grow_serialized_tree() == pairwise_tree


def test_node_is_split_when_first_label_equals_mean():
    bins = np.array([[1], [0], [2]], np.uint8)
    cells = to_histogram_cells(np.array([1.0, 0.0, 2.0]), 0.5)
    edges = np.arange(BINS)[None] + 0.5
    tree, _ = deep_trees._grow_branch(bins, cells, edges, TreeConfig(0, 0, 5), 1)
    assert sorted(tree["number"][tree["input_no"] < 0]) == [0, 1, 2]
