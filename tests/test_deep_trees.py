"""Tests for deep randomised trees, used for tables too large for MLlib."""

import numpy as np
import pytest

from tests.planted import INPUTS, reference_tree_predictions, collect_predictions
from tillcast.models import deep_trees
from tillcast.models.bundles import BINS
from tillcast.models.fitted import TreeModel
from tillcast.models.growth import TreeConfig, to_histogram_cells
from tillcast.models.presets import ExtraTrees
from tillcast.models.training import fit_model, compute_split_rmse
from tillcast.models.training_set import TrainingSet

pytestmark = pytest.mark.usefixtures("always_binned")


def test_subtrees_grown_in_tasks_match_exhaustive_search(planted, monkeypatch):
    monkeypatch.setattr(deep_trees, "NODES_AT_ONCE", 3)
    monkeypatch.setattr(deep_trees, "ROWS_AT_ONCE", 16)
    with TrainingSet(planted, INPUTS) as data:
        forest = deep_trees.grow_deep_trees(
            data.binned(), 1, max_depth=7, input_share=1, seed=0
        )
    scored = TreeModel(INPUTS, [forest], [1.0]).predict(
        planted.where("split = 'train'")
    )
    train_pdf = scored.toArrow().to_pandas()
    assert list(train_pdf.prediction) == pytest.approx(
        reference_tree_predictions(train_pdf, 7)
    )
    assert forest.error_drops.sum() == pytest.approx(
        train_pdf.prediction.var(ddof=0) * len(train_pdf)
    )


def test_deep_trees_are_distinct_use_all_rows_and_are_independent_of_partitioning(
    planted, monkeypatch
):
    settings = ExtraTrees(trees=4)
    model = fit_model(settings, planted, INPUTS)
    [forest] = model.ensembles
    assert len({tree.tobytes() for tree in forest.trees}) == 4
    assert [forest.outline(tree).rows for tree in range(4)] == [600] * 4
    assert compute_split_rmse(model, planted).validation_rmse < 1.1
    monkeypatch.setattr(deep_trees, "SHUFFLED_ROWS", 1800)
    refitted_model = fit_model(settings, planted.repartition(5), INPUTS)
    assert collect_predictions(refitted_model, planted) == collect_predictions(
        model, planted
    )


def test_histogram_subtraction_scans_fewer_rows_and_builds_same_tree(monkeypatch):
    rng = np.random.default_rng(4)
    bins = rng.integers(BINS, size=(20_000, 9), dtype=np.uint8)
    cells = to_histogram_cells(
        rng.poisson(bins[:, 0] / 40 + (bins[:, 1] > 25)) / 3, 2.0**-20
    )
    edges = np.tile(np.arange(BINS) + 0.5, (9, 1))
    config = TreeConfig(0, 0, 12, input_share=1 / 3)
    row_counts = []
    original_level_splits = deep_trees._level_splits

    def spy_level_splits(bins, cells, rows, *args):
        row_counts[-1] += len(rows)
        return original_level_splits(bins, cells, rows, *args)

    def grow_tree(subtraction_threshold: int) -> list[bytes]:
        row_counts.append(0)
        monkeypatch.setattr(deep_trees, "SUBTRACTED_ROWS", subtraction_threshold)
        return [
            array.tobytes()
            for array in deep_trees._grow_branch(bins, cells, edges, config, 1)
        ]

    monkeypatch.setattr(deep_trees, "_level_splits", spy_level_splits)
    assert grow_tree(100) == grow_tree(len(cells))
    assert row_counts[0] < row_counts[1] / 3
