"""Tests for histogram-based gradient boosting, used for tables too large for MLlib."""

import dataclasses

import pytest

from tests.comparing import collect_sorted_rows
from tests.planted import INPUTS
from tillcast.models import growth
from tillcast.models.presets import BoostedTrees
from tillcast.models.training import fit_model
from tillcast.models.training_set import TrainingSet
from tillcast.sources.tables import create_report_table

pytestmark = pytest.mark.usefixtures("always_binned")

STUMPS = BoostedTrees(
    rounds=2, max_depth=1, min_child_weight=1, subsample=1, colsample=1
)


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, [2.95, 2.95, 8.05, 8.05]),
        ({"learning_rate": 1.0, "gamma": 0.9}, [0, 1, 10, 11]),
        ({"learning_rate": 1.0, "gamma": 1.1}, [0.5, 0.5, 10.5, 10.5]),
    ],
)
def test_boosting_starts_from_mean_and_applies_shrinkage_and_pruning(
    spark, changes, expected
):
    """Splitting on ``a`` reduces the sum of squared errors by 100, and on ``b`` by 1."""
    records = [("train", a, b, 10.0 * a + b) for a in (0, 1) for b in (0, 1)]
    df = create_report_table(spark, records, "split string, a int, b int, label double")
    model = fit_model(dataclasses.replace(STUMPS, **changes), df, ["a", "b"])
    scored = collect_sorted_rows(model.predict(df), "label", "prediction")
    assert [prediction for _, prediction in scored] == pytest.approx(expected)


def test_first_tree_without_shrinkage_needs_no_feature_vectors(spark):
    records = [("train", a, b, 10.0 * a + b) for a in (0, 1) for b in (0, 1)]
    df = create_report_table(spark, records, "split string, a int, b int, label double")
    model = fit_model(dataclasses.replace(STUMPS, from_mean=False), df, ["a", "b"])
    scored = collect_sorted_rows(model.predict(df), "label", "prediction")
    assert [prediction for _, prediction in scored] == pytest.approx(
        [0.35, 0.65, 10.35, 10.65]
    )


@pytest.mark.parametrize("subsample, first_read", [(0.5, range(250, 350)), (1e-9, [0])])
def test_each_tree_level_scans_only_the_subsample(
    planted, monkeypatch, subsample, first_read
):
    """A boosting round with an empty subsample falls back to all 600 training rows."""
    row_counts = []
    original_histograms = growth._histograms

    def spy_histograms(rows, *args):
        row_counts.append(rows.blocks.map(lambda block: len(block[1])).sum())
        return original_histograms(rows, *args)

    settings = BoostedTrees(max_depth=3, min_child_weight=5, subsample=subsample)
    with TrainingSet(planted, INPUTS) as data:
        [expected] = growth.grow_trees(data.binned(), [settings.recipe(1)])
        monkeypatch.setattr(growth, "_histograms", spy_histograms)
        assert settings.grow(data.binned(), 1) == expected
    assert row_counts[0] in first_read and set(row_counts[1:]) == {row_counts[0] or 600}
