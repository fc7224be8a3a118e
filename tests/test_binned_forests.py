"""Tests for histogram-based random forests, used for tables too large for MLlib."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.planted import INPUTS, reference_tree_predictions, collect_predictions
from tillcast.models import growth
from tillcast.models.binned import BINS, compute_bin_edges
from tillcast.models.fitted import TreeModel
from tillcast.models.forest import Forest
from tillcast.models.nodes import TreeNode
from tillcast.models.presets import RandomForest
from tillcast.models.registry import ModelStore
from tillcast.models.training import fit_model, compute_split_rmse
from tillcast.models.training_set import TrainingSet


def test_fits_large_table_without_assembling_feature_vectors(spark, without_vectors):
    df = spark.range(260_000).selectExpr(
        "id", "'train' AS split", "id % 7 AS a", "a AS label"
    )
    model = fit_model(RandomForest(trees=2, max_depth=3), df, ["a"])
    assert compute_split_rmse(model, df).train_rmse == 0


@pytest.mark.parametrize("cells", [growth.CELLS_PER_PASS, 2 * len(INPUTS) * BINS])
def test_splits_match_exhaustive_search(planted, always_binned, monkeypatch, cells):
    monkeypatch.setattr(growth, "CELLS_PER_PASS", cells)
    with TrainingSet(planted, INPUTS) as data:
        roots = growth.grow_trees(
            data.binned(), [growth.TreeConfig(0, 0, 4, least_rows=30)]
        )
        model = TreeModel(INPUTS, [Forest.of(roots, data.binned().edges)], [1.0])
    train_pdf = model.predict(planted.where("split = 'train'")).toArrow().to_pandas()
    assert list(train_pdf.prediction) == pytest.approx(
        reference_tree_predictions(train_pdf, 4, least_rows=30)
    )


def test_forest_depends_only_on_training_rows_and_round_trips_through_store(
    spark, planted, always_binned, tmp_path
):
    settings = RandomForest(trees=5, max_depth=4)
    model = fit_model(settings, planted, INPUTS)
    assert compute_split_rmse(model, planted).validation_rmse < 0.5
    assert len({tree.tobytes() for tree in model.ensembles[0].trees}) == 5
    corrupted_df = planted.selectExpr(
        "* EXCEPT (label)", "if(split = 'train', label, 1e6) AS label"
    )
    store = ModelStore(spark, str(tmp_path), settings)
    store.save(fit_model(settings, corrupted_df.repartition(5), INPUTS))
    assert collect_predictions(
        store.load_newest().model, planted
    ) == collect_predictions(model, planted)


def test_forest_fitted_on_single_row_predicts_its_label(planted, always_binned):
    single_row_df = planted.where("id = 1")
    model = fit_model(RandomForest(trees=20), single_row_df, INPUTS)
    [(label, prediction)] = collect_sorted_rows(
        model.predict(single_row_df), "label", "prediction"
    )
    assert prediction == pytest.approx(label)


def test_bootstrap_weights_average_one_and_are_uncorrelated_across_trees():
    hashes = np.arange(200_000, dtype=np.uint64)
    first, second = (
        growth.TreeConfig(0, i, 1, bootstrap=True).sample(hashes)[1] for i in (0, 1)
    )
    assert [first.mean(), first.var()] == pytest.approx([1, 1], abs=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_binning_is_exact_for_low_cardinality_and_equal_frequency_otherwise():
    assert list(compute_bin_edges(np.array([0.0] * 999 + [1, 5, np.nan]))) == [0.5, 3]
    values = np.arange(BINS * 100.0) ** 2
    assert (
        list(np.bincount(np.searchsorted(compute_bin_edges(values), values)))
        == [100] * BINS
    )


def test_feature_importances_are_normalized_error_reductions(planted, always_binned):
    """``step`` explains a variance of 4, and ``slope`` a variance of 0.75."""
    importances = fit_model(
        RandomForest(trees=5, max_depth=3), planted, INPUTS
    ).importances()
    assert importances == pytest.approx([4 / 4.75, 0.75 / 4.75, 0, 0], abs=0.04)
    assert sum(importances) == pytest.approx(1) and importances[-1] == 0


def test_scoring_preserves_rows_without_assembling_feature_vectors(
    planted, always_binned, capsys
):
    scored = fit_model(RandomForest(trees=2, max_depth=2), planted, INPUTS).predict(
        planted
    )
    scored.explain()
    assert "array(" not in capsys.readouterr().out
    assert collect_sorted_rows(scored, "id", "label") == collect_sorted_rows(
        planted, "id", "label"
    )


@pytest.mark.parametrize("frequent, first_edge", [(0, 0.5), (99, 68.5)])
def test_frequent_value_occupies_only_one_bin(frequent, first_edge):
    values = np.append(np.full(100_000, frequent), np.arange(100.0))
    assert list(compute_bin_edges(values)) == list(first_edge + np.arange(BINS - 1))


def make_stump_model(features: list[str], edges: list[float]) -> TreeModel:
    """Build a model that adds a feature's 1-based index for each bin edge its value exceeds."""
    roots = [
        TreeNode(
            2,
            1.0,
            (TreeNode(1), TreeNode(1, value=i + 1.0)),
            input_no=i,
            last_bin=last_bin,
        )
        for i in range(len(features))
        for last_bin in range(len(edges))
    ]
    return TreeModel(
        features, [Forest.of(roots, [np.array(edges)] * len(features))], [1.0]
    )


def test_scoring_packs_eight_features_per_column(spark):
    features = {f"x{i}": f"(id * {i + 1}) % 40 - 5 AS x{i}" for i in range(9)}
    edges = list(np.arange(BINS - 1) - 2.0)
    scored = make_stump_model(list(features), edges).predict(
        spark.range(50).selectExpr(*features.values())
    )
    for *values, prediction in scored.collect():
        assert prediction == np.searchsorted(edges, values) @ np.arange(1, 10)
    plan_node = scored._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "ArrowEvalPython":
        plan_node = plan_node.child()
    assert plan_node.udfs().head().children().size() == 2


@pytest.mark.parametrize("edges", [[-2.5, -1.0], [-1.0, 0.0, 0.1 + 0.2], [1e-7, 1e22]])
def test_scoring_is_exact_at_thresholds_and_treats_null_as_zero(spark, edges):
    values = [
        None,
        np.nan,
        np.inf,
        -np.inf,
        -0.0,
        *edges,
        *np.nextafter(edges, np.inf).tolist(),
    ]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    predictions = [
        row.prediction for row in make_stump_model(["x"], edges).predict(df).collect()
    ]
    assert predictions == list(
        np.searchsorted(edges, [value or 0.0 for value in values])
    )
