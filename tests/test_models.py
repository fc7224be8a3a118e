"""Tests for the models, using small synthetic datasets with a known signal."""

import dataclasses

import numpy as np
import pytest

from tests.comparing import fit_reference_least_squares, collect_sorted_rows
from tillcast.models import boosting, training_set
from tillcast.models.presets import (
    BoostedTrees,
    ExtraTrees,
    LeastSquares,
    RandomForest,
    get_preset,
)
from tillcast.models.registry import ModelStore, RunLog
from tillcast.models.training import SplitRmse, fit_model, compute_split_rmse
from tillcast.models.trees import Tree, TreeNode
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_report_table

INPUTS = ["step", "slope", "noise", "blank"]
SHORT_BOOSTING = BoostedTrees(rounds=4, max_depth=2, min_child_weight=20)
BUILT_IN_BOOSTING = dataclasses.replace(SHORT_BOOSTING, from_mean=False)
TREE_MODELS = [
    RandomForest(trees=5),
    ExtraTrees(trees=5),
    SHORT_BOOSTING,
    BUILT_IN_BOOSTING,
]
STUMPS = BoostedTrees(
    rounds=1, max_depth=1, min_child_weight=1, subsample=1, colsample=1
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return data whose label (std ~2.2) jumps by 4 at ``step`` 5 and rises with ``slope``."""
    rng = np.random.default_rng(2)
    records = []
    for row_id in range(900):
        step, slope = int(rng.integers(10)), rng.random()
        label = 4.0 * (step >= 5) + 3 * slope + rng.normal(scale=0.3)
        split = "validation" if row_id % 3 == 0 else "train"
        records.append((row_id, split, step, slope, rng.random(), None, label))
    schema = "id int, split string, step int, slope double, noise double, blank int, label double"
    return materialize(create_report_table(spark, records, schema).coalesce(1))


@pytest.fixture(scope="module")
def four_rows(spark):
    """Return data where splitting on ``a`` reduces total squared error by 100, and ``b`` by 1."""
    records = [("train", a, b, 10.0 * a + b) for a in (0, 1) for b in (0, 1)]
    return create_report_table(
        spark, records, "split string, a int, b int, label double"
    )


def stump_predictions(df, **overrides) -> list[float]:
    model = fit_model(dataclasses.replace(STUMPS, **overrides), df, ["a", "b"])
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            model.predict(df), "label", "prediction"
        )
    ]


@pytest.fixture
def grown_trees(monkeypatch):
    """Record every tree that MLlib trains during boosting."""
    trees, original_grow = [], BoostedTrees.grow

    def spy_grow(*args):
        trees.append(tree := original_grow(*args))
        return tree

    monkeypatch.setattr(BoostedTrees, "grow", spy_grow)
    return trees


@pytest.mark.parametrize(
    "settings", [*TREE_MODELS, LeastSquares()], ids=lambda model: model.name
)
def test_models_learn_from_training_split_only(rows, settings):
    model = fit_model(settings, rows, INPUTS)
    assert compute_split_rmse(model, rows).validation_rmse < 1.1
    corrupted_df = rows.selectExpr(
        "* EXCEPT (label)", "if(split = 'train', label, 1e6) AS label"
    )
    refitted = fit_model(settings, corrupted_df, INPUTS)
    first, second = (
        collect_sorted_rows(fitted.predict(rows), "id", "prediction")
        for fitted in (model, refitted)
    )
    assert np.allclose(first, second)


@pytest.mark.parametrize("settings", TREE_MODELS, ids=lambda model: model.name)
def test_seeded_fit_is_independent_of_input_partitioning(rows, settings, monkeypatch):
    monkeypatch.setattr(training_set, "SMALL_PARTITION_ROWS", 200)
    settings = dataclasses.replace(settings, max_depth=3)
    repartitioned_dfs = (
        rows.repartition(2),
        rows.repartition(7).sortWithinPartitions("noise"),
    )
    first, second = (
        fit_model(settings, df, INPUTS).predict(rows) for df in repartitioned_dfs
    )
    assert np.allclose(
        collect_sorted_rows(first, "id", "prediction"),
        collect_sorted_rows(second, "id", "prediction"),
    )


@pytest.mark.parametrize(
    "count, shallow, deep",
    [(1, 1, 1), (125_000, 4, 2), (1_250_000, 8, 5), (10**9, 4000, 4000)],
)
def test_deep_trees_use_fewer_partitions_only_on_small_tables(count, shallow, deep):
    assert training_set.partition_count(count) == shallow
    assert training_set.partition_count(count, deep=True) == deep


def test_feature_vectors_are_reused_when_partitioning_matches(rows):
    with training_set.TrainingSet(rows, INPUTS) as data:
        assert data.vectors() is data.vectors(deep=True)


def test_extra_trees_are_all_distinct(rows):
    forests = fit_model(ExtraTrees(trees=7, max_depth=5), rows, INPUTS).ensembles
    trees = [tree for forest in forests for tree in forest.trees]
    assert (
        len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) == len(trees) == 7
    )


@pytest.mark.parametrize("count", [2_000, 200_000])
def test_min_leaf_size_does_not_grow_with_row_count(spark, count):
    """Exactly one row has both flags set, and it is the only row with a nonzero label."""
    flags = [f"int(id = 0 OR id % 2 = {parity}) AS flag{parity}" for parity in (0, 1)]
    df = spark.range(count).selectExpr(
        "id", "'train' AS split", *flags, "int(id = 0) AS label"
    )
    [forest] = fit_model(ExtraTrees(trees=1), df, ["flag0", "flag1"] * 15).ensembles
    assert not Tree.of(forest).root.allows(least_rows=2)


def test_first_boosting_round_adds_scaled_tree_to_mean(four_rows):
    assert stump_predictions(four_rows) == pytest.approx(
        [5.5 - 0.3 * 5] * 2 + [5.5 + 0.3 * 5] * 2
    )
    two_round_offset = 0.3 * 5 + 0.3 * 3.5
    expected = [5.5 - two_round_offset] * 2 + [5.5 + two_round_offset] * 2
    assert stump_predictions(four_rows, rounds=2) == pytest.approx(expected)


def test_built_in_boosting_applies_shrinkage_after_first_tree(four_rows):
    predictions = stump_predictions(four_rows, rounds=2, from_mean=False)
    assert predictions == pytest.approx([0.35, 0.65, 10.35, 10.65])


def test_least_squares_is_exact_with_large_ids_and_collinear_features(rows):
    df = rows.selectExpr(
        "*", f"id + {2**50} AS item", "2 * slope - step AS twin", "1 AS fixed"
    )
    model = fit_model(LeastSquares(), df, [*INPUTS, "item", "twin", "fixed"])
    scored = model.predict(df).toArrow().to_pandas()
    train = scored[scored.split == "train"]
    reference_model = fit_reference_least_squares(
        train, ["step", "slope", "noise", "id"], "label"
    )
    assert scored.prediction.to_numpy() == pytest.approx(
        reference_model(scored), abs=1e-6
    )


@pytest.mark.parametrize("settings", [LeastSquares(), RandomForest()])
def test_fit_raises_on_empty_training_split(rows, settings):
    with pytest.raises(ValueError, match="train split"):
        fit_model(settings, rows.where("split = 'validation'"), INPUTS)


def test_config_overrides_only_specified_settings():
    config = {"random_forest": {"max_depth": 4}, "boosted_trees": {"gamma": 2.0}}
    assert get_preset("random_forest", config) == RandomForest(
        trees=50, max_depth=4, seed=0
    )
    assert get_preset("extra_trees", config) == ExtraTrees()
    with pytest.raises(ValueError, match="no setting 'depth'"):
        get_preset("linear", {"random_forest": {"depth": 4}})


def test_unknown_model_error_lists_valid_names():
    with pytest.raises(
        ValueError, match="random_forest, extra_trees, boosted_trees, linear"
    ):
        get_preset("crystal_ball")


def test_pruning_removes_low_gain_splits_and_their_subtrees():
    low_gain_node = TreeNode(
        6, 1.0, (TreeNode(1), TreeNode(5, 50.0, (TreeNode(2), TreeNode(3))))
    )
    tree = TreeNode(14, 9.0, (low_gain_node, TreeNode(8)))
    assert tree.pruned(gamma=1) == tree
    assert tree.pruned(gamma=2) == TreeNode(14, 9.0, (TreeNode(6, 1.0), TreeNode(8)))
    assert tree.pruned(gamma=10) == TreeNode(14, 9.0)


@pytest.mark.parametrize(
    "gamma, expected",
    [(0.9, [0, 1, 10, 11]), (1.1, [0.5, 0.5, 10.5, 10.5]), (101, [5.5] * 4)],
)
def test_gamma_is_minimum_reduction_in_total_squared_error(four_rows, gamma, expected):
    predictions = stump_predictions(four_rows, rounds=2, learning_rate=1.0, gamma=gamma)
    assert predictions == pytest.approx(expected)


@pytest.mark.parametrize(
    "settings",
    [ExtraTrees(trees=4, max_depth=3), dataclasses.replace(SHORT_BOOSTING, gamma=30.0)],
)
def test_merged_and_pruned_ensembles_round_trip_through_store(
    spark, rows, tmp_path, settings
):
    store = ModelStore(spark, str(tmp_path), settings)
    saved = store.save(fit_model(settings, rows, INPUTS))
    assert collect_sorted_rows(
        store.load_newest().model.predict(rows)
    ) == collect_sorted_rows(saved.model.predict(rows))


def test_store_restores_latest_version_per_model_name(spark, rows, tmp_path):
    store = ModelStore(spark, str(tmp_path), RandomForest())
    assert store.load_newest() is None
    store.save(fit_model(RandomForest(trees=1, max_depth=1), rows, INPUTS))
    latest = store.save(fit_model(RandomForest(trees=2), rows, INPUTS))
    loaded = store.load_newest()
    assert (latest.version, loaded.version) == (2, 2)
    assert collect_sorted_rows(loaded.model.predict(rows)) == collect_sorted_rows(
        latest.model.predict(rows)
    )
    assert ModelStore(spark, str(tmp_path), LeastSquares()).load_newest() is None


def test_runs_are_recorded_in_order(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.record("trial", RandomForest(), SplitRmse(0.5, 0.75), forecast_path="somewhere")
    log.record("trial", LeastSquares(), SplitRmse(1.0, None))
    assert collect_sorted_rows(
        log.read(), "run_no", "settings", "validation_rmse", "forecast_path"
    ) == [
        (1, '{"trees": 50, "max_depth": 7, "seed": 0}', 0.75, "somewhere"),
        (2, "{}", None, None),
    ]
