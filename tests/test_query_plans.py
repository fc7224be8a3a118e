"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tillcast.operators import joins
from tillcast.plans import lag_features, panels, records, rolling_features

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        panels.calendar_unit_lags,
        panels.full_month_panel,
        lag_features.lag_training_features,
        rolling_features.zero_filled_rolling_features,
    ],
)
def test_expanded_grid_is_not_shuffled(spark, sample_dir, explain, job):
    plan = explain(job(spark, sample_dir))
    after_expansion, _ = re.split(
        r"Join \[date_block_num#\d+, shop_group#\d+\]", plan, maxsplit=1
    )
    assert "Exchange" not in after_expansion
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_widest_projection_stays_below_jit_limit_in_any_session(
    spark, either_size, sample_dir, configure, explain
):
    configure(
        {"spark.sql.codegen.maxFields": "100", "spark.sql.adaptive.enabled": "false"}
    )
    generated_code = explain(
        lag_features.lag_training_features(spark, sample_dir), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT
    )


@pytest.mark.parametrize(
    "job",
    [
        lag_features.lag_scoring_features,
        records.sales_denormalized,
    ],
)
def test_hot_key_detection_does_not_recompute_upstream_salted_joins(
    spark, nothing_is_small, awkward_dir, explain, monkeypatch, job
):
    captured_plans = []
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(rows, keys):
        captured_plans.append(explain(rows))
        return original_hot_keys(rows, keys)

    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    job(spark, awkward_dir)
    assert captured_plans and not any("_salt" in plan for plan in captured_plans)


def test_rolling_features_share_one_window(spark, sample_dir, explain):
    plan = explain(rolling_features.rolling_window_features(spark, sample_dir))
    assert plan.count("Window [") == 1


def test_price_imputation_does_not_shuffle_priced_records(spark, sample_dir, explain):
    plan = explain(records.approx_item_price_fill(spark, sample_dir))
    priced_branch, _ = plan.split("FileScan", maxsplit=1)
    assert "Exchange" not in priced_branch
