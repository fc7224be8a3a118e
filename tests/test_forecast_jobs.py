"""Tests for tree model jobs: metadata tracking and accuracy on held-out months."""

import itertools
import json

import numpy as np
import pandas as pd
import pytest

from tests.comparing import root_mean_square, run_sql
from tillcast.plans.lag_features import MODEL_INPUTS, validate_model_inputs
from tillcast.plans.lag_features_sql import LAG_SCORING_FEATURES, LAG_TRAINING_FEATURES
from tillcast.plans.rolling_features_sql import (
    ROLLING_SCORING_FEATURES,
    ROLLING_TRAINING_FEATURES,
)


def compute_baseline_errors(
    sql: str, label_col: str, data_dir: str
) -> dict[str, float]:
    """Return the RMSE per split of a baseline that always predicts the mean training label."""
    pdf = run_sql(
        f"SELECT split, {label_col} AS label FROM ({sql})", data_dir
    ).to_pandas()
    train_mean = pdf[pdf.split == "train"].label.mean()
    return {
        split: root_mean_square(group.label - train_mean)
        for split, group in pdf.groupby("split")
    }


@pytest.fixture(scope="module")
def lag_output(tmp_path_factory):
    """Return a shared output directory so that tests reuse the same feature checkpoint."""
    return str(tmp_path_factory.mktemp("lag"))


def test_rejects_reordered_model_inputs(spark):
    swapped = [MODEL_INPUTS[1], MODEL_INPUTS[0], *MODEL_INPUTS[2:]]
    with pytest.raises(ValueError, match="Model inputs differ"):
        validate_model_inputs(
            spark.range(1).selectExpr(*(f"0 AS {name}" for name in swapped))
        )
