"""Compare each least-squares job with a NumPy fit on the reference SQL feature tables."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import fit_reference_least_squares, root_mean_square, run_sql
from tillcast.plans.lag_features import (
    MODEL_INPUTS,
    lag_scoring_features,
    lag_training_features,
)
from tillcast.plans.lag_features_sql import LAG_SCORING_FEATURES, LAG_TRAINING_FEATURES
from tillcast.plans.simple_models_sql import DEMAND_PANEL
from tillcast.streaming.scoring import stream_request_scoring
from tillcast.timeline import LAGS

UNIT_LAGS = [f"item_cnt_day_lag_{lag}" for lag in LAGS]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(sql, data_dir) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def assert_exact_forecast(result, training: pd.DataFrame, scoring: pd.DataFrame):
    model = fit_reference_least_squares(
        training[training.split == "train"], MODEL_INPUTS, "label"
    )
    forecast = result.toArrow().to_pandas().sort_values("id")
    scoring = scoring.sort_values("id")
    assert list(forecast.id) == list(scoring.id)
    expected = np.expm1(model(scoring).clip(0, np.log(21)))
    assert forecast.item_cnt_month.to_numpy() == pytest.approx(expected, abs=1e-4)
    for split, rows in training.groupby("split"):
        [rmse] = forecast[f"{split}_rmse"].unique()
        assert rmse == pytest.approx(
            root_mean_square(model(rows) - rows.label), rel=1e-7
        )


@pytest.fixture
def log_panel(data_dir):
    panel = run_sql_to_pandas(DEMAND_PANEL, data_dir)
    return panel.assign(**np.log1p(panel[["item_cnt_day", *UNIT_LAGS]]))


def reference_forecast(data_dir, model, blocks) -> dict[tuple[int, int], float]:
    sales = pd.read_parquet(f"{data_dir}/daily_sales.parquet").query(
        "date_block_num < 34"
    )
    units = sales.groupby(["shop_id", "item_id", "date_block_num"]).item_cnt_day.sum()
    log_demand = np.log1p(units.clip(0, 20)).to_dict()
    requests = pd.read_parquet(f"{data_dir}/forecast_requests.parquet")
    pairs = list(zip(requests.shop_id, requests.item_id))
    forecast = {}
    for block in blocks:
        lags = [
            [log_demand.get((*pair, block - lag), 0) for lag in LAGS] for pair in pairs
        ]
        predictions = model(pd.DataFrame(lags, columns=UNIT_LAGS)).clip(0, np.log(21))
        for request_id, pair, prediction in zip(requests.id, pairs, predictions):
            log_demand[*pair, block] = prediction
            forecast[request_id, block] = np.expm1(prediction)
    return forecast


def test_stream_scoring_uses_model_fitted_on_training_months(
    spark, data_dir, log_panel
):
    model = fit_reference_least_squares(
        log_panel.query("date_block_num < 33"), UNIT_LAGS, "item_cnt_day"
    )
    rows = stream_request_scoring(spark, data_dir).collect()
    forecast = {(row.id, 34): row.item_cnt_month for row in rows}
    assert forecast == pytest.approx(reference_forecast(data_dir, model, [34]))
