"""Tests that a panel nested by item contains the same rows as the flat table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillcast.functions.demand import rmse
from tillcast.models.least_squares import fit_least_squares, linear_rmse
from tillcast.operators import grid, panel
from tillcast.operators.panel import Panel
from tillcast.plans.lag_features import lag_training_features


def collect_sorted_cells(df) -> list[tuple]:
    return [
        tuple(row)
        for row in df.orderBy("date_block_num", "shop_id", "item_id").collect()
    ]


@pytest.fixture
def gappy_grid(spark, monkeypatch):
    """Return a grid with several shop groups and missing months for every shop and item."""
    monkeypatch.setattr(grid, "SHOPS_PER_GROUP", 2)
    key_exprs = [
        "int(id DIV 35) AS date_block_num",
        "id % 5 AS shop_id",
        "id % 7 AS item_id",
    ]
    cells = spark.range(210).selectExpr(*key_exprs, "id % 11 - 1 AS units")
    cells = cells.where("units < 7 AND (date_block_num + shop_id) % 4 > 0")
    cells = cells.where("(date_block_num + item_id) % 3 > 0")
    price = F.expr("nullif(max(units), 6) / 7 AS item_price")
    return grid.Grid(
        cells,
        cells.groupBy("date_block_num", "item_id").agg(price),
        cells.groupBy("date_block_num", "shop_id").agg(
            F.sum("units").alias("shop_units")
        ),
    )


FILL_VALUES = {"item_price_lag_1": 0.1 + 0.2, "shop_units_lag_2": 5, "units_lag_1": -3}


def test_reloaded_panel_matches_expanded_grid(spark, either_size, gappy_grid, tmp_path):
    panel_args = (1, 2), F.col("date_block_num") > 0, FILL_VALUES
    gappy_grid.nest(*panel_args).save(str(tmp_path))
    loaded_df = Panel.load(spark, str(tmp_path)).rows
    flat_df = gappy_grid.expand(*panel_args)
    assert loaded_df.dtypes == flat_df.dtypes
    assert collect_sorted_cells(loaded_df) == collect_sorted_cells(flat_df)


def test_linear_model_fits_and_evaluates_on_nested_panel(
    either_size, gappy_grid, monkeypatch
):
    monkeypatch.setattr(panel, "ITEMS_AT_ONCE", 3)
    monkeypatch.delattr(Panel, "rows")
    panel_args = (1, 2), F.col("date_block_num") > 0, FILL_VALUES
    nested = gappy_grid.nest(*panel_args)
    flat_df = gappy_grid.expand(*panel_args)
    features = [name for name in flat_df.columns if name != "units"]
    model, expected = (
        fit_least_squares(data, features, "units") for data in (nested, flat_df)
    )
    assert model.weights == pytest.approx(expected.weights, abs=1e-9)
    expected_rmse = (
        expected.predict(flat_df)
        .agg(rmse(F.col("prediction"), F.col("units")))
        .first()[0]
    )
    assert linear_rmse(model, nested, "units") == pytest.approx(expected_rmse, rel=1e-9)
    assert (
        linear_rmse(model, nested.where(F.col("date_block_num") > 9), "units") is None
    )
