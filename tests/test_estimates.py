"""Tests that the approximate jobs stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillcast.operators.sketches import estimate_grid_size
from tillcast.plans.exploration import approx_grid_size, approx_monthly_quartiles
from tillcast.plans.records import approx_item_price_fill


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sales(data_dir):
    return pd.read_parquet(f"{data_dir}/daily_sales.parquet")


def assert_near_rank(values, estimate, probability):
    tolerance = 0.01 * len(values) + 1
    assert (values < estimate).sum() <= probability * len(values) + tolerance
    assert (values <= estimate).sum() >= probability * len(values) - tolerance


def test_monthly_quartile_rank_error_is_within_one_percent(spark, data_dir, sales):
    rows = approx_monthly_quartiles(spark, data_dir).collect()
    assert len(rows) == 2 * sales.date_block_num.nunique()
    for block, column, count, minimum, *quartiles, maximum in rows:
        values = sales[sales.date_block_num == block][column].dropna()
        assert (count, minimum, maximum) == (len(values), values.min(), values.max())
        assert quartiles == sorted(quartiles)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(values, estimate, probability)


def test_missing_prices_are_imputed_with_approximate_item_median(spark, data_dir):
    result = approx_item_price_fill(spark, data_dir)
    assert_matches_sql(result.drop("filled_price"), "FROM daily_sales", data_dir)
    for _, rows in result.toArrow().to_pandas().groupby("item_id"):
        has_price = rows.item_price.notna()
        assert rows.filled_price[has_price].equals(rows.item_price[has_price])
        imputed_prices = rows.filled_price[~has_price].unique()
        assert len(imputed_prices) <= 1
        if not has_price.any():
            assert np.isnan(imputed_prices[0])
        elif len(imputed_prices):
            assert imputed_prices[0] in set(rows.item_price)
            assert_near_rank(rows.item_price[has_price], imputed_prices[0], 0.5)


def test_grid_size_is_within_five_percent(spark, data_dir, sales):
    rows = approx_grid_size(spark, data_dir).collect()
    assert len(rows) == sales.date_block_num.nunique()
    for block, row_count, *estimates, grid_cells in rows:
        monthly, cumulative = (
            sales[sales.date_block_num == block],
            sales[sales.date_block_num <= block],
        )
        pair_counts = (
            len(pdf.drop_duplicates(["shop_id", "item_id"]))
            for pdf in (monthly, cumulative)
        )
        exact_counts = [
            monthly.shop_id.nunique(),
            monthly.item_id.nunique(),
            *pair_counts,
        ]
        assert row_count == len(monthly)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
        assert grid_cells == estimates[0] * estimates[1]


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    sales = spark.range(0, 60_000, 1, 1).selectExpr(
        "int(id % 2) AS date_block_num", "id % 50 AS shop_id", "id AS item_id"
    )
    duplicated_df = (
        sales.union(sales).repartition(5).sortWithinPartitions(F.desc("item_id"))
    )
    expected, actual = (
        estimate_grid_size(df).drop("row_count") for df in (sales, duplicated_df)
    )
    assert collect_sorted_rows(expected) == collect_sorted_rows(actual)
