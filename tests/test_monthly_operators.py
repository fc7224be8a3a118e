"""Tests for error-prone semantics of the monthly operators, using eight sample sales."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.datasets import SAMPLE_SALES
from tillcast.operators.dimensions import (
    denormalize,
    filter_to_forecast_scope,
    aggregate_catalogue_sales,
)
from tillcast.operators.encodings import (
    build_vocabulary,
    encode_names,
    encode_periods,
    aggregate_by_item_and_shop,
    with_pair_target_mean,
    with_target_means,
)
from tillcast.operators.monthly import as_monthly_sales, as_monthly_stats, sum_sales
from tillcast.operators.screening import has_positive_totals, is_within_limits, verdict
from tillcast.operators.windows import (
    get_latest_rows,
    with_next_value,
    with_recent_demand,
)
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.tables import create_report_table


@pytest.fixture
def table(spark):
    return lambda name, rows: create_report_table(spark, rows, schema_ddl(name))


@pytest.fixture
def sales(table):
    return table("daily_sales", SAMPLE_SALES)


@pytest.fixture
def monthly(sales):
    return as_monthly_stats(sum_sales(sales))


def series(df, column):
    """Return the column's values for shop 0 and item 0, ordered by month."""
    rows = collect_sorted_rows(
        df.where("shop_id = 0 AND item_id = 0"), "date_block_num", column
    )
    return [value for _, value in rows]


def test_monthly_sales_use_unweighted_mean_price(sales):
    monthly = as_monthly_sales(sum_sales(sales))
    assert series(monthly, "item_cnt_day") == [3, 4, 8]
    assert series(monthly, "item_price") == [110, 90, 82.5]


def test_monthly_stats_use_summed_price(monthly):
    assert series(monthly, "item_price") == [220, 90, 165]
    assert series(monthly, "transactions") == [2, 1, 2]


def test_encodings_average_daily_rows_not_months(sales, table):
    products = table("products", [(0, "b", 0), (1, "B", 0)])
    encodings = encode_periods(aggregate_by_item_and_shop(sales), products)
    [category_row] = collect_sorted_rows(
        encodings.where("key_name = 'item_category_id' AND date_block_num = 0")
    )
    assert category_row[3:] == pytest.approx((90, 28, 28 / 3))


def test_forecast_scope_filters_shop_and_item_independently(sales, table, either_size):
    requests = table("forecast_requests", [(0, 0, 0), (1, 9, 1), (2, 0, 0)])
    shop_0_sales = [row for row in SAMPLE_SALES if row[2] == 0]
    assert (
        collect_sorted_rows(filter_to_forecast_scope(sales, requests)) == shop_0_sales
    )


def test_totals_exclude_items_missing_from_catalogue(sales, table, either_size):
    totals = aggregate_catalogue_sales(sales, table("products", [(1, "B", 5)]))
    actual = collect_sorted_rows(totals, "item_id", "item_category_id", "units")
    assert actual == [(1, 5, -1), (1, 5, 2), (1, 5, 25)]


def test_denormalize_preserves_rows_with_unmatched_keys(sales, table):
    products = table("products", [(1, "B", 5)])
    shops = table("shops", [(0, "n")])
    denormalized_df = denormalize(sales, products, table("item_categories", []), shops)
    assert set(
        collect_sorted_rows(
            denormalized_df, "item_name", "item_category_name", "shop_name"
        )
    ) == {
        (None, None, "n"),
        ("B", None, "n"),
        ("B", None, None),
    }
    assert denormalized_df.count() == len(SAMPLE_SALES)


def test_screening_drops_negative_totals_and_outliers(monthly):
    is_valid = has_positive_totals() & is_within_limits()
    screened_df = monthly.select(
        "item_cnt", verdict().alias("verdict"), is_valid.alias("kept")
    )
    assert collect_sorted_rows(screened_df.where("NOT kept OR verdict != 'kept'")) == [
        (-1, "units_not_positive", False),
        (25, "units_outlier", False),
    ]


def test_windows_are_row_based_and_skip_missing_months(monthly):
    features = with_recent_demand(with_next_value(monthly, "item_cnt", "label"))
    assert series(features, "label") == [4, 8, None]
    assert series(features, "item_cnt_shifted1") == [0, 3, 4]
    assert series(features, "item_cnt_min") == [3, 3, 3]
    assert series(features, "item_cnt_mean") == [3, 3.5, 5]
    assert series(features, "item_cnt_std") == pytest.approx(
        [0, math.sqrt(0.5), math.sqrt(7)]
    )
    assert series(features, "item_trend") == [0.75, 0.25, 0.25]


def test_get_latest_rows_selects_highest_block_per_pair(monthly):
    latest_rows = collect_sorted_rows(
        get_latest_rows(monthly), "shop_id", "item_id", "date_block_num"
    )
    assert latest_rows == [(0, 0, 3), (0, 1, 1), (1, 1, 2)]


def test_target_means_ignore_validation_labels(spark):
    df = create_report_table(
        spark,
        [(1, 1, 2, True), (1, 1, 4, True), (1, 1, 100, False), (2, 1, 100, False)],
        "shop_id bigint, item_id bigint, label int, train boolean",
    )
    encoded_df = with_target_means(
        df, df.where("train"), "label", {"shop_mean": ["shop_id"]}
    )
    encoded_df = with_pair_target_mean(encoded_df, "label", F.col("train"), "pair_mean")
    means = collect_sorted_rows(encoded_df, "shop_id", "shop_mean", "pair_mean")
    assert means == [(1, 3, 3), (1, 3, 3), (1, 3, 3), (2, None, None)]


def test_label_encoding_uses_code_point_order_across_tables(spark, either_size):
    fullwidth_letter = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
    emoji = "\N{WRAPPED PRESENT}"
    first_df = create_report_table(
        spark, [(1, "b"), (2, "B"), (3, emoji), (4, "b")], "id int, title string"
    )
    second_df = create_report_table(
        spark, [("",), (fullwidth_letter,), ("B",)], "title string"
    )
    vocabulary = build_vocabulary([first_df, second_df], ["title"])
    sorted_names = ["", "B", "b", fullwidth_letter, emoji]
    assert collect_sorted_rows(vocabulary, "code", "name") == list(
        enumerate(sorted_names)
    )
    assert collect_sorted_rows(encode_names(first_df, vocabulary, ["title"])) == [
        (1, 2),
        (2, 1),
        (3, 4),
        (4, 2),
    ]
