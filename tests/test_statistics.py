"""Tests for quantiles, imputation and profiling, with NumPy as the reference."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tillcast.operators.impute import fill_group_median, fill_mean, fill_median
from tillcast.operators.profile import (
    compute_box_stats,
    describe,
    compute_joint_histograms,
)
from tillcast.operators.quantiles import Distribution, unpivot_values
from tillcast.sources.tables import create_report_table


def test_weighted_quantiles_match_numpy(spark, either_size):
    rng = np.random.default_rng(5)
    rows = [
        (
            group,
            float(rng.choice([0.0, round(rng.normal(), 2)])),
            int(rng.integers(0, 5)),
        )
        for group, size in enumerate([900, 3, 50, 8])
        for _ in range(size)
    ]
    edge_case_rows = [(0, None, 7), (4, 2.5, 1), (5, None, 1), (6, 1.0, 0)]
    df = create_report_table(
        spark, rows + edge_case_rows, "part int, amount double, copies int"
    )
    values = unpivot_values(df, ["amount"], ["part"], weights={"amount": "copies"})
    probabilities = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "greatest": 1.0}
    actual = collect_sorted_rows(
        Distribution(values, ["part"]).quantiles(probabilities)
    )

    assert [row[0] for row in actual] == [0, 1, 2, 3, 4]
    for group, _, count, *quantiles in actual:
        non_null_rows = [
            row[1:]
            for row in rows + edge_case_rows
            if row[0] == group and row[1] is not None
        ]
        observations = np.repeat(*zip(*non_null_rows))
        assert count == len(observations)
        assert quantiles == pytest.approx(
            np.quantile(observations, list(probabilities.values()))
        )


def test_fill_median_interpolates_for_even_count(spark):
    rows = [(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)]
    filled = fill_median(
        create_report_table(spark, rows, "some double, none double"), ["some", "none"]
    )
    assert collect_sorted_rows(filled) == [
        (value, None) for value in (1, 2, 2.5, 3, 10)
    ]


def test_all_null_group_stays_null_until_mean_imputation(spark):
    rows = [(1, 1), (1, 2), (1, None), (2, 9), (3, None)]
    df = create_report_table(spark, rows, "shop int, units int")
    group_filled = fill_group_median(df, ["units"], ["shop"])
    assert collect_sorted_rows(group_filled) == [
        (1, 1),
        (1, 1.5),
        (1, 2),
        (2, 9),
        (3, None),
    ]
    assert collect_sorted_rows(fill_mean(group_filled, ["units"]))[-1] == (3, 13.5 / 4)


def test_describe_is_accurate_for_large_ids_and_reports_empty_columns(spark):
    ids = [2**50 + offset for offset in (0, 1, 2, 7)]
    rows = [(value, None, 3.0 if value == ids[0] else None) for value in ids]
    df = create_report_table(spark, rows, "id bigint, missing double, single double")
    id_row, missing_row, single_row = collect_sorted_rows(describe(df, df.columns))
    assert id_row[1:3] == (4, 2**50 + 2.5)
    assert id_row[3] == pytest.approx(np.std([0, 1, 2, 7], ddof=1))
    assert missing_row == ("missing", 0, *[None] * 7)
    assert single_row == ("single", 1, 3.0, None, *[3.0] * 5)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_report_table(spark, zip([-9, 2, 2, 3, 3, 4, 4, 7, 8]), "units bigint")
    assert collect_sorted_rows(compute_box_stats(df, "units")) == [
        (9, 2, 3, 4, 2, 7, 2)
    ]


def test_histograms_include_marginals_and_put_maximum_in_last_bin(spark):
    df = create_report_table(
        spark, [(0, 5.0), (4, 5.0), (10, 5.0), (10, 5.0)], "x int, flat double"
    )
    counts = collect_sorted_rows(
        compute_joint_histograms(df, "x", ["flat"], bins=5),
        "x_bin",
        "y_bin",
        "cell_count",
    )
    counts_by_x_bin = {0: 4, 1: 1, 3: 1, 5: 2}
    assert counts == [
        (x_bin, y_bin, count)
        for x_bin, count in counts_by_x_bin.items()
        for y_bin in (0, 1)
    ]
