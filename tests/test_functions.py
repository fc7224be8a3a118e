import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tillcast.functions.calendar import block_month, block_of, block_year
from tillcast.functions.demand import clamp_units, log_demand, units_from_log
from tillcast.functions.parsing import (
    parse_day_first_date,
    parse_decimal_number,
    parse_integer,
)
from tillcast.sources.tables import create_report_table


@pytest.fixture
def apply(spark):
    def evaluate(function, data_type, values):
        df = create_report_table(spark, zip(values), f"value {data_type}")
        return [result for (result,) in df.select(function(F.col("value"))).collect()]

    return evaluate


def test_blocks_map_to_years_and_zero_based_months(apply):
    assert apply(block_year, "int", [-1, 0, 11, 12, 34]) == [
        2012,
        2013,
        2013,
        2014,
        2015,
    ]
    assert apply(block_month, "int", [-1, 0, 11, 12, 34]) == [11, 0, 11, 0, 10]
    assert apply(block_of, "date", [date(2012, 12, 31), date(2015, 11, 1), None]) == [
        -1,
        34,
        None,
    ]


def test_clamp_units_preserves_nulls(apply):
    assert apply(clamp_units, "int", [-1, 0, 7, 21, None]) == [0, 0, 7, 20, None]


def test_demand_is_clamped_before_log_transform(apply):
    log_values = apply(log_demand, "int", [-1, 3, 25, None])
    assert log_values == [
        0.0,
        pytest.approx(math.log(4)),
        pytest.approx(math.log(21)),
        None,
    ]


def test_units_from_log_inverts_transform_and_clamps(apply):
    assert apply(units_from_log, "double", [-0.5, math.log(4), 1e6]) == pytest.approx(
        [0, 3, 20]
    )


def test_parse_integer_preserves_64_bit_precision(apply):
    valid = {"2": 2, "-2.0": -2, "007": 7, "9223372036854775807.0": 2**63 - 1}
    invalid = ["", "2.5", "2.00", "+2", " 2", "2\n", "1e3", "9223372036854775808", None]
    parsed = apply(
        lambda text: parse_integer(text, "bigint"), "string", [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_decimal_accepts_only_finite_values_in_plain_notation(apply):
    valid = {"2": 2.0, "-0.25": -0.25}
    invalid = [".5", "5.", "1,5", "1e3", "NaN", "Infinity", "2d", "9" * 400]
    parsed = apply(parse_decimal_number, "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_date_accepts_only_valid_day_first_dates(apply):
    valid = {"02.01.2013": date(2013, 1, 2), "29.02.2016": date(2016, 2, 29)}
    invalid = [
        "29.02.2015",
        "2.1.2013",
        "2013-01-02",
        "00.01.2013",
        "01.13.2013",
        "01.01.0000",
    ]
    parsed = apply(parse_day_first_date, "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]
