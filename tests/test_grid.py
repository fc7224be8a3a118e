import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.datasets import SAMPLE_SALES
from tillcast.columns import CELL_KEYS
from tillcast.operators.grid import SHOP_GROUP, SHOPS_PER_GROUP, Grid
from tillcast.operators.monthly import CELL_SCHEMA, aggregate_monthly_units
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.tables import create_report_table


@pytest.fixture
def units(spark):
    return aggregate_monthly_units(
        create_report_table(spark, SAMPLE_SALES, schema_ddl("daily_sales"))
    )


def random_units(shops: int, items: int, cells: int) -> dict[tuple, int]:
    rng = random.Random(3)
    blocks = [0, 1, 2, 4, 5]
    keys = [
        (rng.choice(blocks), rng.randrange(shops) - 5, rng.randrange(items) << 40)
        for _ in range(cells)
    ]
    return {key: rng.randrange(-1, 9) for key in keys}


def make_units_df(spark, units: dict[tuple, int]):
    rows = [(*cell, value) for cell, value in units.items()]
    return create_report_table(spark, rows, f"{CELL_SCHEMA}, units bigint")


def zero_fill_panel(units: dict[tuple, int]) -> dict[tuple, int]:
    panel = {}
    for block in {cell[0] for cell in units}:
        _, shops, items = map(set, zip(*(cell for cell in units if cell[0] == block)))
        panel |= {
            cell: units.get(cell, 0)
            for cell in itertools.product([block], shops, items)
        }
    return panel


def test_lags_distinguish_zero_sales_from_inactivity(units):
    panel = Grid.active(units).expand([1, 2])
    columns = ["item_id", "date_block_num", "item_cnt_day_lag_1", "item_cnt_day_lag_2"]
    assert panel.count() == 10
    assert collect_sorted_rows(panel.where("shop_id = 0"), *columns) == [
        (0, 0, None, None),
        (0, 2, None, 3),
        (0, 3, 4, None),
        (1, 0, None, None),
        (1, 1, 0, None),
        (1, 2, -1, 0),
    ]


def test_gap_free_grid_covers_all_months_and_preserves_total_units(units):
    panel = Grid.gap_free(units, last_block=4).expand()
    assert tuple(panel.agg(F.count("*"), F.sum("item_cnt_day")).first()) == (
        5 * 2 * 2,
        41,
    )


def test_shop_grouping_does_not_change_panel(spark, either_size):
    units = random_units(shops=5 * SHOPS_PER_GROUP, items=40, cells=700)
    expected = zero_fill_panel(units)
    panel = Grid.active(make_units_df(spark, units)).expand(
        [1, 3], F.col("date_block_num") >= 2
    )
    assert panel.select(SHOP_GROUP).distinct().count() > 3
    assert collect_sorted_rows(panel.drop(SHOP_GROUP)) == [
        (
            block,
            *pair,
            value,
            expected.get((block - 1, *pair)),
            expected.get((block - 3, *pair)),
        )
        for (block, *pair), value in sorted(expected.items())
        if block >= 2
    ]


@pytest.fixture
def measured_grid(spark):
    cells = make_units_df(spark, random_units(shops=12, items=20, cells=70))
    return Grid(
        cells,
        cells.groupBy("date_block_num", "item_id").agg(
            F.sum("units").alias("item_units")
        ),
        cells.groupBy("date_block_num", "shop_id").agg(
            F.sum("units").alias("shop_units")
        ),
    )


def test_value_weights_match_expanded_panel_counts(measured_grid):
    block_filter = F.col("date_block_num") >= 2
    weights = Counter()
    for name, value, weight in measured_grid.values(
        ["item_units", "shop_units"], {0: block_filter, 1: block_filter}
    ).collect():
        weights[name, value] += weight if value is not None else 0
    columns = ["item_units", "shop_units", "item_units_lag_1", "shop_units_lag_1"]
    rows = measured_grid.expand([1], block_filter).collect()
    assert weights == Counter(
        (c, row[c]) for row in rows for c in columns if row[c] is not None
    )


def test_request_lags_match_panel_lags_for_same_month(measured_grid):
    panel = measured_grid.expand([1, 3], F.col("date_block_num") == 5)
    lagged_df = measured_grid.lags_for(panel.select(CELL_KEYS), 5, [1, 3])
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        panel, *lagged_df.columns
    )
