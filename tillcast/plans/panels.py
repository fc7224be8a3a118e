"""Monthly shop-item tables for analysis and feature engineering."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import (
    BLOCK,
    CATEGORY,
    CELL_KEYS,
    ITEM,
    SHOP_ITEM_KEYS,
    PRICE,
    SHOP,
    UNITS,
)
from tillcast.functions.calendar import block_calendar
from tillcast.operators.dimensions import (
    aggregate_catalogue_sales,
    aggregate_scoped_sales,
)
from tillcast.operators.encodings import encode_periods, aggregate_by_item_and_shop
from tillcast.operators.grid import SHOP_GROUP, Grid
from tillcast.operators.joins import join_lookup
from tillcast.operators.monthly import (
    MONTH_STATS,
    as_monthly_sales,
    as_monthly_stats,
    aggregate_monthly_units,
    sum_sales,
)
from tillcast.operators.prices import MAX_PRICE, MIN_PRICE, positive_price
from tillcast.operators.windows import monthly_window
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table, read_tables
from tillcast.timeline import FORECAST_BLOCK, LAGS


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all daily sales to units, mean price and record count per month, shop and item."""
    return as_monthly_sales(sum_sales(read_table(spark, data_dir, "daily_sales")))


def monthly_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales of catalogue items to sums, means and record counts per cell."""
    totals = aggregate_catalogue_sales(
        *read_tables(spark, data_dir, "daily_sales", "products")
    )
    return as_monthly_stats(totals).select(*CELL_KEYS, CATEGORY, *MONTH_STATS)


def period_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean price, total units and mean units per item, shop and category."""
    sales, products = read_tables(spark, data_dir, "daily_sales", "products")
    return encode_periods(aggregate_by_item_and_shop(sales), products)


def active_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each month's active shops with its active items, zero-filling pairs without sales."""
    monthly = monthly_sales(spark, data_dir).select(*CELL_KEYS, UNITS, PRICE)
    return Grid.active(monthly).expand().drop(SHOP_GROUP)


def full_month_panel(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Build a dense panel of every shop and item in forecast scope for every historical month."""
    tables = read_tables(
        spark, data_dir, "daily_sales", "products", "forecast_requests"
    )
    monthly = as_monthly_stats(aggregate_scoped_sales(*tables)).drop(CATEGORY)
    panel = Grid.gap_free(monthly, forecast_block - 1).expand()
    return panel.withColumns(block_calendar(F.col(BLOCK))).select(
        *CELL_KEYS, "year", "month", *MONTH_STATS
    )


def calendar_unit_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active cell's units with lags of 1, 2, 3 and 6 months.

    A lag without sales is 0 if both the shop and the item were active that month, otherwise null.
    """
    units = aggregate_monthly_units(read_table(spark, data_dir, "daily_sales"))
    return Grid.active(units).expand(LAGS).drop(SHOP_GROUP)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean units and price range over strictly earlier months for each cell with sales.

    Items and shops are first aggregated to one row per month, so no window partition holds all of
    a shop's cells.
    """
    sales = read_table(spark, data_dir, "daily_sales")
    cells = materialize(
        sales.groupBy(CELL_KEYS).agg(
            F.sum(UNITS).alias("item_cnt"),
            F.min(positive_price()).alias("low"),
            F.max(positive_price()).alias("high"),
        )
    )

    def aggregate_history(key: str, mean_name: str) -> DataFrame:
        window = _prior_months_window([key])
        mean = F.sum(F.sum("item_cnt")).over(window) / F.sum(F.count("*")).over(window)
        return cells.groupBy(key, BLOCK).agg(
            mean.alias(mean_name),
            F.min(F.min("low")).over(window).alias(MIN_PRICE),
            F.max(F.max("high")).over(window).alias(MAX_PRICE),
        )

    features = join_lookup(
        cells.drop("low", "high"), aggregate_history(ITEM, "item_mean"), [ITEM, BLOCK]
    )
    shop_means = aggregate_history(SHOP, "shop_mean").drop(MIN_PRICE, MAX_PRICE)
    features = join_lookup(features, shop_means, [SHOP, BLOCK], base=cells)
    shop_item_mean = (
        F.avg("item_cnt")
        .over(_prior_months_window(SHOP_ITEM_KEYS))
        .alias("shop_item_mean")
    )
    return features.select(
        *CELL_KEYS,
        "item_cnt",
        shop_item_mean,
        "item_mean",
        "shop_mean",
        MIN_PRICE,
        MAX_PRICE
    )


def _prior_months_window(keys: list[str]) -> WindowSpec:
    return monthly_window(keys).rowsBetween(Window.unboundedPreceding, -1)
