"""Additive aggregates of daily sales.

Every job builds on these. The four totals support map-side aggregation, so high-volume shops and
items are reduced before the shuffle. They can also be rolled up to coarser keys or merged across
batches. Means are derived from them as a final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, CELL_KEYS, ITEM, PRICE, SHOP, UNITS

TOTALS = ["units", "records", "price_sum", "price_count"]
TOTALS_SCHEMA = "units bigint, records bigint, price_sum double, price_count bigint"
CELL_SCHEMA = f"{BLOCK} int, {SHOP} bigint, {ITEM} bigint"
MONTH_STATS = [PRICE, "mean_item_price", "item_cnt", "mean_item_cnt", "transactions"]


def sum_sales(sales: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Aggregate daily sales into ``TOTALS`` by ``keys``. Also supports streaming DataFrames."""
    return sales.groupBy(*keys).agg(
        F.sum(UNITS).alias("units"),
        F.count("*").alias("records"),
        F.coalesce(F.sum(PRICE), F.lit(0.0)).alias("price_sum"),
        F.count(PRICE).alias("price_count"),
    )


def roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``TOTALS`` to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in TOTALS)
    )


def aggregate_monthly_units(sales: DataFrame) -> DataFrame:
    """Sum units for each month, shop and item that has a sales record."""
    return sales.groupBy(CELL_KEYS).agg(F.sum(UNITS).alias(UNITS))


def mean_price() -> Column:
    """Derive the unweighted mean of non-null daily prices from totals; null if there are none."""
    return F.try_divide("price_sum", "price_count")


def mean_units() -> Column:
    """Derive the mean units per daily record from totals."""
    return F.col("units") / F.col("records")


def as_monthly_sales(totals: DataFrame) -> DataFrame:
    """Convert totals to units, mean price and record count."""
    measures = {
        UNITS: F.col("units"),
        PRICE: mean_price(),
        "transactions": F.col("records"),
    }
    return totals.withColumns(measures).drop(*TOTALS)


def as_monthly_stats(totals: DataFrame) -> DataFrame:
    """Convert totals to sums and means. ``item_price`` is the *sum* of the daily prices here."""
    measures = {
        PRICE: F.col("price_sum"),
        "mean_item_price": mean_price(),
        "item_cnt": F.col("units"),
        "mean_item_cnt": mean_units(),
        "transactions": F.col("records"),
    }
    return totals.withColumns(measures).drop(*TOTALS)


def as_encodings(totals: DataFrame, prefix: str = "") -> DataFrame:
    """Convert totals to mean price, total units and mean units per daily record."""
    measures = {
        f"{prefix}avg_{PRICE}": mean_price(),
        f"{prefix}sum_{UNITS}": F.col("units"),
        f"{prefix}avg_{UNITS}": mean_units(),
    }
    return totals.withColumns(measures).drop(*TOTALS)
