"""Rules for filtering returns and outliers out of the monthly series."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import PRICE
from tillcast.functions.demand import MAX_UNITS

# A monthly price sum at or above this limit indicates a data entry error.
PRICE_LIMIT = 400_000


def has_positive_totals() -> Column:
    """Return true for months with positive net units and a positive price."""
    return (F.col("item_cnt") > 0) & (F.col(PRICE) > 0)


def is_within_limits(
    max_units: int = MAX_UNITS, price_limit: float = PRICE_LIMIT
) -> Column:
    """Return true for months without net returns, bulk orders or price outliers."""
    return F.col("item_cnt").between(0, max_units) & (F.col(PRICE) < price_limit)


def verdict(max_units: int = MAX_UNITS, price_limit: float = PRICE_LIMIT) -> Column:
    """Return ``kept`` for months that pass both rules, otherwise the first rejection reason."""
    return (
        F.when(F.col("item_cnt") <= 0, "units_not_positive")
        .when(F.col(PRICE) <= 0, "price_not_positive")
        .when(F.col("item_cnt") > max_units, "units_outlier")
        .when(F.col(PRICE) >= price_limit, "price_outlier")
        .otherwise("kept")
    )
