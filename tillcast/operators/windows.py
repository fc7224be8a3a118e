"""Window features over monthly series. Offsets are row-based, so missing months are skipped.

A series has at most one row per month, and all features share a single shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, SHOP_ITEM_KEYS


def monthly_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(BLOCK)


def shifted_names(column: str, num_lags: int = 3) -> list[str]:
    return [f"{column}_shifted{lag}" for lag in range(1, num_lags + 1)]


def with_next_value(
    df: DataFrame, column: str, output_column: str, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Add ``output_column`` with the next value of ``column``, or null for a series' last row."""
    return df.withColumn(output_column, F.lead(column).over(monthly_window(keys)))


def with_row_lags(
    df: DataFrame, column: str, num_lags: int = 3, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Add lag columns for the previous ``num_lags`` rows, using 0 before the series starts."""
    lag_columns = enumerate(shifted_names(column, num_lags), start=1)
    window = monthly_window(keys)
    return df.withColumns(
        {name: F.lag(column, lag, 0).over(window) for lag, name in lag_columns}
    )


def with_trend(
    df: DataFrame, column: str, output_column: str, num_lags: int = 3
) -> DataFrame:
    """Add ``output_column``, computed as ``(value - sum of row lags) / (num_lags + 1)``."""
    difference = " - ".join([column, *shifted_names(column, num_lags)])
    return df.withColumn(output_column, F.expr(f"({difference}) / {num_lags + 1}"))


def with_rolling_stats(
    df: DataFrame,
    column: str,
    window_size: int = 3,
    keys: Sequence[str] = SHOP_ITEM_KEYS,
) -> DataFrame:
    """Add the rolling min, max, mean and sample stddev (0 for one row) over ``window_size`` rows.

    These are computed from ``lag`` columns, which is several times cheaper than a sliding frame.
    """
    lag_exprs = {
        f"_back{lag}": F.lag(column, lag).over(monthly_window(keys))
        for lag in range(1, window_size)
    }
    value_columns = [column, *lag_exprs]
    mean_column = f"{column}_mean"
    count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in value_columns)
    sum_expr = " + ".join(f"coalesce({name}, 0)" for name in value_columns)
    deviations = (f"coalesce({name} - {mean_column}, 0)" for name in value_columns)
    sum_squares_expr = " + ".join(
        f"{deviation} * {deviation}" for deviation in deviations
    )
    return df.withColumns(lag_exprs).selectExpr(
        *df.columns,
        f"least({', '.join(value_columns)}) AS {column}_min",
        f"greatest({', '.join(value_columns)}) AS {column}_max",
        f"try_divide({sum_expr}, {count_expr}) AS {mean_column}",
        f"sqrt(({sum_squares_expr}) / greatest({count_expr} - 1, 1)) AS {column}_std",
    )


def with_recent_demand(
    df: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Add rolling statistics, row lags and trend of ``item_cnt``."""
    features_df = with_rolling_stats(
        with_row_lags(df, "item_cnt", keys=keys), "item_cnt", keys=keys
    )
    return with_trend(features_df, "item_cnt", "item_trend")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS, order_by: str = BLOCK
) -> DataFrame:
    """Return the latest row for each key, based on ``order_by``."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(order_by))
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
