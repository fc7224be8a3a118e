"""Calendar lag features: the value exactly N months earlier, or null if that month is missing.

Inputs have at most one row per key and block, so the number of months bounds the rows per key.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, lag_name


def with_calendar_lags(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add the lags of ``columns``; they are null where the key has no row in the earlier month."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY bigint({BLOCK})"
    lag_exprs = (
        f"first({column}) OVER ({window_spec} RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING) "
        f"AS {lag_name(column, lag)}"
        for lag, column in itertools.product(lags, columns)
    )
    return df.selectExpr("*", *lag_exprs)


def lags_as_of(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lags: Sequence[int],
    block: int,
) -> DataFrame:
    """Return the lags of ``columns`` as of ``block``, one row per key present in any lag month."""
    lag_exprs = (
        F.expr(
            f"max({column}) FILTER (WHERE {BLOCK} = {block - lag}) AS {lag_name(column, lag)}"
        )
        for lag, column in itertools.product(lags, columns)
    )
    return (
        df.where(F.col(BLOCK).isin([block - lag for lag in lags]))
        .groupBy(*keys)
        .agg(*lag_exprs)
    )
