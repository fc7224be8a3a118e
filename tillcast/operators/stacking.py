"""Helpers for unioning DataFrames and unpivoting aggregates into rows."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def summarize_counts(
    df: DataFrame, counts: Mapping[str, Column], total: Column
) -> DataFrame:
    """Return one ``(name, count, total)`` row per named aggregate, computed in a single pass.

    Rows are returned even if ``df`` is empty; null aggregates are filled with 0.
    """
    count_structs = (
        F.struct(F.lit(name).alias("name"), count.alias("count"))
        for name, count in counts.items()
    )
    aggregated_df = df.agg(
        F.array(*count_structs).alias("entries"), total.alias("total")
    )
    return aggregated_df.select(F.inline("entries"), "total").fillna(0)
