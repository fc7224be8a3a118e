"""Distributed prefix sums over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.expressions import unique_column_names, integer_divide
from tillcast.operators.sizing import shuffle_partitions

# Use several ranges per task to reduce skew when ranges are hash-partitioned.
RANGES_PER_TASK = 4


def with_exclusive_prefix_sums(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    group_keys: Sequence[str],
    sort_key: Column,
    ties: Sequence[Column | str] = (),
    largest_share: float = 1.0,
) -> DataFrame:
    """Add a column for each entry of ``value_exprs`` with its sum over the group's preceding rows.

    A value of 1 gives 0-based row numbers. ``sort_key`` is a ``random_sort_key``, so equal-width
    ranges split every group into even buckets without a sampling pass. Each bucket is summed
    independently and offset by the totals of the preceding buckets; the result does not depend on
    the boundaries. ``largest_share`` is the largest fraction of all rows that one group may hold.

    ``df`` is read twice. Its ``group_keys`` columns must not be null.
    """
    bucket_column, *offsets = unique_column_names(
        df, "piece", *(f"offset{i}" for i in range(len(value_exprs)))
    )
    num_ranges = 1 + int(
        RANGES_PER_TASK * shuffle_partitions(df.sparkSession) * largest_share
    )
    bucketed = df.withColumn(
        bucket_column, integer_divide(sort_key, (2**63 - 1) // num_ranges)
    )

    def sum_preceding(value: Column, window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(cumulative_window) - value

    bucket_totals = bucketed.groupBy(*group_keys, bucket_column).agg(
        *(
            F.sum(value).alias(name)
            for name, value in zip(offsets, value_exprs.values())
        )
    )
    by_group = Window.partitionBy(*group_keys).orderBy(bucket_column)
    starts = bucket_totals.withColumns(
        {name: sum_preceding(F.col(name), by_group) for name in offsets}
    )

    by_bucket = Window.partitionBy(*group_keys, bucket_column).orderBy(sort_key, *ties)
    prefix_sums = {
        name: F.col(offset) + sum_preceding(value, by_bucket)
        for offset, (name, value) in zip(offsets, value_exprs.items())
    }
    return (
        bucketed.join(starts, [*group_keys, bucket_column])
        .withColumns(prefix_sums)
        .drop(bucket_column, *offsets)
    )
