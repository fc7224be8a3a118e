"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used only
when the value counts are known to be small. Otherwise the counts are range-partitioned into sorted
files, and only the files that contain a target rank are searched.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import FILE, write_sorted
from tillcast.operators.sizing import is_within_broadcast_threshold
from tillcast.sources.scratch import materialize

COLUMN_NAME = "column_name"
MEDIAN = {"median": 0.5}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    weights: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot ``columns`` into ``(*groups, column_name, value, weight)`` rows.

    ``weights`` maps each column to its frequency weight column (observations per row).
    """
    stack_args = ", ".join(
        f"'{column}', double({column}), bigint({weights[column] if weights else 1})"
        for column in columns
    )
    return df.selectExpr(
        *groups,
        f"stack({len(columns)}, {stack_args}) AS ({COLUMN_NAME}, value, weight)",
    )


class Distribution:
    """Materialized value counts of ``unpivot_values`` output, per group and column.

    ``counts`` has one row for each distinct value, including null. Group columns must not be null.
    """

    def __init__(self, values_df: DataFrame, groups: Sequence[str] = ()):
        self.keys = [*groups, COLUMN_NAME]
        self.counts = materialize(
            values_df.groupBy(*self.keys, "value").agg(F.sum("weight").alias("weight"))
        )

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
    ) -> Self:
        return cls(unpivot_values(df, columns, groups), groups)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``value_count`` and the named quantiles per group and column with non-null values.

        Quantile ``q`` is interpolated linearly at the 0-based rank ``q * (value_count - 1)``.
        """
        valid_counts = self.counts.where("value IS NOT NULL AND weight > 0")
        if not is_within_broadcast_threshold(self.counts):
            return _quantiles_from_sorted_files(valid_counts, self.keys, probabilities)
        quantiles_df = valid_counts.groupBy(self.keys).agg(
            F.sum("weight").alias("value_count"),
            F.percentile("value", list(probabilities.values()), F.col("weight")).alias(
                "found"
            ),
        )
        quantile_exprs = (
            f"found[{index}] AS {name}" for index, name in enumerate(probabilities)
        )
        return quantiles_df.selectExpr(*self.keys, "value_count", *quantile_exprs)

    def medians(self) -> dict[str, float]:
        """Return the median of each column with non-null values. Assumes there are no groups."""
        return {
            row[COLUMN_NAME]: row["median"] for row in self.quantiles(MEDIAN).collect()
        }


def _quantiles_from_sorted_files(
    counts: DataFrame, keys: list[str], probabilities: Mapping[str, float]
) -> DataFrame:
    ranks = {name: q * (F.col("value_count") - 1) for name, q in probabilities.items()}
    sorted_df = write_sorted(counts, [*keys, "value"])
    candidates = join_lookup(
        sorted_df, _find_files_for_ranks(sorted_df, keys, ranks), [*keys, FILE], "inner"
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys, FILE).orderBy("value")
    )
    first_rank = F.col("file_rank") + cumulative_weight - F.col("weight")

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(_contains_rank(rank), F.col("value")))

    def interpolate(rank: Column) -> Column:
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        candidates.withColumn("first_rank", first_rank)
        .groupBy(*keys, "value_count")
        .agg(*(interpolate(rank).alias(name) for name, rank in ranks.items()))
    )


def _find_files_for_ranks(
    sorted_df: DataFrame, keys: list[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Find the files containing each rank's floor or ceiling, and their starting rank per group."""
    group_window = Window.partitionBy(keys)
    file_weights = sorted_df.groupBy(*keys, FILE).agg(F.sum("weight").alias("weight"))
    rank_ranges = file_weights.withColumns(
        {
            "first_rank": F.sum("weight").over(group_window.orderBy(FILE))
            - F.col("weight"),
            "value_count": F.sum("weight").over(group_window),
        }
    )
    predicates = (
        _contains_rank(F.floor(rank)) | _contains_rank(F.ceil(rank))
        for rank in ranks.values()
    )
    return rank_ranges.where(functools.reduce(operator.or_, predicates)).select(
        *keys, FILE, F.col("first_rank").alias("file_rank"), "value_count"
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether ``rank`` is in the range ``[first_rank, first_rank + weight)``."""
    return (rank >= F.col("first_rank")) & (
        rank < F.col("first_rank") + F.col("weight")
    )
