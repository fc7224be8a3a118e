"""Summary statistics and aggregates for box plots and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.operators.quantiles import (
    COLUMN_NAME,
    QUARTILES,
    Distribution,
    unpivot_values,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_report_table

# Outlier fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def describe(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and column."""
    return describe_values(unpivot_values(df, columns, groups), columns, groups)


def describe_values(
    values_df: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    count_nulls: bool = False,
) -> DataFrame:
    """Compute the ``describe`` statistics from ``unpivot_values`` output, scanning it once.

    Values are centered on the median before summing, to preserve precision for large IDs.
    """
    if not groups:
        placeholders = [(column, None, 0) for column in columns]
        schema = values_df.schema.toDDL()
        values_df = values_df.union(
            create_report_table(values_df.sparkSession, placeholders, schema)
        )
    distribution = Distribution(values_df, groups)
    counts = join_lookup(
        distribution.counts, distribution.quantiles(QUARTILES), distribution.keys
    )
    deviation = F.col("value") - F.col("p50")
    sums = counts.groupBy(*distribution.keys, "value_count", *QUARTILES).agg(
        F.sum(F.col("weight") * deviation).alias("linear"),
        F.sum(F.col("weight") * deviation * deviation).alias("squared"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.when(F.col("value").isNull(), F.col("weight")).otherwise(0)).alias(
            "null_count"
        ),
    )
    return sums.selectExpr(
        *distribution.keys,
        "coalesce(value_count, 0) AS value_count",
        *(["null_count"] if count_nulls else []),
        "p50 + linear / value_count AS mean",
        "sqrt(try_divide(squared - linear * linear / value_count, value_count - 1)) AS std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_box_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, quartiles, whisker endpoints and outlier count."""
    distribution = Distribution.of(df, [column])
    counts = join_lookup(
        distribution.counts, distribution.quantiles(QUARTILES), [COLUMN_NAME], "inner"
    )
    fence_margin = IQR_MULTIPLIER * (F.col("p75") - F.col("p25"))
    is_inlier = F.col("value").between(
        F.col("p25") - fence_margin, F.col("p75") + fence_margin
    )
    inlier_value = F.when(is_inlier, F.col("value")).cast(df.schema[column].dataType)
    return counts.agg(
        F.coalesce(F.max("value_count"), F.lit(0)).alias("value_count"),
        *(F.max(quartile).alias(quartile) for quartile in QUARTILES),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~is_inlier, F.col("weight"))), F.lit(0)).alias(
            "outlier_count"
        ),
    )


def compute_joint_histograms(
    df: DataFrame, x_column: str, y_columns: Sequence[str], bins: int
) -> DataFrame:
    """Compute a 2D histogram of ``x_column`` against each of ``y_columns``.

    Bins are equal-width and numbered from 1. Bin 0 aggregates over all bins of a variable, giving
    the marginals and the grand total. Rows with a null in any of the columns are dropped.
    """
    columns = [x_column, *y_columns]
    points = materialize(df.select(columns).dropna())
    ranges = points.agg(
        *(F.array(F.min(column), F.max(column)).alias(column) for column in columns)
    ).first()

    def assign_bin(column: str) -> Column:
        low, high = ranges[column]
        if low == high:
            return F.lit(1)
        bin_index = F.floor(bins * (F.col(column) - low) / (high - low))
        return F.least(bin_index + 1, F.lit(bins)).cast("int")

    binned_df = points.select(
        assign_bin(x_column).alias("x_bin"),
        *(assign_bin(y).alias(y) for y in y_columns),
    )
    keys = ["y_name", "x_bin", "y_bin"]
    grouping_sets = [keys, ["y_name", "x_bin"], ["y_name", "y_bin"], ["y_name"]]
    return (
        binned_df.unpivot("x_bin", list(y_columns), "y_name", "y_bin")
        .groupingSets(grouping_sets, *keys)
        .agg(F.count("*").alias("cell_count"))
        .fillna(0, ["x_bin", "y_bin"])
    )


def aggregate_by_dimensions(
    df: DataFrame, measure: str, dimensions: dict[str, Column]
) -> DataFrame:
    """Compute the sum and mean of ``measure`` by each integer dimension in one aggregation."""
    keys = (key.cast("bigint").alias(name) for name, key in dimensions.items())
    unpivoted_df = df.select(measure, *keys).unpivot(
        measure, list(dimensions), "dimension", "key_value"
    )
    return (
        unpivoted_df.where("key_value IS NOT NULL")
        .groupBy("dimension", "key_value")
        .agg(
            F.sum(measure).alias(f"{measure}_sum"),
            F.avg(measure).alias(f"{measure}_mean"),
        )
    )
