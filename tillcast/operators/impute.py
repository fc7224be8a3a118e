"""Missing value imputation. Only nulls are replaced.

Functions that compute a statistic scan their input twice, so it should be materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.operators.quantiles import COLUMN_NAME, MEDIAN, Distribution
from tillcast.operators.sketches import approx_quantiles


def fill_constants(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in each column that has a non-null entry in ``fill_values``."""
    fill_columns = [
        column for column in df.columns if fill_values.get(column) is not None
    ]
    return df.withColumns(
        {
            column: F.coalesce(column, F.lit(fill_values[column]))
            for column in fill_columns
        }
    )


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each of the double-typed ``columns`` with its exact median."""
    return fill_constants(df, Distribution.of(df, columns).medians())


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each of the double-typed ``columns`` with its mean."""
    means = df.selectExpr(*(f"avg({column}) AS {column}" for column in columns)).first()
    return fill_constants(df, means.asDict())


def fill_group_median(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with its exact per-group median.

    The columns are coerced to double. Nulls remain if a group has no non-null values.
    """
    medians = Distribution.of(df, columns, groups).quantiles(MEDIAN)
    group_medians = medians.groupBy(*groups).agg(
        *(
            F.expr(
                f"max(median) FILTER (WHERE {COLUMN_NAME} = '{column}') AS _{column}"
            )
            for column in columns
        )
    )
    fill_exprs = {column: F.coalesce(column, f"_{column}") for column in columns}
    return (
        join_lookup(df, group_medians, groups)
        .withColumns(fill_exprs)
        .select(df.columns)
    )


def fill_approx_group_median(
    df: DataFrame, column: str, groups: Sequence[str], output_column: str
) -> DataFrame:
    """Copy ``column`` to ``output_column``, filling nulls with the approximate group median.

    Only rows with a null value are joined, which avoids shuffling the rest.
    """
    non_null_df = df.where(F.col(column).isNotNull())
    medians = non_null_df.groupBy(*groups).agg(
        approx_quantiles(column, 0.5).alias(output_column)
    )
    imputed_df = join_lookup(df.where(F.col(column).isNull()), medians, groups)
    return non_null_df.withColumn(output_column, F.col(column)).unionByName(imputed_df)
