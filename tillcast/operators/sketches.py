"""Single-pass, fixed-memory approximations for exploring sales histories of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, ITEM, SHOP_ITEM_KEYS, SHOP
from tillcast.operators.quantiles import COLUMN_NAME, QUARTILES

# Quantiles have a relative rank error of at most 1 / 1000. Distinct counts use 2 ** 14 HyperLogLog
# registers, for a standard error of 0.8%.
QUANTILE_ACCURACY = 1000
LOG2_REGISTERS = 14


def approx_quantiles(column: str, probabilities: float | list[float]) -> Column:
    return F.percentile_approx(column, probabilities, QUANTILE_ACCURACY)


def approx_describe(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per group and column."""

    def summarize_column(column: str) -> Column:
        quartiles = approx_quantiles(column, list(QUARTILES.values()))
        return F.struct(
            F.lit(column).alias(COLUMN_NAME),
            F.count(column).alias("value_count"),
            F.min(column).alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(column).alias("max_value"),
        )

    numeric_df = df.withColumns(
        {column: F.col(column).cast("double") for column in columns}
    )
    summaries = numeric_df.groupBy(*groups).agg(
        F.array(*map(summarize_column, columns)).alias("summaries")
    )
    return summaries.select(*groups, F.inline("summaries"))


def estimate_grid_size(sales: DataFrame) -> DataFrame:
    """Count rows per block and estimate its shops, items, pairs, cumulative pairs and grid cells.

    The monthly HLL sketches are mergeable, so the cumulative distinct count needs no second pass.
    """
    monthly_df = sales.groupBy(BLOCK).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(SHOP, LOG2_REGISTERS).alias("shops"),
        F.hll_sketch_agg(ITEM, LOG2_REGISTERS).alias("items"),
        F.hll_sketch_agg(F.xxhash64(*SHOP_ITEM_KEYS), LOG2_REGISTERS).alias("pairs"),
    )
    cumulative_df = monthly_df.withColumn(
        "so_far", F.hll_union_agg("pairs").over(Window.orderBy(BLOCK))
    )
    return cumulative_df.select(
        BLOCK,
        "row_count",
        _distinct_count("shops").alias("shop_count"),
        _distinct_count("items").alias("item_count"),
        _distinct_count("pairs").alias("pair_count"),
        _distinct_count("so_far").alias("pairs_to_date"),
    ).withColumn("grid_cells", F.col("shop_count") * F.col("item_count"))


def _distinct_count(sketch: str) -> Column:
    """Estimate the distinct count after a self-union, as unmerged sketches are order-dependent."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
