"""Exploratory analysis of the sales history: ranges, distributions, outliers and sizes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    BLOCK,
    CATEGORY,
    CELL_KEYS,
    DATE,
    ITEM,
    MONTH_UNITS,
    PRICE,
    SHOP,
    TRAIN,
    UNITS,
    VALIDATION,
)
from tillcast.functions.calendar import block_month, block_of
from tillcast.operators.dimensions import (
    filter_to_forecast_scope,
    aggregate_scoped_sales,
)
from tillcast.operators.monthly import MONTH_STATS, as_monthly_stats
from tillcast.operators.profile import (
    compute_box_stats,
    aggregate_by_dimensions,
    describe,
    describe_values,
    compute_joint_histograms,
)
from tillcast.operators.quantiles import COLUMN_NAME, unpivot_values
from tillcast.operators.screening import has_positive_totals, is_within_limits, verdict
from tillcast.operators.sketches import approx_describe, estimate_grid_size
from tillcast.operators.stacking import summarize_counts
from tillcast.operators.windows import with_next_value
from tillcast.plans.rolling_features import (
    INPUT_TABLES,
    rolling_timeline,
    build_scoped_months,
    build_selling_months,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table, read_tables, create_report_table
from tillcast.timeline import FORECAST_BLOCK


def _read_months_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rows in forecast scope with positive totals, keeping outliers for analysis."""
    return build_scoped_months(*read_tables(spark, data_dir, *INPUT_TABLES)).where(
        has_positive_totals()
    )


def sales_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric daily sales column and the item category.

    Categories are weighted by sales record count, so only per-item counts are joined to products.
    """
    sales, products = read_tables(spark, data_dir, "daily_sales", "products")
    columns = [BLOCK, SHOP, ITEM, PRICE, UNITS]
    item_counts = sales.groupBy(ITEM).count().join(products, ITEM)
    categories = unpivot_values(item_counts, [CATEGORY], weights={CATEGORY: "count"})
    return describe_values(
        unpivot_values(sales, columns).union(categories), [*columns, CATEGORY]
    )


def sales_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date coverage per month, plus a grand total row with a null block."""
    daily_counts = (
        read_table(spark, data_dir, "daily_sales").groupBy(BLOCK, DATE).count()
    )

    def count_records(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    aggregations = [
        count_records(F.lit(True)).alias("row_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count_distinct(DATE).alias("sale_days"),
        count_records(F.col(DATE).isNull()).alias("undated_rows"),
        count_records(block_of(F.col(DATE)) != F.col(BLOCK)).alias("off_month_rows"),
    ]
    monthly = daily_counts.groupBy(BLOCK).agg(*aggregations)
    return monthly.unionByName(
        daily_counts.agg(*aggregations), allowMissingColumns=True
    )


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and average monthly units by month of the year, by category and by shop."""
    month = block_month(F.col(BLOCK))
    dimensions = {"month": month, "category": F.col(CATEGORY), "shop": F.col(SHOP)}
    return aggregate_by_dimensions(
        _read_months_with_sales(spark, data_dir), "item_cnt", dimensions
    )


def units_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for monthly units to help choose an outlier threshold."""
    return compute_box_stats(_read_months_with_sales(spark, data_dir), "item_cnt")


def units_joint_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute joint histograms of monthly units against summed price and transaction count."""
    monthly = _read_months_with_sales(spark, data_dir)
    return compute_joint_histograms(monthly, "item_cnt", [PRICE, "transactions"], bins)


def monthly_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rolling forecast keeps each in-scope monthly row and, if not, why."""
    monthly = build_scoped_months(*read_tables(spark, data_dir, *INPUT_TABLES))
    return monthly.select(*CELL_KEYS, "item_cnt", PRICE, verdict().alias("verdict"))


def monthly_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monthly statistics at each filter stage to show what each rule removes.

    The stages are cumulative: in forecast scope, positive totals, then within the outlier limits.
    """
    stages = F.array(
        F.lit("scoped"),
        F.when(has_positive_totals(), "positive"),
        F.when(has_positive_totals() & is_within_limits(), "kept"),
    )
    monthly = build_scoped_months(*read_tables(spark, data_dir, *INPUT_TABLES))
    stage_rows = monthly.withColumn("stage", F.explode(stages)).where(
        "stage IS NOT NULL"
    )
    return describe(stage_rows, MONTH_STATS, ["stage"])


def full_panel_profile(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Profile the monthly statistics of the zero-filled panel to show its sparsity.

    The panel is never built. Cells without sales are represented by a single zero weighted by their
    count, so the cost scales with the sales data rather than the shop-item cross product.
    """
    totals = aggregate_scoped_sales(*read_tables(spark, data_dir, *INPUT_TABLES))
    monthly = materialize(as_monthly_stats(totals))
    shop_count, item_count = (
        monthly.select(key).distinct().count() for key in (SHOP, ITEM)
    )
    observed = monthly.where(F.col(BLOCK).between(0, forecast_block - 1)).fillna(0)
    empty_cell_count = forecast_block * shop_count * item_count - observed.count()
    zeros = create_report_table(
        spark,
        [(column, 0.0, empty_cell_count) for column in MONTH_STATS if empty_cell_count],
        f"{COLUMN_NAME} string, value double, weight bigint",
    )
    return describe_values(
        unpivot_values(observed, MONTH_STATS).unionByName(zeros), MONTH_STATS
    )


def split_row_counts(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Count daily sales before and after the scope filter, and monthly sales rows per split."""
    sales, products, requests = read_tables(spark, data_dir, *INPUT_TABLES)
    daily = sales.select(F.lit(False).alias("scoped")).union(
        filter_to_forecast_scope(sales, requests).select(F.lit(True))
    )
    series = with_next_value(
        build_selling_months(sales, products, requests), "item_cnt", MONTH_UNITS
    )
    split = F.when(
        F.col(MONTH_UNITS).isNotNull(), rolling_timeline(forecast_block).split()
    )
    daily_stages = {
        "all_sales": F.count_if(~F.col("scoped")),
        "scoped_sales": F.count_if("scoped"),
    }
    series_stages = {
        "series": F.count("*"),
        TRAIN: F.count_if(split == TRAIN),
        VALIDATION: F.count_if(split == VALIDATION),
        "test": F.count_if(F.col(BLOCK) == forecast_block - 1),
    }
    counts = summarize_counts(
        daily, daily_stages, total=daily_stages["all_sales"]
    ).union(summarize_counts(series, series_stages, total=series_stages["series"]))
    return counts.selectExpr(
        "name AS stage",
        "count AS row_count",
        "try_divide(100 * count, total) AS share_percent",
    )


def approx_monthly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily prices and units per month in a single pass, with approximate quartiles."""
    return approx_describe(
        read_table(spark, data_dir, "daily_sales"), [PRICE, UNITS], [BLOCK]
    )


def approx_grid_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each month's zero-filled grid without building it."""
    return estimate_grid_size(read_table(spark, data_dir, "daily_sales"))
