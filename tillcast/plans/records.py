"""Jobs that return daily records: enriched, filtered, deduplicated, imputed or sorted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import ITEM, PRICE, SALE_COLUMNS
from tillcast.operators.dimensions import denormalize, filter_to_forecast_scope
from tillcast.operators.impute import fill_approx_group_median
from tillcast.operators.ordering import take_first_rows, number_rows
from tillcast.operators.sizing import repartition_for_grouping
from tillcast.sources.scratch import job_folder
from tillcast.sources.tables import read_table, read_tables
from tillcast.sources.versions import VersionedFolders


def sales_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to the item, category and shop dimensions, keeping unmatched sales."""
    tables = read_tables(
        spark, data_dir, "daily_sales", "products", "item_categories", "shops"
    )
    return denormalize(*tables)


def sales_in_forecast_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to sales whose shop and item each appear in the forecast requests."""
    return filter_to_forecast_scope(
        *read_tables(spark, data_dir, "daily_sales", "forecast_requests")
    )


def distinct_sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales records and count the occurrences of each in ``copies``."""
    sales = read_table(spark, data_dir, "daily_sales")
    return (
        repartition_for_grouping(sales, *SALE_COLUMNS)
        .groupBy(SALE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def approx_item_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``filled_price``, imputing missing prices with the item's approximate median."""
    sales = read_table(spark, data_dir, "daily_sales")
    return fill_approx_group_median(sales, PRICE, [ITEM], "filled_price")


def earliest_sales_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return the earliest records by date; the other columns break ties, and nulls sort last."""
    return take_first_rows(
        read_table(spark, data_dir, "daily_sales"), SALE_COLUMNS, rows, "row_no"
    )


def sales_time_ordered_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the sales history as Parquet files that are sorted by date when read in name order.

    Returns the exported records with their global row number.
    """
    sales = read_table(spark, data_dir, "daily_sales")
    exports = VersionedFolders(
        spark, f"{job_folder(spark, output_dir)}/exports", "daily_sales"
    )
    with exports.create() as export:
        return number_rows(sales, SALE_COLUMNS, "row_no", path=f"{export.path}/rows")
