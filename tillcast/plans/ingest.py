"""Ingestion of CSV source files into typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import PRICE, UNITS
from tillcast.concurrency import map_concurrently
from tillcast.operators.stacking import union_all
from tillcast.sources.csv_lines import number_lines, read_raw_lines
from tillcast.sources.csv_tables import read_csv_table
from tillcast.sources.intake import SalesIngestor
from tillcast.sources.schemas import CSV_DATE_FORMAT, CSV_FILES, TABLE_SCHEMAS
from tillcast.sources.scratch import job_folder
from tillcast.sources.tables import locate_inputs, read_table
from tillcast.sources.versions import VersionedFolders


def load_source_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    date_format: str = CSV_DATE_FORMAT,
) -> DataFrame:
    """Convert the five CSV source files to typed Parquet tables and report on every column.

    Writes to the next unused ``tables/load-nnnnnn``, which any job accepts as its ``data_dir``.
    """
    paths = locate_inputs(
        spark, data_dir, {table: [name] for table, name in CSV_FILES.items()}
    )
    with VersionedFolders(
        spark, f"{job_folder(spark, output_dir)}/tables", "load"
    ).create() as load:

        def convert_to_parquet(table: str) -> None:
            df = read_csv_table(spark, paths[table], table, date_format)
            df.write.parquet(f"{load.path}/{table}.parquet")

        map_concurrently(spark, convert_to_parquet, paths)
    return union_all(
        build_column_report(table, read_table(spark, load.path, table))
        for table in paths
    )


def build_column_report(table: str, df: DataFrame) -> DataFrame:
    """Compute per-column control totals to reconcile a load with its source.

    ``value_total`` is the sum of a measure, or the total length of a string column.
    """

    def build_column_stats(column: str, data_type: str) -> Column:
        total = F.lit(None)
        if data_type == "string":
            total = F.coalesce(F.sum(F.length(column)), F.lit(0))
        elif column in (PRICE, UNITS):
            total = F.coalesce(F.sum(column), F.lit(0))
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
            total.cast("double").alias("value_total"),
        )

    column_stats = F.array(
        [build_column_stats(*field) for field in TABLE_SCHEMAS[table].items()]
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def sales_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    raw_files: str | None = None,
) -> DataFrame:
    """Parse sales CSV lines using each file's header and quarantine those that violate the schema.

    Lines come from the ``sales_csv_lines`` table or, if ``raw_files`` is set, from the CSV files
    matching that pattern in ``data_dir``. Each run ingests the files not yet in ``output_dir`` and
    returns the results for all ingested files. Fails if a previously ingested file has changed.
    """
    if raw_files:
        lines = number_lines(read_raw_lines(spark.read, f"{data_dir}/{raw_files}"))
    else:
        lines = read_table(spark, data_dir, "sales_csv_lines")
    ingestor = SalesIngestor(spark, f"{job_folder(spark, output_dir)}/intake")
    ingestor.take_in_new_files(lines)
    return ingestor.outcomes()
