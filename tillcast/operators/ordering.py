"""Global sorting and row numbering without shuffling a table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import shuffle_partitions
from tillcast.sources.scratch import scratch_path

FILE = "_file"
POSITION = "_position"

# Spark pads part numbers to five digits, so only this many files sort correctly by name.
MAX_SORTED_FILES = 100_000


def ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(column).asc_nulls_last() for column in columns]


def write_sorted(
    df: DataFrame, order_by: Sequence[str], path: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet files that, read in name order, are sorted ascending by ``order_by``.

    Returns the written rows with their ``FILE`` name and ``POSITION`` in that file. The source
    partition ID breaks ties, so a heavily repeated sort key can still span several files.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    sort_key = ascending([*order_by, "_origin"])
    if shuffle_partitions(spark) > MAX_SORTED_FILES:
        partitioned_df = tagged_df.repartitionByRange(MAX_SORTED_FILES, *sort_key)
    else:
        partitioned_df = tagged_df.repartitionByRange(*sort_key)
    partitioned_df.drop("_origin").sortWithinPartitions(
        ascending(order_by)
    ).write.parquet(path)
    sorted_df = spark.read.schema(df.schema).parquet(path)
    return sorted_df.withColumns(
        {FILE: F.col("_metadata.file_name"), POSITION: F.col("_metadata.row_index")}
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    groups: Sequence[str] = (),
    start: int = 1,
    path: str | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``, sorted ascending by ``order_by``.

    A row's number is its position in its sorted file plus the row count of the preceding files, so
    the window only runs over per-file counts. The sorted files are kept at ``path``, if given.
    """
    sorted_df = write_sorted(df, [*groups, *order_by], path)
    file_stats = sorted_df.groupBy(*groups, FILE).agg(
        F.count("*").alias("rows"), F.min(POSITION).alias("first_position")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*groups).orderBy(FILE)
    ) - F.col("rows")
    offset = preceding_rows - F.col("first_position") + start
    offsets = file_stats.select(*groups, FILE, offset.alias("_offset"))
    joined_df = join_lookup(sorted_df, offsets, [*groups, FILE], "inner")
    return joined_df.select(
        (F.col("_offset") + F.col(POSITION)).alias(output_column), *df.columns
    )


def take_first_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, output_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, numbered from 1, using top-k."""
    top_df = df.orderBy(ascending(order_by)).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(ascending(order_by))).alias(output_column),
        "*",
    )
