"""Streaming jobs that update monthly tables from daily sales files arriving in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, CELL_KEYS, ITEM, SHOP_ITEM_KEYS, SHOP, UNITS
from tillcast.functions.demand import MAX_UNITS
from tillcast.operators.monthly import (
    CELL_SCHEMA,
    TOTALS_SCHEMA,
    as_monthly_sales,
    mean_price,
    aggregate_monthly_units,
    roll_up_totals,
    sum_sales,
)
from tillcast.operators.sizing import is_within_broadcast_threshold
from tillcast.operators.windows import get_latest_rows, with_recent_demand
from tillcast.sources.csv_lines import number_lines, read_raw_lines
from tillcast.sources.intake import SalesIngestor
from tillcast.sources.scratch import materialize
from tillcast.sources.stored_tables import KeyedTable
from tillcast.streaming.runner import (
    create_file_stream_reader,
    upsert_stream_aggregate,
    run_stream,
    stream_folder,
    read_table_stream,
)

RECENT_FEATURES_SCHEMA = (
    f"{SHOP} bigint, {ITEM} bigint, {BLOCK} int, item_cnt bigint, item_cnt_shifted1 bigint, "
    "item_cnt_shifted2 bigint, item_cnt_shifted3 bigint, item_cnt_mean double, "
    "item_cnt_std double, item_trend double"
)


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update units, mean price and record count per month, shop and item."""
    totals = sum_sales(read_table_stream(spark, data_dir, "daily_sales"))
    folder = stream_folder(spark, output_dir, "monthly_sales")
    return as_monthly_sales(upsert_stream_aggregate(totals, CELL_KEYS, folder))


def stream_pair_recent_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain rolling scoring features for each shop-item pair's latest month with 1 to 20 units.

    A late record can move any earlier month into or out of that range, so every pair in a batch is
    recomputed from its stored monthly totals. These are bucketed by shop, and a batch reads only
    the buckets of the shops it contains.
    """
    folder = stream_folder(spark, output_dir, "pair_recent_features")
    monthly_table = KeyedTable(
        spark,
        f"{folder}/months",
        f"{CELL_SCHEMA}, {UNITS} bigint",
        [*SHOP_ITEM_KEYS, BLOCK],
    )
    features_table = KeyedTable(
        spark, f"{folder}/table", RECENT_FEATURES_SCHEMA, SHOP_ITEM_KEYS
    )

    def update_features(changed_months: DataFrame, tag: str) -> None:
        monthly_table.upsert(changed_months, tag)
        changed_pairs = materialize(changed_months.select(SHOP_ITEM_KEYS).distinct())
        eligible_months = monthly_table.read(
            monthly_table.parts_of(changed_pairs)
        ).where(F.col(UNITS).between(1, MAX_UNITS))
        if is_within_broadcast_threshold(changed_pairs):
            eligible_months = eligible_months.join(
                F.broadcast(changed_pairs), SHOP_ITEM_KEYS, "semi"
            )
        # Left join so a pair with no eligible month gets a null row that overwrites stale features.
        series = changed_pairs.join(
            eligible_months.withColumnRenamed(UNITS, "item_cnt"), SHOP_ITEM_KEYS, "left"
        )
        features_table.upsert(get_latest_rows(with_recent_demand(series)), tag)

    run_stream(
        aggregate_monthly_units(read_table_stream(spark, data_dir, "daily_sales")),
        folder,
        update_features,
    )
    return features_table.read().where(F.col(BLOCK).isNotNull())


def stream_csv_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    raw_files: str | None = None,
) -> DataFrame:
    """Update each shop's monthly totals from incoming CSV files, quarantining invalid lines.

    Lines are read from the ``sales_csv_lines`` table or, if ``raw_files`` is set, from the CSV
    files matching that glob in the data folder. A file's lines may be split across any batches.
    """
    folder = stream_folder(spark, output_dir, "csv_monthly_totals")
    keys = [BLOCK, SHOP]
    ingestor = SalesIngestor(spark, folder)
    schema = f"{BLOCK} int, {SHOP} bigint, {TOTALS_SCHEMA}"
    totals_table = KeyedTable(spark, f"{folder}/table", schema, keys)

    def update_totals(lines: DataFrame, tag: str) -> None:
        batch_totals = materialize(sum_sales(ingestor.take_in(lines, tag), keys))
        existing_totals = totals_table.read(totals_table.parts_of(batch_totals)).join(
            batch_totals.select(keys), keys, "semi"
        )
        totals_table.upsert(
            roll_up_totals(batch_totals.unionByName(existing_totals), keys), tag
        )

    if raw_files:
        source = read_raw_lines(
            create_file_stream_reader(spark), f"{data_dir}/{raw_files}"
        )
        run_stream(
            source,
            folder,
            lambda raw_lines, tag: update_totals(number_lines(raw_lines), tag),
        )
    else:
        run_stream(
            read_table_stream(spark, data_dir, "sales_csv_lines"), folder, update_totals
        )
    return totals_table.read().select(
        *keys,
        F.col("records").alias("record_count"),
        "units",
        mean_price().alias("avg_item_price"),
    )
