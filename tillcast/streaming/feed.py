"""Streaming jobs that consume the live sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    BLOCK,
    CATEGORY,
    DATE,
    ITEM,
    MONTH_UNITS,
    SHOP_ITEM_KEYS,
    PRICE,
    RECORD_ID,
    SHOP,
    UNITS,
)
from tillcast.functions.demand import clamp_units, rmse
from tillcast.operators.dimensions import with_category
from tillcast.operators.encodings import (
    PERIOD_KEY,
    encode_periods,
    aggregate_by_item_and_shop,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.prices import (
    MAX_PRICE,
    MIN_PRICE,
    outside_price_range,
    price_ranges,
)
from tillcast.plans.simple_models import last_month_forecast
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.scratch import materialize
from tillcast.sources.stored_tables import AppendTable
from tillcast.sources.tables import read_table, read_tables
from tillcast.streaming.runner import (
    upsert_stream_aggregate,
    run_stream,
    read_feed_stream,
    stream_folder,
)
from tillcast.timeline import FORECAST_BLOCK

ALERT_SCHEMA = (
    f"{RECORD_ID} bigint, {SHOP} bigint, {ITEM} bigint, {PRICE} double, "
    f"{MIN_PRICE} double, {MAX_PRICE} double, direction string"
)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Enrich each feed record with its item category and append it to a table exactly once."""
    folder = stream_folder(spark, output_dir, "feed_ingest")
    products = read_table(spark, data_dir, "products")
    table = AppendTable(
        spark, f"{folder}/table", f"{schema_ddl('sales_feed')}, {CATEGORY} bigint"
    )
    run_stream(
        read_feed_stream(spark, data_dir),
        folder,
        lambda batch_df, tag: table.append(with_category(batch_df, products), tag),
    )
    return table.read()


def stream_price_range_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each record priced outside its item's historical price range."""
    folder = stream_folder(spark, output_dir, "price_range_alerts")
    historical_ranges = materialize(
        price_ranges(read_table(spark, data_dir, "daily_sales"))
    )
    alerts_table = AppendTable(spark, f"{folder}/table", ALERT_SCHEMA)
    run_stream(
        read_feed_stream(spark, data_dir),
        folder,
        lambda batch_df, tag: alerts_table.append(
            outside_price_range(batch_df, historical_ranges), tag
        ),
    )
    return alerts_table.read()


def stream_period_encodings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the monthly item, shop and category encodings from the feed.

    The stream maintains item and shop totals. Category totals are rolled up from the items at read
    time, so they match the catalogue when an item changes category.
    """
    folder = stream_folder(spark, output_dir, "period_encodings")
    products = read_table(spark, data_dir, "products")
    totals = upsert_stream_aggregate(
        aggregate_by_item_and_shop(read_feed_stream(spark, data_dir)),
        PERIOD_KEY,
        folder,
    )
    return encode_periods(totals, products)


def stream_shop_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    open_block: int = FORECAST_BLOCK,
) -> DataFrame:
    """Aggregate records, units, closed-month records and maximum delay by shop and day sent."""
    sent_day = F.to_date("sent_at")
    arrivals = (
        read_feed_stream(spark, data_dir)
        .groupBy(SHOP, sent_day.alias("sent_day"))
        .agg(
            F.count("*").alias("record_count"),
            F.sum(UNITS).alias("units"),
            F.count_if(F.col(BLOCK) < open_block).alias("closed_month_records"),
            F.max(F.datediff(sent_day, DATE)).alias("max_delay_days"),
        )
    )
    folder = stream_folder(spark, output_dir, f"shop_daily_arrivals_{open_block}")
    return upsert_stream_aggregate(arrivals, [SHOP, "sent_day"], folder)


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    forecast_block: int = FORECAST_BLOCK,
) -> DataFrame:
    """Evaluate the last-month baseline forecast per shop against the sales received so far."""
    sales, requests = read_tables(spark, data_dir, "daily_sales", "forecast_requests")
    month_feed = read_feed_stream(spark, data_dir, where=F.col(BLOCK) == forecast_block)
    folder = stream_folder(spark, output_dir, f"forecast_error_{forecast_block}")
    actual_sales = upsert_stream_aggregate(
        month_feed.groupBy(SHOP_ITEM_KEYS).agg(F.sum(UNITS).alias(UNITS)),
        SHOP_ITEM_KEYS,
        folder,
    )
    forecast_with_actuals = join_lookup(
        last_month_forecast(sales, requests, forecast_block),
        actual_sales,
        SHOP_ITEM_KEYS,
    )
    actual_units = clamp_units(F.coalesce(UNITS, F.lit(0)))
    return forecast_with_actuals.groupBy(SHOP).agg(
        F.count("*").alias("request_count"),
        F.sum(MONTH_UNITS).alias("forecast_units"),
        F.sum(actual_units).alias("actual_units"),
        rmse(F.col(MONTH_UNITS), actual_units).alias("rmse"),
    )
