"""Features for the lag forecast: 40 calendar lags on the grid of active shops and items."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    BLOCK,
    CATEGORY,
    CELL_KEYS,
    ITEM,
    LABEL,
    PRICE,
    REQUEST_ID,
    SHOP,
    SPLIT,
    UNITS,
    lag_name,
)
from tillcast.functions.demand import log_demand
from tillcast.operators.dimensions import with_category
from tillcast.operators.grid import Grid
from tillcast.operators.impute import fill_constants, fill_median
from tillcast.operators.joins import join_lookup
from tillcast.operators.monthly import as_encodings, roll_up_totals, sum_sales
from tillcast.operators.panel import Panel
from tillcast.operators.quantiles import COLUMN_NAME, MEDIAN, Distribution
from tillcast.operators.sizing import (
    is_within_broadcast_threshold,
    with_reliable_size_estimate,
    repartition_if_small,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_tables, create_report_table
from tillcast.timeline import FORECAST_BLOCK, LAGS, Timeline

ENCODING_KEYS = (ITEM, SHOP, CATEGORY)
ENCODINGS = (f"avg_{PRICE}", f"sum_{UNITS}", f"avg_{UNITS}")
MEASURES = [
    *(f"{key}_{encoding}" for key in ENCODING_KEYS for encoding in ENCODINGS),
    UNITS,
]
PRICE_MEASURES = [f"{key}_avg_{PRICE}" for key in ENCODING_KEYS]

LAG_COLUMNS = [lag_name(measure, lag) for lag in LAGS for measure in MEASURES]
PRICE_LAGS = [lag_name(measure, lag) for lag in LAGS for measure in PRICE_MEASURES]
UNIT_LAG_FILLS = {column: 0 for column in LAG_COLUMNS if column not in PRICE_LAGS}
MODEL_INPUTS = [SHOP, ITEM, BLOCK, CATEGORY, *LAG_COLUMNS]


class LagFeatures:
    """Training and scoring features built from one pass over the daily sales.

    A missing unit lag means no sales and is filled with 0. A missing price lag is unknown and is
    imputed with the column median.
    """

    def __init__(self, sales: DataFrame, products: DataFrame, timeline: Timeline):
        self.products = products
        self.timeline = timeline
        self.grid = _build_encoded_grid(sales, products)

    def price_lags(self) -> Distribution:
        """Return the price lag distribution of training and validation cells, before imputation."""
        blocks_by_lag = dict.fromkeys(LAGS, self.timeline.in_a_split())
        return Distribution(self.grid.values(PRICE_MEASURES, blocks_by_lag))

    def training(self) -> DataFrame:
        """Return the split, ``MODEL_INPUTS`` and log label of each training and validation cell."""
        return self.grid.expand(LAGS, self.timeline.in_a_split(), self._fills()).select(
            self.timeline.split().alias(SPLIT),
            *MODEL_INPUTS,
            log_demand(F.col(UNITS)).alias(LABEL),
        )

    def training_panel(self) -> Panel:
        """Return the rows of ``training``, nested by item."""
        panel = self.grid.nest(LAGS, self.timeline.in_a_split(), self._fills())
        new_columns = {
            SPLIT: self.timeline.split(),
            LABEL: F.transform(UNITS, log_demand),
        }
        items = panel.items.withColumns(new_columns).drop(UNITS)
        return dataclasses.replace(
            panel, items=items, columns=[SPLIT, *MODEL_INPUTS, LABEL]
        )

    def scoring(self, requests: DataFrame) -> DataFrame:
        """Return the id and ``MODEL_INPUTS`` of each request for the forecast month.

        Missing prices on the grid are imputed with the median of all cells after the warm-up
        period. Price lags that fall outside the grid are imputed with the median across requests.
        """
        prices = self.grid.values(PRICE_MEASURES, {0: self.timeline.past_warm_up()})
        medians = Distribution(prices).medians()
        imputed_grid = dataclasses.replace(
            self.grid,
            item_months=fill_constants(self.grid.item_months, medians),
            shop_months=fill_constants(self.grid.shop_months, medians),
        )
        block = self.timeline.forecast_block
        requests = repartition_if_small(requests, REQUEST_ID)
        lagged = imputed_grid.lags_for(requests, block, LAGS).withColumn(
            BLOCK, F.lit(block)
        )
        enriched = with_category(lagged, self.products, base=requests)
        features = materialize(enriched.select(REQUEST_ID, *MODEL_INPUTS))
        return fill_constants(fill_median(features, PRICE_LAGS), UNIT_LAG_FILLS)

    def _fills(self) -> dict[str, float]:
        return self.price_lags().medians() | UNIT_LAG_FILLS


def _build_encoded_grid(sales: DataFrame, products: DataFrame) -> Grid:
    """Build the active grid with monthly item, category and shop encodings."""
    totals = materialize(sum_sales(sales))
    items = roll_up_totals(totals, [BLOCK, ITEM]).join(
        products.select(ITEM, CATEGORY), ITEM, "left"
    )
    items = materialize(items)
    categories = roll_up_totals(
        items.where(F.col(CATEGORY).isNotNull()), [BLOCK, CATEGORY]
    )
    categories = with_reliable_size_estimate(as_encodings(categories, f"{CATEGORY}_"))
    item_months = as_encodings(items, f"{ITEM}_")
    item_months = join_lookup(item_months, categories, [BLOCK, CATEGORY], stored=True)
    return Grid(
        cells=totals.select(*CELL_KEYS, F.col("units").alias(UNITS)),
        # Several steps reuse this result, and only a broadcast join is cheap enough to recompute.
        item_months=(
            item_months
            if is_within_broadcast_threshold(categories)
            else materialize(item_months)
        ),
        shop_months=materialize(
            as_encodings(roll_up_totals(totals, [BLOCK, SHOP]), f"{SHOP}_")
        ),
    )


def validate_model_inputs(features: DataFrame) -> DataFrame:
    """Return ``features`` after checking that its columns match ``MODEL_INPUTS`` in order.

    The split, request id and label columns are ignored.
    """
    actual = [
        column
        for column in features.columns
        if column not in (SPLIT, REQUEST_ID, LABEL)
    ]
    if actual != MODEL_INPUTS:
        raise ValueError(
            f"Model inputs differ: expected {MODEL_INPUTS}, found {actual}"
        )
    return features


def lag_training_features(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Build the lag forecast's training and validation table without training a model.

    There is one row for every shop and item that were both active in a month, whether or not that
    shop sold that item, so the model also learns from rows with zero sales.
    """
    sales, products = read_tables(spark, data_dir, "daily_sales", "products")
    return validate_model_inputs(
        LagFeatures(sales, products, Timeline(forecast_block)).training()
    )


def lag_scoring_features(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Build the lag models' 44 input features for every forecast request."""
    sales, products, requests = read_tables(
        spark, data_dir, "daily_sales", "products", "forecast_requests"
    )
    features = LagFeatures(sales, products, Timeline(forecast_block))
    return validate_model_inputs(features.scoring(requests))


def approx_lag_fill_medians(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Report the imputation value and the number of imputed cells for each price lag.

    The statistics come from weighted monthly item and shop aggregates, so the grid is never
    expanded. This is cheaper than a quantile sketch over the grid and has no rank error.
    """
    sales, products = read_tables(spark, data_dir, "daily_sales", "products")
    features = LagFeatures(sales, products, Timeline(forecast_block))
    sizes = features.grid.sizes().where(features.timeline.in_a_split())
    cell_count = F.coalesce(sizes.agg(F.sum("grid_cells")).scalar(), F.lit(0))
    value_count = F.coalesce("value_count", F.lit(0))
    lag_names = create_report_table(spark, zip(PRICE_LAGS), f"{COLUMN_NAME} string")
    return lag_names.join(
        features.price_lags().quantiles(MEDIAN), COLUMN_NAME, "left"
    ).select(
        COLUMN_NAME,
        value_count.alias("value_count"),
        (cell_count - value_count).alias("null_count"),
        F.col("median").alias("fill_value"),
    )
