"""Features for the rolling forecast, computed over each shop-item pair's selling months.

A *selling month* is a monthly row for a catalog item in forecast scope, with 1 to 20 units and a
price in the valid range. ``item_price`` is the sum of the month's daily prices. The label
``item_cnt_month`` is the units in the pair's next selling month, which may be many months later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    BLOCK,
    CATEGORY,
    CELL_KEYS,
    ITEM,
    MONTH_UNITS,
    SHOP_ITEM_KEYS,
    PRICE,
    REQUEST_COLUMNS,
    REQUEST_ID,
    SCORING,
    SHOP,
    SPLIT,
    TRAIN,
    VALIDATION,
)
from tillcast.functions.calendar import block_calendar
from tillcast.operators.dimensions import aggregate_scoped_sales
from tillcast.operators.encodings import with_pair_target_mean, with_target_means
from tillcast.operators.grid import SHOP_GROUP, Grid
from tillcast.operators.impute import fill_group_median, fill_mean
from tillcast.operators.joins import join_lookup
from tillcast.operators.monthly import MONTH_STATS, as_monthly_stats
from tillcast.operators.prices import PRICE_FEATURES, with_price_features
from tillcast.operators.profile import describe, describe_values
from tillcast.operators.quantiles import unpivot_values
from tillcast.operators.screening import has_positive_totals, is_within_limits
from tillcast.operators.sizing import repartition_if_small
from tillcast.operators.windows import (
    get_latest_rows,
    shifted_names,
    with_next_value,
    with_recent_demand,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_tables, create_report_table
from tillcast.timeline import FORECAST_BLOCK, Timeline

INPUT_TABLES = ("daily_sales", "products", "forecast_requests")
SERIES_SPLIT = "series"

SHIFTED_COLUMNS = shifted_names("item_cnt")
RECENT_DEMAND = ["item_cnt_mean", "item_cnt_std", *SHIFTED_COLUMNS, "item_trend"]
WINDOW_FEATURES = ["item_cnt_min", "item_cnt_max", *RECENT_DEMAND]
TARGET_MEANS = {
    "shop_mean": [SHOP],
    "item_mean": [ITEM],
    "shop_item_mean": SHOP_ITEM_KEYS,
    "year_mean": ["year"],
    "month_mean": ["month"],
}
ALL_FEATURES = [*MONTH_STATS, *PRICE_FEATURES, *WINDOW_FEATURES, *TARGET_MEANS]

# The ten model input features, in order.
MODEL_INPUTS = [
    "item_cnt",
    "item_cnt_mean",
    "item_cnt_std",
    *SHIFTED_COLUMNS,
    "shop_mean",
    "shop_item_mean",
    "item_trend",
    "mean_item_cnt",
]


def rolling_timeline(forecast_block: int = FORECAST_BLOCK) -> Timeline:
    """Return a timeline of three warm-up months, then training, then five validation months.

    Labels come from a later month, so the splits end one month before the history does.
    """
    return Timeline(forecast_block - 1, first_train_block=3, validation_months=5)


def build_scoped_months(
    sales: DataFrame, products: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute monthly statistics for catalog items in forecast scope, before outlier filtering."""
    return as_monthly_stats(aggregate_scoped_sales(sales, products, requests))


def build_selling_months(
    sales: DataFrame, products: DataFrame, requests: DataFrame
) -> DataFrame:
    monthly = build_scoped_months(sales, products, requests)
    return monthly.where(has_positive_totals() & is_within_limits())


def with_windows_and_label(
    series: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    return with_recent_demand(
        with_next_value(series, "item_cnt", MONTH_UNITS, keys), keys
    )


class RollingFeatures:
    """Builds training and scoring datasets, computing only the selected ``features``."""

    def __init__(
        self,
        sales: DataFrame,
        products: DataFrame,
        requests: DataFrame,
        forecast_block: int = FORECAST_BLOCK,
        features: Sequence[str] = tuple(MODEL_INPUTS),
    ):
        self.requests = requests
        self.features = list(features)
        is_train = F.col(SPLIT) == TRAIN
        split = F.when(
            F.col(MONTH_UNITS).isNotNull(), rolling_timeline(forecast_block).split()
        )
        series = with_windows_and_label(build_selling_months(sales, products, requests))
        series = series.withColumns({SPLIT: split, **block_calendar(F.col(BLOCK))})
        series = with_pair_target_mean(series, MONTH_UNITS, is_train, "shop_item_mean")
        unused_columns = {CATEGORY, *ALL_FEATURES} - {PRICE, "item_cnt", *features}
        self.series = series = materialize(series.drop(*unused_columns))
        self.forecast_block = forecast_block

        df = base = series.where(F.col(SPLIT).isNotNull())
        missing_features = set(features) - set(df.columns)
        if missing_features & set(PRICE_FEATURES):
            df = with_price_features(df, history=series)
        encodings = {
            name: keys
            for name, keys in TARGET_MEANS.items()
            if name in missing_features
        }
        self.labelled = with_target_means(
            df, series.where(is_train), MONTH_UNITS, encodings, base
        )

    def training(self) -> DataFrame:
        """Return the labelled training and validation rows.

        Target encodings for keys unseen in training are imputed with the shop's validation median.
        """
        train, validation = (
            self.labelled.where(F.col(SPLIT) == s) for s in (TRAIN, VALIDATION)
        )
        encoding_columns = [name for name in TARGET_MEANS if name in self.features]
        imputed = train.unionByName(
            fill_group_median(validation, encoding_columns, [SHOP])
        )
        return imputed.select(SPLIT, *CELL_KEYS, *self.features, MONTH_UNITS)

    def scoring(self) -> DataFrame:
        """Join each request to the features of its shop-item pair's latest labelled row.

        Missing values are imputed with the shop median, falling back to the overall mean.
        """
        joined = join_latest_month(self.requests, self.labelled, self.features)
        return fill_mean(
            fill_group_median(joined, self.features, [SHOP]), self.features
        )


def join_latest_month(
    requests: DataFrame, monthly: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each request to ``columns`` from its shop-item pair's latest month.

    The result is materialized, and ``source_block`` identifies the month used.
    """
    latest = get_latest_rows(monthly.select(*CELL_KEYS, *columns)).withColumnRenamed(
        BLOCK, "source_block"
    )
    joined = join_lookup(
        repartition_if_small(requests, REQUEST_ID), latest, SHOP_ITEM_KEYS
    )
    return materialize(joined.select(*REQUEST_COLUMNS, "source_block", *columns))


def rolling_training_features(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Build the rolling forecast's training and validation table: ten features and the label."""
    return RollingFeatures(
        *read_tables(spark, data_dir, *INPUT_TABLES), forecast_block
    ).training()


def rolling_scoring_features(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Build the ten model features for every request, including pairs with no sales history."""
    return RollingFeatures(
        *read_tables(spark, data_dir, *INPUT_TABLES), forecast_block
    ).scoring()


def rolling_full_feature_table(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Build all 23 rolling features for training, validation and scoring rows in one table.

    Features describe the month before the one predicted, so scoring rows take ``year`` and
    ``month`` from the last month of history.
    """
    tables = read_tables(spark, data_dir, *INPUT_TABLES)
    return _build_full_feature_table(
        RollingFeatures(*tables, forecast_block, ALL_FEATURES)
    )


def _build_full_feature_table(features: RollingFeatures) -> DataFrame:
    labelled = features.training().withColumns(block_calendar(F.col(BLOCK)))
    scoring = features.scoring().withColumns(
        {
            SPLIT: F.lit(SCORING),
            BLOCK: F.lit(features.forecast_block),
            **block_calendar(F.lit(features.forecast_block - 1)),
        }
    )
    cast_exprs = (f"double({feature}) AS {feature}" for feature in ALL_FEATURES)
    return labelled.unionByName(scoring, allowMissingColumns=True).selectExpr(
        SPLIT, REQUEST_ID, *CELL_KEYS, "year", "month", *cast_exprs, MONTH_UNITS
    )


def rolling_table_profile(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Profile the keys, label and all 23 rolling features, before the time split and per split.

    The ``series`` split contains every selling month, labelled or not, and has no target
    encodings. Empty splits are included with counts of 0.
    """
    tables = read_tables(spark, data_dir, *INPUT_TABLES)
    features = RollingFeatures(*tables, forecast_block, ALL_FEATURES)
    series = with_price_features(features.series, history=features.series)
    columns = [*CELL_KEYS, "year", "month", *ALL_FEATURES, MONTH_UNITS]
    series_columns = [column for column in columns if column not in TARGET_MEANS]
    columns_by_split = dict.fromkeys((TRAIN, VALIDATION, SCORING), columns) | {
        SERIES_SPLIT: series_columns
    }
    values = unpivot_values(
        _build_full_feature_table(features), columns, [SPLIT]
    ).unionByName(
        unpivot_values(
            series.withColumn(SPLIT, F.lit(SERIES_SPLIT)), series_columns, [SPLIT]
        )
    )
    placeholders = [
        (split, name, None, 0)
        for split, names in columns_by_split.items()
        for name in names
    ]
    values = values.union(
        create_report_table(spark, placeholders, values.schema.toNullable().toDDL())
    )
    return describe_values(values, columns, [SPLIT], count_nulls=True)


def rolling_feature_profile(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Profile each model input per split to check for drift between training and scoring data."""
    features = RollingFeatures(
        *read_tables(spark, data_dir, *INPUT_TABLES), forecast_block
    )
    scoring = features.scoring().withColumn(SPLIT, F.lit(SCORING))
    all_splits = features.training().unionByName(scoring, allowMissingColumns=True)
    return describe(all_splits, MODEL_INPUTS, [SPLIT])


def rolling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics, row-based lags, trend and label for each selling month."""
    series = build_selling_months(*read_tables(spark, data_dir, *INPUT_TABLES))
    return with_windows_and_label(series).select(
        *CELL_KEYS, "item_cnt", *WINDOW_FEATURES, MONTH_UNITS
    )


def price_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each selling month's price with the item's historical minimum and maximum."""
    series = build_selling_months(*read_tables(spark, data_dir, *INPUT_TABLES))
    prices = materialize(series.select(*CELL_KEYS, "item_cnt", PRICE))
    return with_price_features(prices, history=prices).select(
        *prices.columns, *PRICE_FEATURES
    )


def target_mean_encodings(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Target-encode shop, item, shop-item pair, year and month using training label means."""
    tables = read_tables(spark, data_dir, *INPUT_TABLES)
    features = RollingFeatures(*tables, forecast_block, list(TARGET_MEANS))
    return features.labelled.select(
        SPLIT, *CELL_KEYS, "year", "month", MONTH_UNITS, *TARGET_MEANS
    )


def item_median_scoring_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute features for requests without history using the item's medians across other shops.

    ``filled_from`` records the source: the pair's own values, item medians or overall means.
    """
    sales, products, requests = read_tables(spark, data_dir, *INPUT_TABLES)
    columns = ["item_cnt", PRICE, "mean_item_cnt"]
    joined = join_latest_month(
        requests, build_selling_months(sales, products, requests), columns
    )
    fill_source = (
        F.when(F.col("source_block").isNotNull(), "pair")
        .when(F.col("item_cnt").isNotNull(), "item")
        .otherwise("overall")
    )
    imputed = fill_group_median(joined, columns, [ITEM]).withColumn(
        "filled_from", fill_source
    )
    return fill_mean(imputed, columns)


def zero_filled_rolling_features(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Compute the window features on a dense panel, zero-filling months without sales."""
    monthly = build_scoped_months(*read_tables(spark, data_dir, *INPUT_TABLES))
    cells = monthly.select(*CELL_KEYS, CATEGORY, "item_cnt", PRICE)
    panel = Grid.gap_free(cells, forecast_block - 1, item_columns=[CATEGORY]).expand()
    features = with_windows_and_label(
        panel.where(is_within_limits()), [ITEM, SHOP_GROUP, SHOP]
    )
    return features.select(
        *CELL_KEYS, CATEGORY, "item_cnt", *RECENT_DEMAND, MONTH_UNITS
    )
