"""Data quality checks for the forecast inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    BLOCK,
    CATEGORY,
    CELL_KEYS,
    DATE,
    ITEM,
    SHOP_ITEM_KEYS,
    PRICE,
    REQUEST_COLUMNS,
    SHOP,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import repartition_for_grouping
from tillcast.operators.stacking import summarize_counts, union_all
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_tables
from tillcast.timeline import FORECAST_BLOCK, LAGS


def input_integrity_audit(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Count orphaned foreign keys, nulls, invalid prices, out-of-range months and duplicates."""
    sales, requests, products, categories, shops = read_tables(
        spark,
        data_dir,
        "daily_sales",
        "forecast_requests",
        "products",
        "item_categories",
        "shops",
    )
    sales, requests = (
        repartition_for_grouping(df, *SHOP_ITEM_KEYS) for df in (sales, requests)
    )
    product_categories = _with_dimension_match(
        products.select(CATEGORY), categories, CATEGORY
    )
    unmatched_count = F.count_if(F.col(f"{CATEGORY}_listed").isNull())
    requested_pairs = requests.groupBy(SHOP_ITEM_KEYS).agg(
        F.count("*").alias("rows"), (F.count("*") - 1).alias("repeated_pair")
    )
    checks = [
        _summarize_pair_checks(
            "sales", _count_sales_violations(sales, forecast_block), products, shops
        ),
        summarize_counts(
            product_categories,
            {"products_unlisted_category": unmatched_count},
            F.count("*"),
        ),
        _summarize_pair_checks("requests", requested_pairs, products, shops),
    ]
    return union_all(checks).selectExpr(
        "name AS check_name", "total AS checked_rows", "count AS failing_rows"
    )


def _count_sales_violations(sales: DataFrame, forecast_block: int) -> DataFrame:
    """Count total rows and violations of each check per shop-item pair."""
    count_exprs = {
        "rows": F.count("*"),
        "null_date": F.count_if(F.col(DATE).isNull()),
        "null_price": F.count_if(F.col(PRICE).isNull()),
        "price_not_positive": F.count_if(F.col(PRICE) <= 0),
        "block_out_of_range": F.count_if(~F.col(BLOCK).between(0, forecast_block - 1)),
        "repeated_key": F.count("*") - 1,
    }
    daily_counts = sales.groupBy(DATE, *SHOP_ITEM_KEYS).agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )
    return daily_counts.groupBy(SHOP_ITEM_KEYS).agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )


def _summarize_pair_checks(
    table_name: str, pair_counts: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Sum the per-pair violation counts, and count rows with an unmatched item or shop."""
    violations = {
        name: F.sum(name)
        for name in pair_counts.columns
        if name not in (*SHOP_ITEM_KEYS, "rows")
    }
    for name, key in (("unlisted_item", ITEM), ("unlisted_shop", SHOP)):
        violations[name] = F.sum(F.when(F.col(f"{key}_listed").isNull(), F.col("rows")))
    pair_counts = materialize(pair_counts)
    flagged_df = _with_dimension_match(
        _with_dimension_match(pair_counts, products, ITEM),
        shops,
        SHOP,
        base=pair_counts,
    )
    checks = {f"{table_name}_{name}": count for name, count in violations.items()}
    return summarize_counts(flagged_df, checks, F.sum("rows"))


def _with_dimension_match(
    df: DataFrame, dimension: DataFrame, key: str, base: DataFrame | None = None
) -> DataFrame:
    dimension_keys = dimension.select(key, F.lit(True).alias(f"{key}_listed"))
    return join_lookup(df, dimension_keys, [key], stored=True, base=base)


def request_history_coverage(
    spark: SparkSession, data_dir: str, *, forecast_block: int = FORECAST_BLOCK
) -> DataFrame:
    """Report the sales history available per request, to find cold-start items, shops and pairs.

    ``lags_available`` counts the lag months in which both the shop and the item had sales.
    """
    sales, requests = read_tables(spark, data_dir, "daily_sales", "forecast_requests")
    lag_bits = (
        F.when(F.col(BLOCK) == forecast_block - lag, 1 << i)
        for i, lag in enumerate(LAGS)
    )
    pair_history = materialize(
        sales.select(CELL_KEYS)
        .distinct()
        .groupBy(SHOP_ITEM_KEYS)
        .agg(
            F.count("*").alias("months_sold"),
            F.max(BLOCK).alias("last_block"),
            F.bit_or(F.coalesce(*lag_bits, F.lit(0))).alias("lag_months"),
        )
    )
    coverage_df = join_lookup(
        requests, pair_history.drop("lag_months"), SHOP_ITEM_KEYS, stored=True
    )
    for key, name in ((ITEM, "item_months"), (SHOP, "shop_months")):
        activity_bitmasks = pair_history.groupBy(key).agg(
            F.bit_or("lag_months").alias(name)
        )
        coverage_df = join_lookup(coverage_df, activity_bitmasks, [key], base=requests)
    lags_available = F.bit_count(F.col("shop_months").bitwiseAND(F.col("item_months")))
    return coverage_df.select(
        *REQUEST_COLUMNS,
        _classify_history().alias("history"),
        "months_sold",
        "last_block",
        lags_available.alias("lags_available"),
    ).fillna(0, ["months_sold", "lags_available"])


def _classify_history() -> Column:
    has_shop_history = F.col("shop_months").isNotNull()
    has_item_history = F.col("item_months").isNotNull()
    return (
        F.when(F.col("last_block").isNotNull(), "pair")
        .when(has_shop_history & has_item_history, "shop_and_item")
        .when(has_item_history, "item_only")
        .when(has_shop_history, "shop_only")
        .otherwise("none")
    )
