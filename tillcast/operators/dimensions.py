"""Join sales or requests to the catalogue and shop dimensions, and filter to the forecast scope."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import CATEGORY, CELL_KEYS, ITEM, SHOP
from tillcast.operators.joins import join_lookup, salted_join
from tillcast.operators.monthly import sum_sales
from tillcast.operators.sizing import (
    fits_broadcast,
    is_within_broadcast_threshold,
    with_reliable_size_estimate,
)
from tillcast.sources.scratch import materialize


def with_category(
    df: DataFrame, products: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Add each item's category, or null for an item that is not in the catalogue."""
    categories = products.select(ITEM, CATEGORY)
    return join_lookup(df, categories, [ITEM], stored=True, base=base).select(
        *df.columns, CATEGORY
    )


def denormalize(
    df: DataFrame, products: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Left join item, category and shop attributes. Unmatched rows get null attributes."""
    catalogue = join_lookup(products, categories, [CATEGORY], stored=True)
    if fits_broadcast(products, [ITEM]):
        with_items = df.join(F.broadcast(catalogue), ITEM, "left")
    else:
        with_items = salted_join(df, catalogue, [ITEM], "left")
    enriched = join_lookup(with_items, shops, [SHOP], stored=True, base=df)
    return enriched.select(
        *df.columns, "item_name", CATEGORY, "item_category_name", "shop_name"
    )


def filter_to_forecast_scope(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep rows whose shop and item each appear in ``requests``, not necessarily as a pair."""
    scoped = df
    for key in (SHOP, ITEM):
        scoped = join_lookup(
            scoped, requests.select(key).distinct(), [key], "semi", base=df
        )
    return scoped.select(df.columns)


def aggregate_catalogue_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly totals for the items in ``products``, including their category.

    A small catalogue is broadcast to filter the daily rows before aggregation. A large one needs a
    shuffle, so it is joined after aggregation, when each item has at most one row per shop-month.
    """
    categories = with_reliable_size_estimate(products.select(ITEM, CATEGORY))
    if is_within_broadcast_threshold(categories):
        return sum_sales(
            sales.join(F.broadcast(categories), ITEM), [*CELL_KEYS, CATEGORY]
        )
    return sum_sales(sales).join(categories, ITEM)


def aggregate_scoped_sales(
    sales: DataFrame, products: DataFrame, requests: DataFrame
) -> DataFrame:
    """Apply ``aggregate_catalogue_sales`` to the forecast scope without shuffling daily rows."""
    items = products.join(requests.select(ITEM).distinct(), ITEM, "semi")
    shops = with_reliable_size_estimate(requests.select(SHOP).distinct())
    if is_within_broadcast_threshold(shops):
        return aggregate_catalogue_sales(
            sales.join(F.broadcast(shops), SHOP, "semi"), items
        )
    return salted_join(
        materialize(aggregate_catalogue_sales(sales, items)), shops, [SHOP], "semi"
    )
