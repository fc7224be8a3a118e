"""Categorical encodings for ids and names: period statistics, target means and ordinal codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, CATEGORY, ITEM, SHOP_ITEM_KEYS, PRICE, UNITS
from tillcast.operators.joins import join_lookup
from tillcast.operators.monthly import TOTALS, as_encodings, roll_up_totals, sum_sales
from tillcast.operators.ordering import number_rows
from tillcast.operators.quantiles import COLUMN_NAME
from tillcast.operators.stacking import union_all

PERIOD_KEY = ["key_name", "key_value", BLOCK]


def aggregate_by_item_and_shop(sales: DataFrame) -> DataFrame:
    """Compute item totals and shop totals per block in one aggregation. Supports streaming."""
    unpivoted = sales.unpivot(
        [BLOCK, PRICE, UNITS], SHOP_ITEM_KEYS, "key_name", "key_value"
    )
    return sum_sales(unpivoted, PERIOD_KEY)


def encode_periods(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute item, shop and category encodings from the output of ``aggregate_by_item_and_shop``.

    Category totals are rolled up from item totals to avoid joining the catalogue to daily rows.
    """
    categories = products.selectExpr(
        f"'{ITEM}' AS key_name", f"{ITEM} AS key_value", CATEGORY
    )
    stacked = totals.join(categories, ["key_name", "key_value"], "left").selectExpr(
        f"stack(2, key_name, key_value, '{CATEGORY}', {CATEGORY}) AS (key_name, key_value)",
        BLOCK,
        *TOTALS,
    )
    return as_encodings(
        roll_up_totals(stacked.where("key_value IS NOT NULL"), PERIOD_KEY)
    )


def with_target_means(
    df: DataFrame,
    train_df: DataFrame,
    label: str,
    keys_by_output_col: Mapping[str, Sequence[str]],
    base: DataFrame | None = None,
) -> DataFrame:
    """Add each key's unsmoothed target mean from ``train_df``, or null for unseen keys.

    A training row's own label is included in its mean. ``train_df`` is scanned once per key.
    ``base`` is ``df`` before any joins, as in ``join_lookup``.
    """
    base = df if base is None else base
    for output_col, keys in keys_by_output_col.items():
        df = join_lookup(
            df,
            train_df.groupBy(*keys).agg(F.avg(label).alias(output_col)),
            keys,
            base=base,
        )
    return df


def with_pair_target_mean(
    df: DataFrame, label: str, is_train: Column, output_col: str
) -> DataFrame:
    """Add the target mean per shop-item pair, reusing the monthly table's window shuffle."""
    return df.withColumn(
        output_col,
        F.avg(F.when(is_train, F.col(label))).over(Window.partitionBy(SHOP_ITEM_KEYS)),
    )


def build_vocabulary(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, name, code)`` for the distinct names in ``columns`` of all ``tables``.

    A code is the name's 0-based rank within its column, in Unicode code point order. Unlike with
    ``StringIndexer``, the vocabulary stays a distributed table.
    """
    names = union_all(
        table.unpivot(
            [], [name for name in columns if name in table.columns], COLUMN_NAME, "name"
        )
        for table in tables
    )
    ranked = number_rows(
        names.distinct(), ["name"], "code", groups=[COLUMN_NAME], start=0
    )
    return ranked.select(COLUMN_NAME, "name", "code")


def encode_names(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each name column with ``NAME_code`` from a stored ``build_vocabulary`` table."""
    encoded = df
    for column in columns:
        codes = vocabulary.where(F.col(COLUMN_NAME) == column).selectExpr(
            f"name AS {column}", f"code AS {column}_code"
        )
        encoded = join_lookup(encoded, codes, [column], stored=True, base=df).drop(
            column
        )
    return encoded
