"""DuckDB reference queries for ``lag_features``, using self-joins on the full grid."""

from tillcast.plans.panels_sql import (
    ACTIVE_MONTH_PANEL,
    PERIOD_ENCODINGS,
    lag_joins_sql,
)

_KEYS = ("item_id", "shop_id", "item_category_id")
_ENCODINGS = [
    (key, encoding)
    for key in _KEYS
    for encoding in ("avg_item_price", "sum_item_cnt_day", "avg_item_cnt_day")
]
_MEASURES = [*(f"{key}_{encoding}" for key, encoding in _ENCODINGS), "item_cnt_day"]

_ENCODING_COLUMNS = ", ".join(
    f"by_{key}.{name} AS {key}_{name}" for key, name in _ENCODINGS
)
_ENCODING_JOINS = "".join(
    f"""
    LEFT JOIN (FROM encodings WHERE key_name = '{key}') by_{key}
         ON by_{key}.key_value = c.{key} AND by_{key}.date_block_num = c.date_block_num"""
    for key in _KEYS
)
_ENCODED_CELLS = f"""
    WITH encodings AS ({PERIOD_ENCODINGS})
    SELECT c.date_block_num, c.shop_id, c.item_id, c.item_category_id, c.item_cnt_day,
           {_ENCODING_COLUMNS}
    FROM (FROM ({ACTIVE_MONTH_PANEL}) LEFT JOIN products USING (item_id)) c {_ENCODING_JOINS}"""


def _impute_sql(column: str) -> str:
    return f"coalesce({column}, {0 if 'item_cnt' in column else f'median({column}) OVER ()'})"


_MODEL_INPUTS = (
    "c.shop_id, c.item_id, c.date_block_num, c.item_category_id, "
    + ", ".join(
        f"{_impute_sql(f'l{lag}.{measure}')} AS {measure}_lag_{lag}"
        for lag in (1, 2, 3, 6)
        for measure in _MEASURES
    )
)
_FILLED_PRICES = ", ".join(
    f"{_impute_sql(measure)} AS {measure}"
    for measure in _MEASURES
    if "item_price" in measure
)

LAG_TRAINING_FEATURES = f"""
WITH cells AS ({_ENCODED_CELLS})
SELECT if(c.date_block_num < 33, 'train', 'validation') AS split, {_MODEL_INPUTS},
       ln(1 + least(greatest(c.item_cnt_day, 0), 20)) AS label
FROM cells c {lag_joins_sql("cells")}
WHERE c.date_block_num BETWEEN 13 AND 33
"""

LAG_SCORING_FEATURES = f"""
WITH cells AS (
    SELECT * REPLACE ({_FILLED_PRICES}) FROM ({_ENCODED_CELLS}) WHERE date_block_num > 12),
requests AS (
    SELECT *, 34 AS date_block_num FROM forecast_requests LEFT JOIN products USING (item_id))
SELECT c.id, {_MODEL_INPUTS}
FROM requests c {lag_joins_sql("cells")}
"""

_PRICE_LAG_STATS = "UNION ALL".join(f"""
SELECT '{price}_lag_{lag}' AS column_name, count(l{lag}.{price}) AS value_count,
       count(*) - value_count AS null_count, median(l{lag}.{price}) AS fill_value
FROM cells c {lag_joins_sql("cells", [lag])}
WHERE c.date_block_num BETWEEN 13 AND 33
""" for lag in (1, 2, 3, 6) for price in (f"{key}_avg_item_price" for key in _KEYS))

APPROX_LAG_FILL_MEDIANS = f"WITH cells AS ({_ENCODED_CELLS}) {_PRICE_LAG_STATS}"
