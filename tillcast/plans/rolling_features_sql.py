"""Reference DuckDB SQL that the tests use to verify the ``rolling_features`` jobs."""

from tillcast.plans.panels_sql import FULL_MONTH_PANEL, IN_SCOPE, MONTHLY_SALES_STATS

SCOPED_MONTHS = f"FROM ({MONTHLY_SALES_STATS}) WHERE {IN_SCOPE}"
SELLING_MONTHS = f"""{SCOPED_MONTHS}
      AND item_cnt BETWEEN 1 AND 20 AND item_price > 0 AND item_price < 400000"""

RECENT_DEMAND = """
       avg(item_cnt) OVER recent AS item_cnt_mean,
       coalesce(stddev_samp(item_cnt) OVER recent, 0) AS item_cnt_std,
       lag(item_cnt, 1, 0) OVER pair AS item_cnt_shifted1,
       lag(item_cnt, 2, 0) OVER pair AS item_cnt_shifted2,
       lag(item_cnt, 3, 0) OVER pair AS item_cnt_shifted3,
       (item_cnt - item_cnt_shifted1 - item_cnt_shifted2 - item_cnt_shifted3) / 4 AS item_trend"""
PAIR_WINDOWS = """
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num),
       recent AS (PARTITION BY shop_id, item_id ORDER BY date_block_num ROWS 2 PRECEDING)"""

_MODEL_INPUTS = (
    """item_cnt item_cnt_mean item_cnt_std item_cnt_shifted1 item_cnt_shifted2
    item_cnt_shifted3 shop_mean shop_item_mean item_trend mean_item_cnt""".split()
)
_ALL_FEATURES = (
    """item_price mean_item_price item_cnt mean_item_cnt transactions item_price_unit
    hist_min_item_price hist_max_item_price price_increase price_decrease item_cnt_min item_cnt_max
    item_cnt_mean item_cnt_std item_cnt_shifted1 item_cnt_shifted2 item_cnt_shifted3 item_trend
    shop_mean item_mean shop_item_mean year_mean month_mean""".split()
)


def _impute_sql(columns: list[str], statistic: str, partition_by: str = "") -> str:
    window = f"PARTITION BY {partition_by}" if partition_by else ""
    return ", ".join(
        f"coalesce({column}, {statistic}({column}::DOUBLE) OVER ({window})) AS {column}"
        for column in columns
    )


def _join_latest_month_sql(monthly: str) -> str:
    """Return SQL that joins each request to its shop-item pair's latest row in ``monthly``."""
    return f"""
    SELECT *, date_block_num AS source_block
    FROM forecast_requests LEFT JOIN (
        FROM ({monthly})
        QUALIFY date_block_num = max(date_block_num) OVER (PARTITION BY shop_id, item_id)
    ) USING (shop_id, item_id)"""


ROLLING_WINDOW_FEATURES = f"""
SELECT date_block_num, shop_id, item_id, item_cnt,
       min(item_cnt) OVER recent AS item_cnt_min, max(item_cnt) OVER recent AS item_cnt_max,
       {RECENT_DEMAND}, lead(item_cnt) OVER pair AS item_cnt_month
FROM ({SELLING_MONTHS}) {PAIR_WINDOWS}
"""

PRICE_HISTORY_FEATURES = f"""
SELECT date_block_num, shop_id, item_id, item_cnt, item_price,
       floor(item_price / item_cnt) AS item_price_unit,
       min(item_price) OVER (PARTITION BY item_id) AS hist_min_item_price,
       max(item_price) OVER (PARTITION BY item_id) AS hist_max_item_price,
       item_price - hist_min_item_price AS price_increase,
       hist_max_item_price - item_price AS price_decrease
FROM ({SELLING_MONTHS})
"""

TARGET_MEAN_ENCODINGS = f"""
WITH labelled AS (
    SELECT if(date_block_num < 28, 'train', 'validation') AS split,
           date_block_num, shop_id, item_id,
           2013 + date_block_num // 12 AS year, date_block_num % 12 AS month, item_cnt_month,
           if(split = 'train', item_cnt_month, NULL) AS train_label
    FROM ({ROLLING_WINDOW_FEATURES})
    WHERE item_cnt_month IS NOT NULL AND date_block_num BETWEEN 3 AND 32)
SELECT * EXCLUDE (train_label),
       avg(train_label) OVER (PARTITION BY shop_id) AS shop_mean,
       avg(train_label) OVER (PARTITION BY item_id) AS item_mean,
       avg(train_label) OVER (PARTITION BY shop_id, item_id) AS shop_item_mean,
       avg(train_label) OVER (PARTITION BY year) AS year_mean,
       avg(train_label) OVER (PARTITION BY month) AS month_mean
FROM labelled
"""

_LABELLED = f"""
    FROM ({TARGET_MEAN_ENCODINGS})
    JOIN (SELECT * EXCLUDE (item_cnt, item_cnt_month) FROM ({ROLLING_WINDOW_FEATURES}))
         USING (date_block_num, shop_id, item_id)
    JOIN (SELECT * EXCLUDE (item_cnt, item_price) FROM ({PRICE_HISTORY_FEATURES}))
         USING (date_block_num, shop_id, item_id)
    JOIN ({MONTHLY_SALES_STATS}) USING (date_block_num, shop_id, item_id)"""


def _scoring_features_sql(features: list[str]) -> str:
    return f"""
    SELECT id, shop_id, item_id, source_block, {_impute_sql(features, "avg")}
    FROM (SELECT id, shop_id, item_id, source_block, {_impute_sql(features, "median", "shop_id")}
          FROM ({_join_latest_month_sql(_LABELLED)}))"""


ROLLING_TRAINING_FEATURES = f"""
SELECT split, date_block_num, shop_id, item_id, item_cnt, item_cnt_mean, item_cnt_std,
       item_cnt_shifted1, item_cnt_shifted2, item_cnt_shifted3,
       {_impute_sql(["shop_mean", "shop_item_mean"], "median", "split, shop_id")},
       item_trend, mean_item_cnt, item_cnt_month
FROM ({_LABELLED})
"""

ROLLING_SCORING_FEATURES = _scoring_features_sql(_MODEL_INPUTS)

ROLLING_FULL_FEATURE_TABLE = f"""
SELECT split, NULL::BIGINT AS id, date_block_num, shop_id, item_id, year, month,
       {_impute_sql(_ALL_FEATURES, "median", "split, shop_id")}, item_cnt_month
FROM ({_LABELLED})
UNION ALL BY NAME
SELECT 'scoring' AS split, 34 AS date_block_num, 2015 AS year, 9 AS month, * EXCLUDE (source_block)
FROM ({_scoring_features_sql(_ALL_FEATURES)})
"""

SUMMARY_STATISTICS = """
       count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value"""

ROLLING_FEATURE_PROFILE = f"""
WITH features AS (
    FROM ({ROLLING_TRAINING_FEATURES})
    UNION ALL BY NAME
    SELECT 'scoring' AS split, * FROM ({ROLLING_SCORING_FEATURES}))
SELECT split, column_name, {SUMMARY_STATISTICS}
FROM features UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_MODEL_INPUTS)}))
GROUP BY ALL
"""

_PROFILED_COLUMNS = [
    "date_block_num",
    "shop_id",
    "item_id",
    "year",
    "month",
    "item_cnt_month",
]
_PROFILED_BY_SPLIT = {
    **dict.fromkeys(
        ["train", "validation", "scoring"], _PROFILED_COLUMNS + _ALL_FEATURES
    ),
    "series": _PROFILED_COLUMNS + _ALL_FEATURES[:-5],
}
_PROFILE_ROWS = ", ".join(
    f"('{split}', '{name}')"
    for split, names in _PROFILED_BY_SPLIT.items()
    for name in names
)

ROLLING_TABLE_PROFILE = f"""
WITH features AS (
    FROM ({ROLLING_FULL_FEATURE_TABLE})
    UNION ALL BY NAME
    SELECT 'series' AS split, 2013 + floor(date_block_num / 12) AS year,
           (date_block_num % 12 + 12) % 12 AS month, *
    FROM ({ROLLING_WINDOW_FEATURES})
    NATURAL JOIN (SELECT * EXCLUDE (item_price) FROM ({PRICE_HISTORY_FEATURES}))
    NATURAL JOIN ({MONTHLY_SALES_STATS})),
stacked AS (
    SELECT split, column_name, value, true AS present
    FROM (SELECT split, COLUMNS({_PROFILED_COLUMNS + _ALL_FEATURES})::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (split)))))
SELECT split, column_name, value_count, null_count,
       * EXCLUDE (split, column_name, value_count, null_count)
FROM (SELECT split, column_name, count(present) - count(value) AS null_count, {SUMMARY_STATISTICS}
      FROM (VALUES {_PROFILE_ROWS}) listed(split, column_name) NATURAL LEFT JOIN stacked
      GROUP BY ALL)
"""

_LATEST_MONTH_MEASURES = ["item_cnt", "item_price", "mean_item_cnt"]

ITEM_MEDIAN_SCORING_FILL = f"""
WITH by_item AS (
    SELECT id, shop_id, item_id, source_block, {_impute_sql(_LATEST_MONTH_MEASURES, "median", "item_id")},
           CASE WHEN source_block IS NOT NULL THEN 'pair'
                WHEN count(source_block) OVER (PARTITION BY item_id) > 0 THEN 'item'
                ELSE 'overall' END AS filled_from
    FROM ({_join_latest_month_sql(SELLING_MONTHS)}))
SELECT * REPLACE ({_impute_sql(_LATEST_MONTH_MEASURES, "avg")}) FROM by_item
"""

ZERO_FILLED_ROLLING_FEATURES = f"""
SELECT date_block_num, shop_id, item_id, item_category_id, item_cnt,
       {RECENT_DEMAND}, lead(item_cnt) OVER pair AS item_cnt_month
FROM ({FULL_MONTH_PANEL}) JOIN products USING (item_id)
WHERE item_cnt BETWEEN 0 AND 20 AND item_price < 400000 {PAIR_WINDOWS}
"""
