"""DuckDB reference queries used by the tests to verify the ``exploration`` results."""

from tillcast.plans.panels_sql import FULL_MONTH_PANEL
from tillcast.plans.records_sql import SALES_IN_FORECAST_SCOPE
from tillcast.plans.rolling_features_sql import (
    ROLLING_WINDOW_FEATURES,
    SCOPED_MONTHS,
    SELLING_MONTHS,
    SUMMARY_STATISTICS,
)

_MONTHS_WITH_SALES = f"{SCOPED_MONTHS} AND item_cnt > 0 AND item_price > 0"

SALES_NUMERIC_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, {SUMMARY_STATISTICS}
FROM (SELECT {column}::DOUBLE AS value FROM daily_sales LEFT JOIN products USING (item_id))
"""
    for column in "date_block_num shop_id item_id item_price item_cnt_day item_category_id".split()
)

SALES_DATE_COVERAGE = """
SELECT date_block_num, count(*) AS row_count, min(sale_date) AS first_date,
       max(sale_date) AS last_date, count(DISTINCT sale_date) AS sale_days,
       count(*) FILTER (sale_date IS NULL) AS undated_rows,
       count(*) FILTER (12 * (year(sale_date) - 2013) + month(sale_date) - 1 <> date_block_num)
           AS off_month_rows
FROM daily_sales GROUP BY ROLLUP (date_block_num)
"""

SALES_BREAKDOWN = f"""
WITH months AS (
    SELECT ((date_block_num % 12 + 12) % 12)::BIGINT AS month, item_category_id AS category,
           shop_id AS shop, item_cnt
    FROM ({_MONTHS_WITH_SALES}))
SELECT dimension, key_value, sum(item_cnt)::BIGINT AS item_cnt_sum, avg(item_cnt) AS item_cnt_mean
FROM months UNPIVOT (key_value FOR dimension IN (month, category, shop))
GROUP BY ALL
"""

UNITS_BOX_STATS = f"""
WITH fenced AS (
    SELECT item_cnt, quantile_cont(item_cnt, 0.25) OVER () AS p25,
           quantile_cont(item_cnt, 0.75) OVER () AS p75,
           item_cnt BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM ({_MONTHS_WITH_SALES}))
SELECT count(*) AS value_count, max(p25) AS p25, median(item_cnt) AS p50, max(p75) AS p75,
       min(item_cnt) FILTER (inside) AS whisker_low, max(item_cnt) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
"""


def _bin_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    bin_index = f"1 + floor(20 * ({column} - {low}) / nullif({high} - {low}, 0))"
    return f"least(coalesce({bin_index}, 1), 20)::INT"


UNITS_JOINT_HISTOGRAMS = f"""
WITH binned AS (
    SELECT {_bin_sql("item_cnt")} AS x, {_bin_sql("item_price")} AS item_price,
           {_bin_sql("transactions")} AS transactions
    FROM ({_MONTHS_WITH_SALES}))
SELECT y_name, coalesce(x, 0) AS x_bin, coalesce(y, 0) AS y_bin, count(*) AS cell_count
FROM binned UNPIVOT (y FOR y_name IN (item_price, transactions))
GROUP BY y_name, CUBE (x, y)
"""

MONTHLY_OUTLIER_SCREEN = f"""
SELECT date_block_num, shop_id, item_id, item_cnt, item_price,
       CASE WHEN item_cnt <= 0 THEN 'units_not_positive'
            WHEN item_price <= 0 THEN 'price_not_positive'
            WHEN item_cnt > 20 THEN 'units_outlier'
            WHEN item_price >= 400000 THEN 'price_outlier'
            ELSE 'kept' END AS verdict
FROM ({SCOPED_MONTHS})
"""

MONTHLY_STAGE_PROFILE = f"""
WITH staged AS (
    SELECT 'scoped' AS stage, * FROM ({SCOPED_MONTHS})
    UNION ALL SELECT 'positive', * FROM ({_MONTHS_WITH_SALES})
    UNION ALL SELECT 'kept', * FROM ({SELLING_MONTHS}))
SELECT stage, column_name, {SUMMARY_STATISTICS}
FROM staged UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (item_price, mean_item_price, item_cnt, mean_item_cnt, transactions))
GROUP BY ALL
"""

FULL_PANEL_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, {SUMMARY_STATISTICS}
FROM (SELECT {column}::DOUBLE AS value FROM ({FULL_MONTH_PANEL}))
"""
    for column in "item_price mean_item_price item_cnt mean_item_cnt transactions".split()
)

SPLIT_ROW_COUNTS = f"""
WITH series AS ({ROLLING_WINDOW_FEATURES}),
labelled AS (FROM series WHERE item_cnt_month IS NOT NULL),
counts (stage, row_count) AS (
    SELECT 'all_sales', count(*) FROM daily_sales
    UNION ALL SELECT 'scoped_sales', count(*) FROM ({SALES_IN_FORECAST_SCOPE})
    UNION ALL SELECT 'series', count(*) FROM series
    UNION ALL SELECT 'train', count(*) FROM labelled WHERE date_block_num BETWEEN 3 AND 27
    UNION ALL SELECT 'validation', count(*) FROM labelled WHERE date_block_num BETWEEN 28 AND 32
    UNION ALL SELECT 'test', count(*) FROM series WHERE date_block_num = 33)
SELECT stage, row_count,
       100 * row_count / nullif(max(row_count) OVER (PARTITION BY stage LIKE '%sales'), 0)
           AS share_percent
FROM counts
"""
