"""DuckDB reference queries used by the tests to verify the ``baseline`` feature tables."""

_BASELINE_CTES = """
WITH groups AS (
    SELECT date_block_num, shop_id, item_id, item_price, month(sale_date)::INT AS month,
           year(sale_date)::INT AS year, sum(item_cnt_day)::BIGINT AS item_cnt_month
    FROM daily_sales
    WHERE item_price IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL),
pairs AS (
    SELECT shop_id, item_id, avg(item_cnt_month) AS mean_units,
           sum(item_cnt_month) FILTER (date_block_num = 33) AS last_units
    FROM groups GROUP BY ALL),
history AS (
    SELECT groups.*, item_category_id, coalesce(item_name, 'nan') AS item_name,
           coalesce(item_category_name, 'nan') AS item_category_name,
           coalesce(shop_name, 'nan') AS shop_name
    FROM groups LEFT JOIN products USING (item_id)
    LEFT JOIN item_categories USING (item_category_id) LEFT JOIN shops USING (shop_id)),
requests AS (
    SELECT id, shop_id, item_id, item_category_id, coalesce(item_name, '0') AS item_name,
           coalesce(item_category_name, '0') AS item_category_name,
           coalesce(shop_name, '0') AS shop_name
    FROM (SELECT * REPLACE (coalesce(item_category_id, 0) AS item_category_id)
          FROM forecast_requests LEFT JOIN products USING (item_id))
    LEFT JOIN item_categories USING (item_category_id) LEFT JOIN shops USING (shop_id)),
names AS (
    SELECT DISTINCT column_name, name
    FROM (FROM history UNION ALL BY NAME FROM requests)
    UNPIVOT (name FOR column_name IN (item_name, item_category_name, shop_name))),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY name) - 1 AS code FROM names)"""

_STATS_AND_CODES = """
       coalesce(mean_units, 0) AS item_cnt_mean,
       coalesce(last_units, 0)::BIGINT AS item_cnt_prev_month,
       (SELECT code FROM codes WHERE column_name = 'item_name' AND name = item_name)
           AS item_name_code,
       item_category_id,
       (SELECT code FROM codes
        WHERE column_name = 'item_category_name' AND name = item_category_name)
           AS item_category_name_code,
       (SELECT code FROM codes WHERE column_name = 'shop_name' AND name = shop_name)
           AS shop_name_code"""

NAME_VOCABULARY_CODES = f"{_BASELINE_CTES} SELECT column_name, name, code FROM codes"

BASELINE_TRAINING_FEATURES = f"""{_BASELINE_CTES}
SELECT CASE WHEN date_block_num < 33 THEN 'train' WHEN date_block_num = 33 THEN 'validation' END
           AS split,
       date_block_num, shop_id, item_id, item_price, month, year, {_STATS_AND_CODES},
       item_cnt_month, ln(1 + least(greatest(item_cnt_month, 0), 20)) AS label
FROM history LEFT JOIN pairs USING (shop_id, item_id)
"""

BASELINE_SCORING_FEATURES = f"""{_BASELINE_CTES}
SELECT id, 34 AS date_block_num, shop_id, item_id, 11 AS month, 2015 AS year, {_STATS_AND_CODES}
FROM requests LEFT JOIN pairs USING (shop_id, item_id)
"""
