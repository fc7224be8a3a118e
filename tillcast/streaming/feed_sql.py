"""DuckDB reference queries that the tests use to verify the final results of ``feed``."""

from tillcast.plans.panels_sql import encodings_sql
from tillcast.plans.simple_models_sql import LAST_MONTH_FORECAST

_DISTINCT_RECORDS = "(SELECT DISTINCT * FROM sales_feed)"

STREAM_FEED_INGEST = f"""
SELECT record_id, sent_at, sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
       item_category_id
FROM {_DISTINCT_RECORDS} LEFT JOIN products USING (item_id)
"""

STREAM_PRICE_RANGE_ALERTS = f"""
WITH ranges AS (
    SELECT item_id, min(item_price) AS hist_min_item_price, max(item_price) AS hist_max_item_price
    FROM daily_sales WHERE item_price > 0 GROUP BY ALL)
SELECT record_id, shop_id, item_id, item_price, hist_min_item_price, hist_max_item_price,
       if(item_price < hist_min_item_price, 'below', 'above') AS direction
FROM {_DISTINCT_RECORDS} JOIN ranges USING (item_id)
WHERE item_price NOT BETWEEN hist_min_item_price AND hist_max_item_price
"""

STREAM_PERIOD_ENCODINGS = encodings_sql(_DISTINCT_RECORDS)

STREAM_SHOP_DAILY_ARRIVALS = f"""
SELECT shop_id, sent_at::DATE AS sent_day, count(*) AS record_count,
       sum(item_cnt_day)::BIGINT AS units,
       count(*) FILTER (date_block_num < 34) AS closed_month_records,
       max(sent_at::DATE - sale_date)::INT AS max_delay_days
FROM {_DISTINCT_RECORDS} GROUP BY ALL
"""

STREAM_FORECAST_ERROR = f"""
WITH outcomes AS (
    SELECT id, shop_id, item_cnt_month AS forecast,
           least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) AS actual
    FROM ({LAST_MONTH_FORECAST})
    LEFT JOIN (FROM {_DISTINCT_RECORDS} WHERE date_block_num = 34) USING (shop_id, item_id)
    GROUP BY ALL)
SELECT shop_id, count(*) AS request_count, sum(forecast)::BIGINT AS forecast_units,
       sum(actual)::BIGINT AS actual_units, sqrt(avg(pow(forecast - actual, 2))) AS rmse
FROM outcomes GROUP BY ALL
"""
