"""DuckDB reference queries that the tests use to verify the final results of ``sales``."""

from tillcast.plans.ingest_sql import SALES_CSV_INGEST
from tillcast.plans.panels_sql import MONTHLY_SALES
from tillcast.plans.rolling_features_sql import PAIR_WINDOWS, RECENT_DEMAND

STREAM_MONTHLY_SALES = MONTHLY_SALES

STREAM_PAIR_RECENT_FEATURES = f"""
WITH months AS (
    SELECT date_block_num, shop_id, item_id, item_cnt_day AS item_cnt FROM ({MONTHLY_SALES})),
features AS (SELECT *, {RECENT_DEMAND} FROM months WHERE item_cnt BETWEEN 1 AND 20 {PAIR_WINDOWS})
SELECT shop_id, item_id, date_block_num, item_cnt, item_cnt_shifted1, item_cnt_shifted2,
       item_cnt_shifted3, item_cnt_mean, item_cnt_std, item_trend
FROM features
QUALIFY date_block_num = max(date_block_num) OVER (PARTITION BY shop_id, item_id)
"""

STREAM_CSV_MONTHLY_TOTALS = f"""
SELECT date_block_num, shop_id, count(*) AS record_count, sum(item_cnt_day)::BIGINT AS units,
       avg(item_price) AS avg_item_price
FROM ({SALES_CSV_INGEST}) WHERE status = 'ok' GROUP BY ALL
"""
