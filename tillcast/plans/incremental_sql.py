"""DuckDB reference queries for ``incremental``, as full rebuilds from daily sales and the feed."""

from tillcast.plans.panels_sql import unit_lags_sql

SALES_WITH_FEED = """
SELECT *, false AS from_feed FROM daily_sales
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, sent_at), true AS from_feed FROM (SELECT DISTINCT * FROM sales_feed)
"""

MONTHLY_SALES_UPSERT = f"""
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day)::BIGINT AS item_cnt_day,
       avg(item_price) AS item_price, count(*) AS transactions,
       CASE WHEN bool_and(from_feed) THEN 'inserted' WHEN bool_or(from_feed) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM ({SALES_WITH_FEED}) GROUP BY ALL
"""

LAG_PANEL_REFRESH = f"""
WITH all_sales AS ({SALES_WITH_FEED}),
old_panel AS ({unit_lags_sql("daily_sales")}),
new_panel AS ({unit_lags_sql("all_sales")})
SELECT changed.*, if(old_panel.item_cnt_day IS NULL, 'inserted', 'updated') AS merge_action
FROM (FROM new_panel EXCEPT FROM old_panel) changed
LEFT JOIN old_panel USING (date_block_num, shop_id, item_id)
"""
