"""Reference DuckDB SQL that the tests use to verify the ``panels`` jobs."""

from collections.abc import Sequence


def active_cells_sql(sales: str) -> str:
    """Return SQL for each month's active shop-item grid in ``sales``, with units and mean price."""
    return f"""
    SELECT date_block_num, shop_id, item_id,
           coalesce(sum(item_cnt_day), 0)::BIGINT AS item_cnt_day,
           coalesce(avg(item_price), 0) AS item_price
    FROM (SELECT DISTINCT date_block_num, shop_id FROM {sales})
    JOIN (SELECT DISTINCT date_block_num, item_id FROM {sales}) USING (date_block_num)
    LEFT JOIN {sales} USING (date_block_num, shop_id, item_id)
    GROUP BY ALL"""


def lag_joins_sql(cells: str, lags: Sequence[int] = (1, 2, 3, 6)) -> str:
    """Return one LEFT JOIN per monthly lag, matching alias ``c`` to ``cells`` by shop and item."""
    return "".join(
        f"""
    LEFT JOIN {cells} l{lag} ON l{lag}.date_block_num = c.date_block_num - {lag}
         AND l{lag}.shop_id = c.shop_id AND l{lag}.item_id = c.item_id"""
        for lag in lags
    )


def unit_lags_sql(sales: str) -> str:
    return f"""
    WITH cells AS ({active_cells_sql(sales)})
    SELECT c.date_block_num, c.shop_id, c.item_id, c.item_cnt_day,
           l1.item_cnt_day AS item_cnt_day_lag_1, l2.item_cnt_day AS item_cnt_day_lag_2,
           l3.item_cnt_day AS item_cnt_day_lag_3, l6.item_cnt_day AS item_cnt_day_lag_6
    FROM cells c {lag_joins_sql("cells")}"""


def encodings_sql(sales: str) -> str:
    return " UNION ALL ".join(f"""
    SELECT '{key}' AS key_name, {key} AS key_value, date_block_num,
           avg(item_price) AS avg_item_price, sum(item_cnt_day)::BIGINT AS sum_item_cnt_day,
           avg(item_cnt_day) AS avg_item_cnt_day
    FROM {sales} LEFT JOIN products USING (item_id)
    WHERE {key} IS NOT NULL
    GROUP BY ALL""" for key in ("item_id", "shop_id", "item_category_id"))


IN_SCOPE = """shop_id IN (SELECT shop_id FROM forecast_requests)
      AND item_id IN (SELECT item_id FROM forecast_requests)"""

MONTHLY_SALES = """
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day)::BIGINT AS item_cnt_day,
       avg(item_price) AS item_price, count(*) AS transactions
FROM daily_sales GROUP BY ALL
"""

MONTHLY_SALES_STATS = """
SELECT date_block_num, shop_id, item_id, item_category_id,
       coalesce(sum(item_price), 0) AS item_price, avg(item_price) AS mean_item_price,
       sum(item_cnt_day)::BIGINT AS item_cnt, avg(item_cnt_day) AS mean_item_cnt,
       count(*) AS transactions
FROM daily_sales JOIN products USING (item_id)
GROUP BY ALL
"""

PERIOD_ENCODINGS = encodings_sql("daily_sales")

ACTIVE_MONTH_PANEL = active_cells_sql("daily_sales")

CALENDAR_UNIT_LAGS = unit_lags_sql("daily_sales")

FULL_MONTH_PANEL = f"""
WITH scoped AS (FROM ({MONTHLY_SALES_STATS}) WHERE {IN_SCOPE}),
shop_months AS (
    SELECT shop_id, unnest(range(34))::INT AS date_block_num
    FROM (SELECT DISTINCT shop_id FROM scoped)),
item_months AS (
    SELECT item_id, unnest(range(34))::INT AS date_block_num
    FROM (SELECT DISTINCT item_id FROM scoped))
SELECT date_block_num, shop_id, item_id,
       2013 + date_block_num // 12 AS year, date_block_num % 12 AS month,
       coalesce(item_price, 0) AS item_price, coalesce(mean_item_price, 0) AS mean_item_price,
       coalesce(item_cnt, 0) AS item_cnt, coalesce(mean_item_cnt, 0) AS mean_item_cnt,
       coalesce(transactions, 0) AS transactions
FROM shop_months JOIN item_months USING (date_block_num)
LEFT JOIN scoped USING (date_block_num, shop_id, item_id)
"""


def _prior_months_aggregate_sql(aggregate: str, *keys: str) -> str:
    key_condition = " AND ".join(f"e.{key} = c.{key}" for key in keys)
    return f"""(SELECT {aggregate} FROM cells e
        WHERE {key_condition} AND e.date_block_num < c.date_block_num)"""


POINT_IN_TIME_FEATURES = f"""
WITH cells AS (
    SELECT date_block_num, shop_id, item_id, sum(item_cnt_day)::BIGINT AS item_cnt,
           min(item_price) FILTER (item_price > 0) AS low,
           max(item_price) FILTER (item_price > 0) AS high
    FROM daily_sales GROUP BY ALL)
SELECT date_block_num, shop_id, item_id, item_cnt,
       {_prior_months_aggregate_sql("avg(e.item_cnt)", "shop_id", "item_id")} AS shop_item_mean,
       {_prior_months_aggregate_sql("avg(e.item_cnt)", "item_id")} AS item_mean,
       {_prior_months_aggregate_sql("avg(e.item_cnt)", "shop_id")} AS shop_mean,
       {_prior_months_aggregate_sql("min(e.low)", "item_id")} AS hist_min_item_price,
       {_prior_months_aggregate_sql("max(e.high)", "item_id")} AS hist_max_item_price
FROM cells c
"""
