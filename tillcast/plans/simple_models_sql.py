"""Reference DuckDB SQL that the tests use to verify the ``simple_models`` jobs."""

from tillcast.plans.panels_sql import CALENDAR_UNIT_LAGS

# Panel rows for the training and validation months, with current and lagged demand.
DEMAND_PANEL = f"""
SELECT date_block_num, shop_id, item_id,
       least(greatest(coalesce(COLUMNS('item_cnt_day.*'), 0), 0), 20)
FROM ({CALENDAR_UNIT_LAGS}) WHERE date_block_num BETWEEN 13 AND 33
"""

LAST_MONTH_FORECAST = """
SELECT id, shop_id, item_id,
       least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) AS item_cnt_month
FROM forecast_requests
LEFT JOIN (FROM daily_sales WHERE date_block_num = 33) USING (shop_id, item_id)
GROUP BY ALL
"""

LAST_MONTH_FORECAST_EXPORT = f"""
SELECT unnest([1, 2]) AS delivery, id, item_cnt_month::DOUBLE AS item_cnt_month
FROM ({LAST_MONTH_FORECAST})
"""

NAIVE_FORECAST_BACKTEST = f"""
WITH forecasts AS (
    SELECT date_block_num, item_cnt_day AS demand, unnest([1, 2, 3, 6]) AS lag_months,
           unnest([item_cnt_day_lag_1, item_cnt_day_lag_2, item_cnt_day_lag_3, item_cnt_day_lag_6])
               AS forecast
    FROM ({DEMAND_PANEL}))
SELECT date_block_num, lag_months, count(*) AS cell_count,
       sqrt(avg(pow(forecast - demand, 2))) AS rmse,
       sqrt(avg(pow(ln(1 + forecast) - ln(1 + demand), 2))) AS log_rmse
FROM forecasts GROUP BY ALL
"""

CATEGORY_LINEAR_MODELS = f"""
WITH points AS (
    SELECT item_category_id, date_block_num, ln(1 + item_cnt_day_lag_1) AS x,
           ln(1 + item_cnt_day) AS y
    FROM ({DEMAND_PANEL}) JOIN products USING (item_id)),
lines AS (
    SELECT item_category_id, count(*) AS train_rows,
           if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
           if(min(x) = max(x), avg(y), regr_intercept(y, x)) AS intercept
    FROM points WHERE date_block_num < 33 GROUP BY ALL)
SELECT item_category_id, train_rows, slope, intercept, count(y) AS validation_rows,
       sqrt(avg(pow(intercept + slope * x - y, 2))) AS validation_rmse
FROM lines LEFT JOIN (FROM points WHERE date_block_num = 33) USING (item_category_id)
GROUP BY ALL
"""
