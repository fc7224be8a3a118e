"""Reference DuckDB SQL that the tests use to verify the ``records`` jobs."""

from tillcast.plans.panels_sql import IN_SCOPE

_SALE_COLUMNS = "sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day"

SALES_DENORMALIZED = f"""
SELECT {_SALE_COLUMNS}, item_name, item_category_id, item_category_name, shop_name
FROM daily_sales LEFT JOIN products USING (item_id)
LEFT JOIN item_categories USING (item_category_id) LEFT JOIN shops USING (shop_id)
"""

SALES_IN_FORECAST_SCOPE = f"SELECT {_SALE_COLUMNS} FROM daily_sales WHERE {IN_SCOPE}"

DISTINCT_SALES_RECORDS = (
    f"SELECT {_SALE_COLUMNS}, count(*) AS copies FROM daily_sales GROUP BY ALL"
)

SALES_TIME_ORDERED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY {_SALE_COLUMNS}) AS row_no, {_SALE_COLUMNS} FROM daily_sales
"""

EARLIEST_SALES_PREVIEW = f"""
SELECT row_no::INT AS row_no, {_SALE_COLUMNS} FROM ({SALES_TIME_ORDERED_EXPORT}) WHERE row_no <= 5
"""
