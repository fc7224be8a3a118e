"""DuckDB reference queries used by the tests to verify the ``audit`` results."""


def _unmatched_count_sql(key: str, dimension: str) -> str:
    return f"count(*) FILTER ({key} NOT IN (SELECT {key} FROM {dimension}))"


_CHECKS = {
    "daily_sales": {
        "sales_unlisted_item": _unmatched_count_sql("item_id", "products"),
        "sales_unlisted_shop": _unmatched_count_sql("shop_id", "shops"),
        "sales_null_date": "count(*) - count(sale_date)",
        "sales_null_price": "count(*) - count(item_price)",
        "sales_price_not_positive": "count(*) FILTER (item_price <= 0)",
        "sales_block_out_of_range": "count(*) FILTER (date_block_num NOT BETWEEN 0 AND 33)",
        "sales_repeated_key": "count(*) - count(DISTINCT (sale_date, shop_id, item_id))",
    },
    "products": {
        "products_unlisted_category": _unmatched_count_sql(
            "item_category_id", "item_categories"
        )
    },
    "forecast_requests": {
        "requests_unlisted_item": _unmatched_count_sql("item_id", "products"),
        "requests_unlisted_shop": _unmatched_count_sql("shop_id", "shops"),
        "requests_repeated_pair": "count(*) - count(DISTINCT (shop_id, item_id))",
    },
}

INPUT_INTEGRITY_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, {failure_count_sql} AS failing_rows "
    f"FROM {table}"
    for table, checks in _CHECKS.items()
    for name, failure_count_sql in checks.items()
)

REQUEST_HISTORY_COVERAGE = """
WITH pairs AS (
    SELECT shop_id, item_id, count(DISTINCT date_block_num) AS months,
           max(date_block_num) AS last_block
    FROM daily_sales GROUP BY ALL),
by_shop AS (
    SELECT shop_id, list(DISTINCT date_block_num) AS shop_blocks FROM daily_sales GROUP BY 1),
by_item AS (
    SELECT item_id, list(DISTINCT date_block_num) AS item_blocks FROM daily_sales GROUP BY 1)
SELECT id, shop_id, item_id,
       CASE WHEN months IS NOT NULL THEN 'pair'
            WHEN shop_blocks IS NOT NULL AND item_blocks IS NOT NULL THEN 'shop_and_item'
            WHEN item_blocks IS NOT NULL THEN 'item_only'
            WHEN shop_blocks IS NOT NULL THEN 'shop_only'
            ELSE 'none' END AS history,
       coalesce(months, 0) AS months_sold, last_block,
       coalesce(len(list_intersect(list_intersect(shop_blocks, item_blocks), [33, 32, 31, 28])),
                0)::INT AS lags_available
FROM forecast_requests LEFT JOIN pairs USING (shop_id, item_id)
LEFT JOIN by_shop USING (shop_id) LEFT JOIN by_item USING (item_id)
"""
