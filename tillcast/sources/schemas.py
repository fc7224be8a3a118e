"""Input table schemas, declared as mappings from column name to Spark type."""

_SALE_SCHEMA = {
    "sale_date": "date",
    "date_block_num": "int",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "int",
}

TABLE_SCHEMAS = {
    "daily_sales": _SALE_SCHEMA,
    "products": {
        "item_id": "bigint",
        "item_name": "string",
        "item_category_id": "bigint",
    },
    "item_categories": {"item_category_id": "bigint", "item_category_name": "string"},
    "shops": {"shop_id": "bigint", "shop_name": "string"},
    "forecast_requests": {"id": "bigint", "shop_id": "bigint", "item_id": "bigint"},
    "sales_feed": {"record_id": "bigint", "sent_at": "timestamp_ntz", **_SALE_SCHEMA},
    "sales_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# CSV settings for the five source tables: file names, headers that differ from the column names,
# and the date format.
CSV_FILES = {
    "daily_sales": "sales_train.csv",
    "products": "items.csv",
    "item_categories": "item_categories.csv",
    "shops": "shops.csv",
    "forecast_requests": "test.csv",
}
CSV_HEADERS = {"sale_date": "date", "id": "ID"}
CSV_DATE_FORMAT = "dd.MM.yyyy"


def csv_header(column: str) -> str:
    return CSV_HEADERS.get(column, column)


def schema_ddl(table: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
