"""Column names and keys shared by all jobs.

A *block* is a month index starting at January 2013. A *pair* is a (shop, item) combination, and a
*cell* is a (block, shop, item) combination.
"""

DATE = "sale_date"
BLOCK = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
CATEGORY = "item_category_id"
PRICE = "item_price"
UNITS = "item_cnt_day"

REQUEST_ID = "id"
RECORD_ID = "record_id"
MONTH_UNITS = "item_cnt_month"
LABEL = "label"
PREDICTION = "prediction"

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
SCORING = "scoring"

SHOP_ITEM_KEYS = [SHOP, ITEM]
CELL_KEYS = [BLOCK, SHOP, ITEM]
SALE_COLUMNS = [DATE, BLOCK, SHOP, ITEM, PRICE, UNITS]
REQUEST_COLUMNS = [REQUEST_ID, SHOP, ITEM]


def lag_name(column: str, months: int) -> str:
    """Return the name of ``column`` lagged by ``months`` months, unchanged for a lag of 0."""
    return f"{column}_lag_{months}" if months else column
