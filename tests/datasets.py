"""Synthetic input tables for the tests."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Small enough to verify by hand. Shop 0 sells item 0 in blocks 0, 2 and 3.
SAMPLE_SALES = [
    (date(2013, 1, 2), 0, 0, 0, 100.0, 1),
    (date(2013, 1, 15), 0, 0, 0, 120.0, 2),
    (date(2013, 1, 20), 0, 1, 1, 50.0, 25),
    (date(2013, 2, 3), 1, 0, 1, 50.0, -1),
    (date(2013, 3, 5), 2, 0, 0, 90.0, 4),
    (date(2013, 3, 6), 2, 1, 1, 60.0, 2),
    (date(2013, 4, 7), 3, 0, 0, 80.0, 5),
    (date(2013, 4, 8), 3, 0, 0, 85.0, 3),
]

HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"

# Synthetic CSV feed files; most lines are deliberately malformed.
CSV_FEED_FILES = {
    "plain.csv": [
        HEADER,
        "24.07.2014,18,1,9007199254740993,10.5,2.0",
        "24.07.2014,18,1,9007199254740993,10.5,2.0",
        ",18,-1,007,,-3",
        " \r",
        HEADER,
        "29.02.2014,13,1,2,1,1",
        "2014-07-24,18,1,2,1,1",
        "1.7.2014,18,1,2,1,1",
        "24.07.2014,18,1,2,1,5,1",
        "24.07.2014,18,1",
        "24.07.2014,18,1,2,1e3,1",
        "24.07.2014,18,1,2,NaN,1",
        "24.07.2014,18,1,2,1.,1",
        f"24.07.2014,18,1,2,{'9' * 400},1",
        "24.07.2014,18,1,2,1,1.5",
        "24.07.2014,18,1,2,1,2147483648",
        "24.07.2014,18,1,9223372036854775808,1,1",
        "24.07.2014,18,,2,1,1",
        "24.07.2014,18,\N{FULLWIDTH DIGIT ONE},2,1,1",
        "24.07.2014,18,1,2,1,1\N{LINE SEPARATOR}",
        "24.07.2014,18,1,2,1,\t1",
        '""',
    ],
    "reordered.csv": [
        '\N{BYTE ORDER MARK}"item_cnt_day","till","item_price","item_id","shop_id",'
        '"date_block_num","date"\r',
        '" 4.0 ","x","7.25","2","1","18","29.02.2016"\r',
    ],
    "short_header.csv": [
        "date,date_block_num,shop_id,item_id,item_cnt_day",
        "24.07.2014,18,1,2,1",
    ],
    "repeated_name.csv": [f"{HEADER},shop_id", "24.07.2014,18,1,2,1,1,1"],
    "upper_case.csv": [HEADER.upper(), "24.07.2014,18,1,2,1,1"],
    "header_only.csv": [HEADER],
}

EDGE_CASE_NAMES = [
    None,
    "",
    "nan",
    "0",
    "Tea",
    "tea",
    " tea ",
    "Tea",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    'a "b", c\\',
    "two\nlines",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{WRAPPED PRESENT}",
]


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table, rows in tables.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def enumerate_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (file_name, line_number, text)
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables, covering the edge cases their schemas allow.

    Includes negative and 64-bit ids, ids missing from the dimension tables, months outside the
    history range, months with no sales, an item and a shop with null prices, and one duplicated
    record that makes up a third of all rows.
    """
    rng = random.Random(11)
    shops = [-3, 0, 1, 2, 2**40, 2**40 + 1, 77]
    items = [-5, *range(10), 2**33, 2**33 + 1, 2**45, 900, 901]

    def make_sale(block: int) -> tuple:
        shop, item = rng.choice(shops), rng.choice(items)
        day = date(2013 + block // 12, block % 12 + 1, 1) + timedelta(
            rng.randrange(-2, 28)
        )
        typical_prices = [rng.randrange(1, 40) / 4 for _ in range(30)]
        price = rng.choice([None, 0.0, -1.0, 400000.0, *typical_prices])
        units = rng.choice([-2, 0, 1, 1, 1, 1, 2, 2, 3, 5, 20, 21, 2**31 - 1])
        if item == 3 or (shop == 2 and block >= 32):
            price = None
        return (day if rng.random() > 0.03 else None, block, shop, item, price, units)

    blocks = [block for block in range(-2, 37) if block not in (7, 20, 31)]
    sales = [
        make_sale(block) for block in blocks for _ in range(rng.choice([5, 25, 70]))
    ]
    sales += [(date(2015, 9, 9), 32, 1, 4, 2.5, 1)] * (len(sales) // 2)
    rng.shuffle(sales)

    base_time = datetime(2015, 11, 1)
    feed = [
        (2**35 + i, base_time + timedelta(hours=rng.randrange(200)), *make_sale(block))
        for i, block in enumerate(
            rng.choices([14, 28, 31, 33, 34, 34, 34, 34, 40], k=60)
        )
    ]
    feed += (
        [(1, base_time, None, 30, 555, 556, 1.0, 0)]
        + rng.choices(feed, k=20)
        + feed[:1] * 40
    )
    rng.shuffle(feed)

    requested_items = [item for item in [*items[:-1], 556, 557] if item != 6]
    pairs = [(shop, item) for shop in [*shops[1:], 555] for item in requested_items]
    pairs += pairs[20:26] * 3
    product_ids = [*items[:-2], 557]
    return {
        "daily_sales": sales,
        "sales_feed": feed,
        "products": [
            (
                item,
                EDGE_CASE_NAMES[i % len(EDGE_CASE_NAMES)],
                [0, 1, 2, 2**36, 99][i % 5],
            )
            for i, item in enumerate(product_ids)
        ],
        "item_categories": [
            (0, "Zero"),
            (1, None),
            (2, "books"),
            (2**36, "Books"),
            (5, "unused"),
        ],
        "shops": list(zip(shops[:-1], reversed(EDGE_CASE_NAMES[:6]), strict=True)),
        "forecast_requests": [(2**34 - 3 * n, *pair) for n, pair in enumerate(pairs)],
        "sales_csv_lines": [
            *enumerate_lines(CSV_FEED_FILES),
            ("headless.csv", 2, ",18,1,2,1,1"),
        ],
    }
