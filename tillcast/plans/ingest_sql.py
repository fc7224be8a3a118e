"""DuckDB reference query used by the tests to verify the ``sales_csv_ingest`` result."""

_HEADERS = (
    "date",
    "date_block_num",
    "shop_id",
    "item_id",
    "item_price",
    "item_cnt_day",
)
_HEADER_CHECK = " AND ".join(
    f"len([n FOR n IN names IF n = '{name}']) = 1" for name in _HEADERS
)
_RAW_TEXT_COLUMNS = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}_text" for name in _HEADERS
)


def _parse_integer_sql(column: str, data_type: str) -> str:
    digits = rf"regexp_extract({column}_text, '^(-?[0-9]+)(\.0)?$', 1)"
    return f"TRY_CAST({digits} AS {data_type}) AS {column}"


SALES_CSV_INGEST = rf"""
WITH cut AS (
    SELECT *, [trim(f, ' "' || chr(13) || chr(65279)) FOR f IN string_split(line_text, ',')]
              AS fields
    FROM sales_csv_lines),
headers AS (SELECT file_name, fields AS names FROM cut WHERE line_no = 1),
texts AS (
    SELECT file_name, line_no, coalesce({_HEADER_CHECK}, false) AS good_header,
           len(fields) = len(names) AS complete, {_RAW_TEXT_COLUMNS}
    FROM cut LEFT JOIN headers USING (file_name)
    WHERE line_no > 1 AND trim(line_text, ' ' || chr(13)) <> ''),
typed AS (
    SELECT *,
           if(regexp_full_match(date_text, '\d\d\.\d\d\.\d\d\d\d') AND date_text NOT LIKE '%0000',
              try_strptime(date_text, '%d.%m.%Y')::DATE, NULL) AS sale_date,
           {_parse_integer_sql("date_block_num", "INT")}, {_parse_integer_sql("shop_id", "BIGINT")},
           {_parse_integer_sql("item_id", "BIGINT")},
           TRY_CAST(regexp_extract(item_price_text, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
               AS item_price,
           {_parse_integer_sql("item_cnt_day", "INT")}
    FROM texts)
SELECT file_name, line_no,
       CASE WHEN NOT good_header THEN 'bad_header'
            WHEN NOT complete THEN 'field_count'
            WHEN date_text <> '' AND sale_date IS NULL THEN 'bad_date'
            WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL
                 OR item_cnt_day IS NULL
                 OR (item_price_text <> '' AND isfinite(item_price) IS NOT TRUE) THEN 'bad_number'
            ELSE 'ok' END AS status,
       if(status = 'ok', sale_date, NULL) AS sale_date,
       if(status = 'ok', date_block_num, NULL) AS date_block_num,
       if(status = 'ok', shop_id, NULL) AS shop_id,
       if(status = 'ok', item_id, NULL) AS item_id,
       if(status = 'ok', item_price, NULL) AS item_price,
       if(status = 'ok', item_cnt_day, NULL) AS item_cnt_day
FROM typed
"""
