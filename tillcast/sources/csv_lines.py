"""Parse daily sales from untrusted CSV files, each with its own header.

Spark's CSV reader applies one header to all files and cannot report which line failed which
validation rule. This module reads lines as ``(file_name, line_no, line_text)`` rows and joins each
to its file's header layout, so a very large file is still parsed in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillcast.columns import DATE, PRICE, SALE_COLUMNS
from tillcast.functions.parsing import (
    parse_day_first_date,
    parse_decimal_number,
    parse_integer,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import repartition_if_small
from tillcast.sources.schemas import TABLE_SCHEMAS, csv_header
from tillcast.sources.scratch import materialize

# Stripped from both ends of a field: space, carriage return, byte-order mark and double quote.
FIELD_PADDING = ' \r\N{BYTE ORDER MARK}"'
OPTIONAL_COLUMNS = (DATE, PRICE)
ACCEPTED, BAD_HEADER = "ok", "bad_header"


def read_raw_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as one row per line, with the file path and input split offset."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to ``read_raw_lines`` rows, which must still be in read order."""
    lines = materialize(
        raw_lines.withColumn("position", F.monotonically_increasing_id())
    )
    split_key = ["file_name", "split_start"]
    splits = lines.groupBy(split_key).agg(
        F.count("*").alias("lines"), F.min("position").alias("first_position")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offset = cumulative_lines - F.col("lines") - F.col("first_position") + 1
    numbered = join_lookup(
        lines, splits.select(*split_key, offset.alias("offset")), split_key
    )
    return numbered.selectExpr("file_name", "position + offset AS line_no", "line_text")


def parse_sales_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each non-blank data line into a validation ``status`` and, if ``ok``, typed values.

    Other statuses identify the first failed rule: ``bad_header``, ``field_count``, ``bad_date`` or
    ``bad_number``. Pass ``headers`` when ``lines`` may not include the first line of each file.
    """
    is_record = (F.col("line_no") > 1) & (F.btrim("line_text", F.lit(" \r")) != "")
    data_lines = repartition_if_small(lines.where(is_record), "file_name", "line_no")
    layouts = _parse_header_layouts(lines if headers is None else headers)
    tokenized = join_lookup(data_lines, layouts, ["file_name"], base=lines).withColumn(
        "fields", _split_fields()
    )
    raw_fields = tokenized.withColumns(
        {
            f"{column}_text": _trim_field(
                F.try_element_at("fields", f"{column}_position")
            )
            for column in SALE_COLUMNS
        }
    )
    parsed = raw_fields.withColumns(
        {column: _parse_column(column) for column in SALE_COLUMNS}
    )
    validated = parsed.withColumn("status", _line_status())
    values = (
        F.when(F.col("status") == ACCEPTED, F.col(column)).alias(column)
        for column in SALE_COLUMNS
    )
    return validated.select("file_name", "line_no", "line_text", "status", *values)


def _split_fields() -> Column:
    return F.split("line_text", ",")


def _trim_field(field: Column) -> Column:
    return F.btrim(field, F.lit(FIELD_PADDING))


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return the field count and column positions for each file with a valid header.

    A valid header contains every expected column exactly once.
    """
    headers = lines.where("line_no = 1").select(
        "file_name", F.transform(_split_fields(), _trim_field).alias("names")
    )
    expected = sorted(map(csv_header, SALE_COLUMNS))
    actual = F.array_sort(F.filter("names", lambda name: name.isin(expected)))
    positions = (
        F.array_position("names", csv_header(column))
        .cast("int")
        .alias(f"{column}_position")
        for column in SALE_COLUMNS
    )
    return headers.where(actual == F.lit(expected)).select(
        "file_name", F.size("names").alias("field_count"), *positions
    )


def _parse_column(column: str) -> Column:
    text = F.col(f"{column}_text")
    if column == DATE:
        return parse_day_first_date(text)
    if column == PRICE:
        return parse_decimal_number(text)
    return parse_integer(text, TABLE_SCHEMAS["daily_sales"][column])


def _line_status() -> Column:
    def is_invalid_sql(column: str) -> str:
        non_empty_clause = (
            f" AND {column}_text != ''" if column in OPTIONAL_COLUMNS else ""
        )
        return f"({column} IS NULL{non_empty_clause})"

    bad_number = " OR ".join(
        is_invalid_sql(column) for column in SALE_COLUMNS if column != DATE
    )
    return (
        F.when(F.col("field_count").isNull(), BAD_HEADER)
        .when(F.size("fields") != F.col("field_count"), "field_count")
        .when(F.expr(is_invalid_sql(DATE)), "bad_date")
        .when(F.expr(bad_number), "bad_number")
        .otherwise(ACCEPTED)
    )
