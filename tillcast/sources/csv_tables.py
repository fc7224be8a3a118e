"""Read typed tables from CSV files with a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.parsing import finite_or_null, parse_integer
from tillcast.sources.schemas import CSV_DATE_FORMAT, TABLE_SCHEMAS, csv_header


def read_csv_table(
    spark: SparkSession, path: str, table: str, date_format: str = CSV_DATE_FORMAT
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files with the same header, as the named input table.

    By default, Spark applies a schema by position and turns malformed values into nulls. This
    reader matches columns by header name and fails on a malformed value, reporting the column and
    raw text. Integer columns must not be empty; other empty fields are read as null.
    """
    schema = TABLE_SCHEMAS[table]
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        # Only name columns can contain line breaks; large tables stay splittable without multiLine.
        multiLine="string" in schema.values(),
    )
    missing = [
        csv_header(column)
        for column in schema
        if csv_header(column) not in raw_df.columns
    ]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    typed_columns = [
        _parse_or_fail(
            raw_df[csv_header(column)], data_type, date_format, f"{table}.{column}"
        ).alias(column)
        for column, data_type in schema.items()
    ]
    return raw_df.select(typed_columns)


def _parse_or_fail(
    text: Column, data_type: str, date_format: str, column: str
) -> Column:
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    text = F.coalesce(F.trim(text), F.lit(""))
    if data_type == "date":
        value = F.try_to_date(text, date_format)
        is_missing = text == ""
    elif data_type == "double":
        value = finite_or_null(text.try_cast("double"))
        is_missing = F.lower(text).isin("", "nan")
    else:
        value = parse_integer(text, data_type)
        is_missing = F.lit(False)
    parse_error = F.raise_error(
        F.format_string(f"{column}: '%s' is not a valid {data_type}", text)
    )
    return F.when(~is_missing, F.coalesce(value, parse_error))
