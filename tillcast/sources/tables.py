"""Readers for the input tables in a data folder."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources import files
from tillcast.sources.csv_tables import read_csv_table
from tillcast.sources.schemas import CSV_DATE_FORMAT, CSV_FILES, schema_ddl


def locate_inputs(
    spark: SparkSession, data_dir: str, file_names: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Resolve each table to the path of the first of its ``file_names`` that exists.

    Fails fast with a single error that lists all missing inputs.
    """
    paths, missing = {}, []
    for table, names in file_names.items():
        existing_names = [
            name for name in names if files.exists(spark, f"{data_dir}/{name}")
        ]
        if existing_names:
            paths[table] = f"{data_dir}/{existing_names[0]}"
        else:
            missing.append(" or ".join(names))
    if missing:
        raise FileNotFoundError(f"Missing in {data_dir}: {'; '.join(missing)}")
    return paths


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, date_format: str = CSV_DATE_FORMAT
) -> list[DataFrame]:
    """Read tables with their declared schemas from ``NAME.parquet``, falling back to CSV."""
    paths = locate_inputs(
        spark, data_dir, {table: _file_names(table) for table in tables}
    )
    return [
        (
            read_csv_table(spark, path, table, date_format)
            if path.endswith(".csv")
            else spark.read.schema(schema_ddl(table)).parquet(path)
        )
        for table, path in paths.items()
    ]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def create_report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model scores, via Arrow so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _file_names(table: str) -> list[str]:
    return [f"{table}.parquet", *([CSV_FILES[table]] if table in CSV_FILES else [])]
