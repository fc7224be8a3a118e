"""Tests for CSV ingestion. All file contents are synthetic, and many are deliberately malformed."""

import csv
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.comparing import collect_sorted_rows
from tests.datasets import EDGE_CASE_NAMES, CSV_FEED_FILES, HEADER, enumerate_lines
from tillcast.plans.ingest import (
    build_column_report,
    load_source_files,
    sales_csv_ingest,
)
from tillcast.plans.records import sales_denormalized
from tillcast.sources.csv_lines import number_lines, parse_sales_lines, read_raw_lines
from tillcast.sources.csv_tables import read_csv_table
from tillcast.sources.intake import SalesIngestor
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.tables import read_table, read_tables, create_report_table

SOURCE_FILES = {
    "sales_train.csv": "item_cnt_day,extra,item_price,item_id,shop_id,date_block_num,date\n"
    "2.0,x,9.5,9007199254740993,1,0,02.01.2013\n"
    "-1,x,,5,1,0,\n"
    "1,x,NaN,5,1,0,\n",
    "items.csv": 'item_name,item_id,item_category_id\n"a, ""b""",9007199254740993,3\n',
    "item_categories.csv": "item_category_name,item_category_id\r\nBooks,3\r\n",
    "shops.csv": "\N{BYTE ORDER MARK}shop_name,shop_id\nNorth,1\n",
    "test.csv": "ID,shop_id,item_id\n7,1,5\n",
}


@pytest.fixture
def source_dir(tmp_path):
    for name, text in SOURCE_FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def test_columns_are_resolved_by_name_and_cast_to_schema(spark, source_dir):
    assert collect_sorted_rows(read_table(spark, str(source_dir), "daily_sales")) == [
        (None, 0, 1, 5, None, -1),
        (None, 0, 1, 5, None, 1),
        (date(2013, 1, 2), 0, 1, 9007199254740993, 9.5, 2),
    ]


def test_job_output_matches_for_csv_files_and_loaded_tables(spark, source_dir):
    report = load_source_files(spark, str(source_dir), output_dir=str(source_dir))
    load_dir = str(source_dir / "tables" / "load-000001")
    csv_rows = collect_sorted_rows(sales_denormalized(spark, str(source_dir)))
    assert report.count() == 16
    assert csv_rows == collect_sorted_rows(sales_denormalized(spark, load_dir))
    assert csv_rows[-1][-4:] == ('a, "b"', 3, "Books", "North")


def test_column_report_matches_hand_computed_statistics(spark, source_dir):
    def collect_column_stats(table_name):
        report = build_column_report(
            table_name, read_table(spark, str(source_dir), table_name)
        )
        return {column: tuple(stats) for _, column, *stats in report.collect()}

    assert collect_column_stats("daily_sales") == {
        "sale_date": (3, 2, 1, None),
        "date_block_num": (3, 0, 1, None),
        "shop_id": (3, 0, 1, None),
        "item_id": (3, 0, 2, None),
        "item_price": (3, 2, 1, 9.5),
        "item_cnt_day": (3, 0, 3, 2.0),
    }
    assert collect_column_stats("products")["item_name"] == (1, 0, 1, 6.0)


def test_error_lists_all_missing_inputs(spark, source_dir, tmp_path_factory):
    with pytest.raises(
        FileNotFoundError, match="sales_feed.parquet; sales_csv_lines.parquet"
    ):
        read_tables(spark, str(source_dir), "sales_feed", "shops", "sales_csv_lines")
    with pytest.raises(FileNotFoundError, match="; ".join(SOURCE_FILES)):
        load_source_files(spark, str(tmp_path_factory.mktemp("nothing")))


def test_edge_case_names_round_trip_through_csv(spark, tmp_path):
    names = [
        *EDGE_CASE_NAMES,
        "cr\rlf\r\nend\n",
        '""',
        "\\",
        "#1",
        "null",
        "  ",
        "\tx",
        "y" * 9000,
    ]
    with open(tmp_path / "shops.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([("shop_id", "shop_name"), *enumerate(names)])
    loaded = collect_sorted_rows(read_table(spark, str(tmp_path), "shops"))
    assert loaded == [(shop_id, name or None) for shop_id, name in enumerate(names)]


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("02.01.2013,0,1,5,1,1.5", "item_cnt_day: '1.5'"),
        ("02.01.2013,0,,5,1,1", "shop_id: ''"),
        ("02.01.2013,0,1,5,free,1", "item_price: 'free'"),
        ("2013/01/02,0,1,5,1,1", "sale_date: '2013/01/02'"),
    ],
)
def test_schema_violation_fails_the_job(spark, tmp_path, line, complaint):
    (tmp_path / "sales_train.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(PySparkException, match=complaint):
        read_table(spark, str(tmp_path), "daily_sales").collect()


def test_error_names_missing_column(spark, tmp_path):
    (tmp_path / "test.csv").write_text("shop_id,item_id\n1,2\n")
    with pytest.raises(ValueError, match="no column ID"):
        read_table(spark, str(tmp_path), "forecast_requests")


def test_supports_custom_date_format(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n2013-01-02,0,1,5,1,1\n")
    sales = read_csv_table(
        spark, str(tmp_path / "sales.csv"), "daily_sales", "yyyy-MM-dd"
    )
    assert sales.first().sale_date == date(2013, 1, 2)


@pytest.fixture
def lines(spark):
    return create_report_table(
        spark, enumerate_lines(CSV_FEED_FILES), schema_ddl("sales_csv_lines")
    )


def test_line_status_is_first_failed_validation_rule(lines):
    parsed = parse_sales_lines(lines)
    status_counts = Counter(
        status for (status,) in collect_sorted_rows(parsed, "status")
    )
    assert status_counts == {
        "ok": 4,
        "bad_header": 3,
        "field_count": 3,
        "bad_date": 4,
        "bad_number": 11,
    }
    assert [row[4:] for row in collect_sorted_rows(parsed.where("status = 'ok'"))] == [
        *[(date(2014, 7, 24), 18, 1, 9007199254740993, 10.5, 2)] * 2,
        (None, 18, -1, 7, None, -3),
        (date(2016, 2, 29), 18, 1, 2, 7.25, 4),
    ]


def test_ingestion_is_idempotent_and_quarantine_preserves_raw_text(
    spark, lines, tmp_path
):
    ingestor = SalesIngestor(spark, str(tmp_path))
    for _ in range(2):
        ingestor.take_in(lines, "monday")
    assert ingestor.sales().count() == 4
    quarantined = collect_sorted_rows(ingestor.quarantine())
    assert len(quarantined) == 21
    assert ("plain.csv", 11, "24.07.2014,18,1", "field_count") in quarantined


def test_ingests_new_files_incrementally_and_rejects_modified_files(
    spark, either_size, tmp_path
):
    def ingest(**new_files):
        for name, units in new_files.items():
            records = (f"02.01.2013,0,1,5,1,{count}" for count in units)
            (tmp_path / f"{name}.csv").write_text("\n".join([HEADER, *records]))
        options = {"output_dir": str(tmp_path / "output"), "raw_files": "*.csv"}
        return collect_sorted_rows(
            sales_csv_ingest(spark, str(tmp_path), **options), "item_cnt_day"
        )

    assert ingest(monday=[1]) == [(1,)]
    assert ingest(tuesday=[2, 2]) == ingest() == [(1,), (2,), (2,)]
    assert len(list(tmp_path.glob("output/intake/*"))) == 2
    with pytest.raises(ValueError, match="monday.csv was taken in before"):
        ingest(monday=[7])


def test_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        name: [f"{name} {n}\r" if n % 7 else "" for n in range(150)]
        for name in ("a", "b")
    }
    for name, file_lines in files.items():
        (tmp_path / name).write_bytes("\n".join(file_lines).encode())
    numbered = collect_sorted_rows(
        number_lines(read_raw_lines(spark.read, str(tmp_path)))
    )
    assert [(path[-1], *rest) for path, *rest in numbered] == enumerate_lines(files)


def test_file_ingestion_matches_in_memory_line_parsing(spark, lines, tmp_path):
    for name, file_lines in CSV_FEED_FILES.items():
        (tmp_path / name).write_bytes("\n".join(file_lines).encode())
    result = sales_csv_ingest(spark, str(tmp_path), raw_files="*.csv")
    actual = [
        (path.rsplit("/")[-1], *rest) for path, *rest in collect_sorted_rows(result)
    ]
    assert actual == collect_sorted_rows(parse_sales_lines(lines).drop("line_text"))
