"""Tests that streams and merges match a full batch run regardless of batching and restarts."""

import os

import pytest

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.datasets import (
    CSV_FEED_FILES,
    make_edge_case_tables,
    write_table,
    write_tables,
)
from tillcast.plans.incremental import (
    LagPanelTable,
    MonthlySalesTable,
    lag_panel_refresh,
    merge_monthly_sales,
)
from tillcast.plans.incremental_sql import MONTHLY_SALES_UPSERT, SALES_WITH_FEED
from tillcast.plans.ingest_sql import SALES_CSV_INGEST
from tillcast.plans.panels_sql import unit_lags_sql
from tillcast.sources import files, stored_tables
from tillcast.sources.intake import SalesIngestor
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.tables import create_report_table
from tillcast.sources.versions import COMPLETE_MARKER
from tillcast.streaming import feed, feed_sql, runner, sales, sales_sql, scoring

STREAMS = [
    (feed.stream_feed_ingest, "sales_feed", feed_sql.STREAM_FEED_INGEST),
    (feed.stream_price_range_alerts, "sales_feed", feed_sql.STREAM_PRICE_RANGE_ALERTS),
    (feed.stream_period_encodings, "sales_feed", feed_sql.STREAM_PERIOD_ENCODINGS),
    (
        feed.stream_shop_daily_arrivals,
        "sales_feed",
        feed_sql.STREAM_SHOP_DAILY_ARRIVALS,
    ),
    (feed.stream_forecast_error, "sales_feed", feed_sql.STREAM_FORECAST_ERROR),
    (sales.stream_monthly_sales, "daily_sales", sales_sql.STREAM_MONTHLY_SALES),
    (
        sales.stream_pair_recent_features,
        "daily_sales",
        sales_sql.STREAM_PAIR_RECENT_FEATURES,
    ),
    (
        sales.stream_csv_monthly_totals,
        "sales_csv_lines",
        sales_sql.STREAM_CSV_MONTHLY_TOTALS,
    ),
]


class IncrementalSource:
    """A test data directory in which one table arrives incrementally, in two files."""

    def __init__(self, root, table):
        tables = make_edge_case_tables()
        self.table, self.rows = table, tables.pop(table)
        self.folder = root / "data" / f"{table}.parquet"
        self.data_dir = write_tables(root / "data", tables)
        self.output_dir = str(root / "output")
        is_csv = table == "sales_csv_lines"
        self.cut = len(CSV_FEED_FILES["plain.csv"]) if is_csv else len(self.rows) // 2

    def send_first(self):
        write_table(self.folder / "first.parquet", self.table, self.rows[: self.cut])

    def send_rest(self):
        write_table(self.folder / "rest.parquet", self.table, self.rows[self.cut :])

    def run(self, spark, job):
        return job(spark, self.data_dir, output_dir=self.output_dir)

    def run_and_crash(self, spark, job, after_storing: bool):
        """Run the job and fail it just before or after it writes its first completion marker."""
        original_create_marker = files.create_marker

        def failing_create_marker(session, path):
            if COMPLETE_MARKER not in path:
                return original_create_marker(session, path)
            if after_storing:
                original_create_marker(session, path)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(files, "create_marker", failing_create_marker)
            self.run(spark, job)

    def run_with_interruptions(self, spark, job):
        self.send_first()
        self.run(spark, job)
        self.send_rest()
        self.run_and_crash(spark, job, after_storing=False)
        self.run_and_crash(spark, job, after_storing=True)
        return self.run(spark, job)


@pytest.mark.parametrize(
    "job, table, sql", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, job, table, sql
):
    source = IncrementalSource(tmp_path, table)
    assert_matches_sql(source.run_with_interruptions(spark, job), sql, source.data_dir)


def test_requests_are_scored_exactly_once_by_single_saved_model(spark, tmp_path):
    source = IncrementalSource(tmp_path, "forecast_requests")
    predictions = source.run_with_interruptions(spark, scoring.stream_request_scoring)
    scored_requests = predictions.drop("item_cnt_month")
    assert_matches_sql(scored_requests, "FROM forecast_requests", source.data_dir)
    assert len(list(tmp_path.rglob("model.json"))) == 1


def test_late_arriving_return_retracts_pair_features(spark, tmp_path):
    def process_batch(name, rows):
        write_table(
            tmp_path / "daily_sales.parquet" / f"{name}.parquet", "daily_sales", rows
        )
        features = sales.stream_pair_recent_features(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
        return sorted((row.item_id, row.date_block_num) for row in features.collect())

    sales_rows = [
        (None, 3, 1, 1, 1.0, 2),
        (None, 3, 1, 2, 1.0, 2),
        (None, 5, 1, 2, 1.0, 1),
    ]
    assert process_batch("sales", sales_rows) == [(1, 3), (2, 5)]
    assert process_batch(
        "returns", [(None, 3, 1, 1, 1.0, -2), (None, 5, 1, 2, 1.0, -1)]
    ) == [(2, 3)]


def test_csv_files_in_directory_are_ingested_exactly_once(spark, tmp_path):
    def ingest_file(name):
        (tmp_path / name).write_bytes("\n".join(CSV_FEED_FILES[name]).encode())
        totals = sales.stream_csv_monthly_totals(
            spark, str(tmp_path), output_dir=str(tmp_path / "output"), raw_files="*.csv"
        )
        return {row.shop_id: row.units for row in totals.collect()}

    assert ingest_file("plain.csv") == {1: 4, -1: -3}
    assert ingest_file("reordered.csv") == {1: 8, -1: -3}


@pytest.mark.parametrize(
    "arrival", [(0, 1, 2), (2, 0, 1)], ids=["header first", "header later"]
)
def test_csv_files_can_span_size_limited_batches(spark, tmp_path, monkeypatch, arrival):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_TASK", 1)
    source = IncrementalSource(tmp_path, "sales_csv_lines")
    for mtime, remainder in enumerate(arrival):
        path = source.folder / f"{mtime}.parquet"
        lines = [line for line in source.rows if (line[1] - 1) % 3 == remainder]
        write_table(path, source.table, lines)
        os.utime(path, (mtime, mtime))
    totals = source.run(spark, sales.stream_csv_monthly_totals)
    assert_matches_sql(totals, sales_sql.STREAM_CSV_MONTHLY_TOTALS, source.data_dir)
    ingestor = SalesIngestor(spark, f"{source.output_dir}/streams/csv_monthly_totals")
    assert len(ingestor.deliveries.complete()) == 3
    assert_matches_sql(ingestor.outcomes(), SALES_CSV_INGEST, source.data_dir)


def test_merge_does_not_read_or_rewrite_unaffected_months(spark, tmp_path, monkeypatch):
    def make_feed_df(*ids_and_blocks):
        rows = [
            (record_id, None, None, block, 1, 1, 1.0, 2)
            for record_id, block in ids_and_blocks
        ]
        return create_report_table(spark, rows, schema_ddl("sales_feed"))

    monkeypatch.setattr(stored_tables, "SNAPSHOT_INTERVAL", 2)
    monthly = MonthlySalesTable(spark, str(tmp_path))
    monthly.build(make_feed_df((0, 5), (0, 6)))
    monthly.merge(make_feed_df((1, 5)))
    # Corrupt the other month's partition so that any attempt to read it fails.
    other_month_files = set(tmp_path.rglob("part=5/*.parquet"))
    for file in other_month_files:
        file.write_bytes(b"unreadable")
    for record_id in range(2, 5):
        monthly.merge(make_feed_df((record_id, 6), (2, 6)))
    assert collect_sorted_rows(monthly.table.read([6]), "units") == [(8,)]
    assert [folder.name for folder in tmp_path.glob("*/snapshot/part=*")] == ["part=6"]
    assert set(tmp_path.rglob("part=5/*.parquet")) == other_month_files


def test_batch_reads_only_affected_shop_buckets(spark, tmp_path):
    def process_batch(shop_id):
        path = tmp_path / "daily_sales.parquet" / f"{shop_id}.parquet"
        write_table(path, "daily_sales", [(None, 3, shop_id, 1, 1.0, 2)])
        return sales.stream_pair_recent_features(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )

    process_batch(1)
    # Corrupt the first shop's monthly state so that any attempt to read it fails.
    [state_file] = tmp_path.glob("streams/*/months/**/*.parquet")
    state_file.write_bytes(b"unreadable")
    assert collect_sorted_rows(process_batch(2), "shop_id") == [(1,), (2,)]


def test_merged_monthly_totals_match_full_rebuild(spark, tmp_path):
    source = IncrementalSource(tmp_path, "sales_feed")
    merged_df = source.run_with_interruptions(spark, merge_monthly_sales)
    assert_matches_sql(merged_df, MONTHLY_SALES_UPSERT, source.data_dir)


def test_refreshed_lag_panel_matches_full_rebuild(spark, tmp_path):
    source = IncrementalSource(tmp_path, "sales_feed")
    assert source.run_with_interruptions(spark, lag_panel_refresh).isEmpty()
    stored_df = LagPanelTable(spark, f"{source.output_dir}/lag_panel").table.read()
    assert_matches_sql(
        stored_df, unit_lags_sql(f"({SALES_WITH_FEED})"), source.data_dir
    )
