"""Tests that high-cardinality aggregations scale their task count with the row count."""

import math
import re

import pytest

from tests.comparing import assert_matches_sql
from tillcast.operators import sizing
from tillcast.plans import audit, audit_sql, records, records_sql
from tillcast.sources.tables import read_table

ROWS_PER_TASK = 20


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "GROUPED_ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.mark.parametrize("count", [200, 1000])
def test_partition_size_stays_bounded_as_table_grows(spark, count):
    df = sizing.repartition_for_grouping(spark.range(count, numPartitions=1), "id")
    tasks = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    assert max(row_count for _, row_count in tasks) <= 2 * ROWS_PER_TASK


def test_audit_counts_all_violations_after_repartitioning(spark, awkward_dir):
    result = audit.input_integrity_audit(spark, awkward_dir)
    assert_matches_sql(result, audit_sql.INPUT_INTEGRITY_AUDIT, awkward_dir)


def test_deduplication_repartitions_before_aggregating(spark, awkward_dir, capsys):
    result = records.distinct_sales_records(spark, awkward_dir)
    result.explain()
    _, before_grouping = capsys.readouterr().out.split("Exchange")
    num_tasks = int(re.search(r"(\d+)\), REPARTITION", before_grouping)[1])
    assert "Aggregate" not in before_grouping
    assert num_tasks >= math.ceil(
        read_table(spark, awkward_dir, "daily_sales").count() / ROWS_PER_TASK
    )
    assert_matches_sql(result, records_sql.DISTINCT_SALES_RECORDS, awkward_dir)
