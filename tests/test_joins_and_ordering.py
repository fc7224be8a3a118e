import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import take_first_rows, number_rows
from tillcast.operators.sizing import (
    estimate_memory_bytes,
    fits_broadcast,
    is_within_broadcast_threshold,
    with_reliable_size_estimate,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_report_table

NUM_ROWS = 24_000


def make_skewed_df(spark, hot_key: str):
    """Return a DataFrame in which half the rows share the same key."""
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_matches_plain_join(spark, either_size, how):
    key_expr = "element_at(array(7, NULL, id), int(id % 3) + 1) AS key"
    df = spark.range(0, 90, 1, 6).selectExpr("id", key_expr)
    lookup_rows = [(7, "hot"), (2, "cold"), (None, "null")]
    lookup = create_report_table(spark, lookup_rows, "key bigint, name string")
    assert collect_sorted_rows(
        join_lookup(df, lookup, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_hot_key_is_distributed_across_partitions(
    spark, nothing_is_small, configure, hot_value
):
    configure({"spark.sql.shuffle.partitions": "32"})
    lookup = spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS value")
    assert (
        get_max_partition_size(
            join_lookup(make_skewed_df(spark, hot_value), lookup, ["key"])
        )
        < NUM_ROWS / 5
    )


def test_overestimated_aggregate_is_broadcastable_once_measured(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20kb"})
    summary = spark.range(100_000).groupBy(F.pmod("id", F.lit(3)).alias("key")).count()
    assert not is_within_broadcast_threshold(summary)
    assert is_within_broadcast_threshold(with_reliable_size_estimate(summary))
    assert not is_within_broadcast_threshold(
        with_reliable_size_estimate(spark.range(100_000))
    )


@pytest.mark.parametrize(
    "value, expected",
    [
        ("1", 8),
        ("string(NULL)", 8),
        ("'äb'", 8 + 3),
        ("array(1, 2, 3)", 8 + 24),
        ("array('ab', NULL)", 8 + 10 + 8),
        ("struct(1, map(1, 'ab'))", 8 + 8 + 8 + 16 + 18),
    ],
)
def test_memory_estimate_reflects_column_values(spark, value, expected):
    assert estimate_memory_bytes(
        spark.range(2).selectExpr(f"{value} AS value")
    ) == 2 * (8 + expected)


def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1mb"})
    keys_df = spark.range(0, 1000, 1, 1).toDF("key")
    small_lookup, large_lookup = (
        materialize(keys_df.withColumn("zeros", F.array_repeat(F.lit(0), n)))
        for n in (2, 2000)
    )
    assert is_within_broadcast_threshold(large_lookup) and not fits_broadcast(
        large_lookup, ["key"]
    )
    assert fits_broadcast(small_lookup, ["key"])
    joined_df = join_lookup(keys_df, large_lookup, ["key"], stored=True)
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.where("size(zeros) = 2000").count() == 1000


def test_rows_are_numbered_within_groups_with_nulls_last(spark, either_size):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), rng.choice([None, 5, 5, rng.randrange(99)]))
        for _ in range(300)
    ]
    df = create_report_table(spark, rows, "part string, value int")
    rows.sort(key=lambda row: (row[1] is None, row[1]))
    expected = [
        (row_number, *row)
        for group in "ab"
        for row_number, row in enumerate(row for row in rows if row[0] == group)
    ]
    numbered_df = number_rows(df, ["value"], "place", groups=["part"], start=0)
    assert collect_sorted_rows(numbered_df) == sorted(expected)


def test_sorted_files_are_balanced_and_ordered_by_name(
    spark, nothing_is_small, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "12"})
    numbered_df = number_rows(
        make_skewed_df(spark, "7"), ["key"], "place", path=str(tmp_path / "sorted")
    )
    parts = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(tmp_path.glob("*/part-*"))
    ]
    keys = [key for part in parts for key in part]
    assert keys == sorted(keys)
    assert max(map(len, parts)) < NUM_ROWS / 5
    assert collect_sorted_rows(numbered_df) == list(enumerate(keys, start=1))


def test_take_first_rows_assigns_distinct_row_numbers_to_duplicates(spark):
    df = create_report_table(spark, [(None,), (2,), (1,), (1,), (3,)], "value int")
    assert collect_sorted_rows(take_first_rows(df, ["value"], 3, "place")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
