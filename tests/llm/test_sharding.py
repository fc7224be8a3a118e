import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_text_df,
    uses_python,
    with_conflicting_columns,
)
from tillcast.llm.queries import document_shards
from tillcast.llm.sharding import (
    assign_shards,
    equal_weights,
    find_records_to_move,
    shard_for_key,
    write_shards,
)
from tillcast.sources.tables import create_report_table

WEIGHTS = {0: 1, 1: 2, 7: 5}
NUM_RECORDS = 16_000


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.fixture(scope="module")
def assigned(spark):
    return assign_shards(spark.range(NUM_RECORDS).toDF("doc_id"), WEIGHTS)


def test_shards_are_sized_by_weight_without_python_udfs(assigned):
    assignments = collect_sorted_rows(assigned, "shard", "slot")
    assert_contiguous_slots(assignments)
    expected = {shard: NUM_RECORDS * weight / 8 for shard, weight in WEIGHTS.items()}
    assert Counter(shard for shard, _ in assignments) == pytest.approx(
        expected, rel=0.06
    )
    assert not uses_python(assigned)


def test_resharding_moves_only_necessary_records(assigned):
    scale_out_moves = collect_sorted_rows(
        find_records_to_move(assigned, WEIGHTS | {9: 2}), "new_shard"
    )
    assert set(scale_out_moves) == {(9,)} and len(scale_out_moves) == pytest.approx(
        NUM_RECORDS / 5, rel=0.06
    )
    scale_in_moves = find_records_to_move(assigned, {0: 1, 7: 5})
    assert collect_sorted_rows(scale_in_moves, "doc_id") == collect_sorted_rows(
        assigned.where("shard = 1"), "doc_id"
    )


def test_assignment_is_independent_of_partitioning_and_key_type(
    spark, assigned, configure
):
    expected = collect_sorted_rows(assigned)
    configure({"spark.sql.shuffle.partitions": "3"})
    reassigned_df = assign_shards(
        spark.range(NUM_RECORDS).toDF("doc_id").repartition(5), WEIGHTS
    )
    assert collect_sorted_rows(reassigned_df) == expected
    assert reassigned_df.where(
        shard_for_key(F.col("doc_id").cast("int"), WEIGHTS) != F.col("shard")
    ).isEmpty()


def test_write_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one"), (None, None)]
    df = with_conflicting_columns(
        create_report_table(spark, rows, TEXT_SCHEMA), "shard", "SLOT"
    )
    sharded_df = assign_shards(df, equal_weights(4), key_column="text")
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df.drop("shard", "slot")) == collect_sorted_rows(
        df.drop("shard", "slot")
    )
    assert_contiguous_slots(collect_sorted_rows(stored_df, "shard", "slot"))
    assert stored_df.select("text", "shard").distinct().count() == len(EDGE_CASE_TEXTS)


def test_empty_input_produces_empty_shards(spark):
    assert write_shards(assign_shards(make_text_df(spark, []), WEIGHTS)).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(F.lit(1), weights)


def test_document_shards_reports_sizes_checksums_and_shards(spark, tmp_path):
    make_text_df(spark, EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = document_shards(spark, str(tmp_path))
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (i, len(content) + 1, zlib.crc32(content)) for i, content in enumerate(contents)
    ]
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == expected
    assert result.where(
        "grown_shard NOT IN (shard, 16) OR shard NOT BETWEEN 0 AND 15"
    ).isEmpty()
