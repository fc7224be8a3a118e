import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import reference_connected_components
from tillcast.llm.components import connected_components
from tillcast.llm.expressions import random_sort_key, prefix_scan
from tillcast.llm.numbering import with_exclusive_prefix_sums
from tillcast.sources.tables import create_report_table


def test_distributed_components_handle_chains_stars_and_random_edges(
    spark, nothing_is_small
):
    rng = random.Random(0)
    chain = rng.sample(range(-150, 150), 300)
    edges = [*zip(chain, chain[1:]), *((2**62, leaf) for leaf in range(1000, 1200))]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    df = create_report_table(
        spark, [*edges, *edges[:9], (5, None), (9999, 9999)], "x long, y long"
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert collect_sorted_rows(connected_components(df)) == expected


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(
        create_report_table(spark, [], "x long, y long")
    ).isEmpty()


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_prefix_sums_match_sequential_scan_for_any_partitioning(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = spark.range(500).selectExpr("id", "id % 3 = 0 AS side")
    df = df.withColumn("lot", random_sort_key("id"))
    increments = {"place": F.lit(1), "before": F.col("id")}
    result = with_exclusive_prefix_sums(
        df, increments, ["side"], F.col("lot")
    ).collect()
    for side in (False, True):
        ordered = sorted(
            (row for row in result if row.side == side), key=lambda row: row.lot
        )
        expected = [
            (i, sum(row.id for row in ordered[:i])) for i in range(len(ordered))
        ]
        assert [(row.place, row.before) for row in ordered] == expected


def test_prefix_scan_handles_varying_array_lengths(spark):
    values = F.slice(F.lit([3, 1, 4, 1, 5, 9, 2, 6, 5]), 1, F.col("id").cast("int"))
    scans = (
        spark.range(10)
        .select(prefix_scan(values), prefix_scan(values, F.greatest))
        .collect()
    )
    sums = [3, 4, 8, 9, 14, 23, 25, 31, 36]
    maxima = [3, 3, 4, 4, 5, 9, 9, 9, 9]
    assert [tuple(row) for row in scans] == [(sums[:n], maxima[:n]) for n in range(10)]
