import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    read_sample_rows,
    make_text_df,
    uses_python,
    with_conflicting_columns,
    split_words,
)
from tillcast.llm.mixing import (
    truncate_to_words,
    mix_sources,
    cyclic_weights,
    compute_source_targets,
)
from tillcast.llm.queries import source_mix
from tillcast.llm.splitting_tree import hypergeometric_quantile, split_quotas
from tillcast.sources.tables import create_report_table

SCHEMA = "doc_id long, source string, words long"


def reference_targets(sizes: dict) -> dict:
    """Compute targets for weights 1, 2 and 3, redistributing until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not capped:
            return targets | {name: w * scale for name, w in weights.items()}
        targets |= capped
        weights = {name: w for name, w in weights.items() if name not in capped}


def compute_targets(df):
    return compute_source_targets(df, cyclic_weights([1, 2, 3]), size_column="words")


@pytest.mark.parametrize(
    "urn", [(20, 7, 12), (5000, 1800, 2500), (9, 9, 4), (9, 0, 4), (0, 0, 0)]
)
def test_quantiles_match_hypergeometric_distribution(spark, urn):
    population, successes, draws = urn
    quantile = hypergeometric_quantile(
        *(F.lit(n).cast("long") for n in urn), (F.col("id") + 0.5) / 1000
    )
    observed = Counter(
        count for (count,) in spark.range(1000).select(quantile).collect()
    )
    for k in range(min(successes, draws) + 1):
        n_outcomes = math.comb(successes, k) * math.comb(
            population - successes, draws - k
        )
        assert observed[k] == pytest.approx(
            1000 * n_outcomes / math.comb(population, draws), abs=1
        )


@pytest.mark.parametrize("shards", [1, 300])
def test_split_quotas_assigns_each_block_once_with_random_shuffle_variance(
    spark, shards
):
    quotas = {"a": 20_000, "b": 9_999, "c": 2}
    df = create_report_table(spark, quotas.items(), "stream string, quota long")
    allocations = split_quotas(df, shards, seed=1).collect()
    totals, blocks = Counter(), defaultdict(list)
    for shard, stream, first_block, quota in allocations:
        totals[shard] += quota
        blocks[stream] += range(first_block, first_block + quota)
    assert all(
        sorted(blocks[stream]) == list(range(quota)) for stream, quota in quotas.items()
    )
    assert sorted(totals) == list(range(shards)) and np.ptp(list(totals.values())) <= 1
    variance = 30_000 / shards * 2 / 9 * (1 - 1 / shards)
    shard_quotas = [row.quota for row in allocations if row.stream == "a"]
    assert np.var(shard_quotas) == pytest.approx(variance, rel=0.25)


@pytest.fixture(scope="module")
def documents(spark):
    """Build skewed sources: one dominant, one capped immediately, one only after redistribution."""
    rng = random.Random(0)
    counts = {"web": 400, "Zines": 60, "books": 4, "édits": 50, None: 80}
    rows = [
        (name, rng.randint(1, 90))
        for name, count in counts.items()
        for _ in range(count)
    ]
    rows += [("web", 0), ("web", None), ("blank", 0), ("web", 3000)]
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    df = create_report_table(
        spark, [*indexed_rows, indexed_rows[460], (None, "books", 5)], SCHEMA
    )
    return with_conflicting_columns(
        df, "shard", "epoch", "stream", "block", "taken", "document"
    )


def test_targets_are_capped_and_redistributed(documents):
    targets = compute_targets(documents).collect()
    sizes = dict(documents.groupBy("source").sum("words").collect())
    assert {row.source: row.source_size for row in targets} == sizes
    assert {row.source: row.target for row in targets} == pytest.approx(
        reference_targets(sizes)
    )


def test_null_weight_gives_zero_target_even_if_budget_is_unmet(documents):
    weight = F.when(F.col("source") == "books", 1)
    targets = compute_source_targets(
        documents, weight, max_epochs=2, size_column="words"
    )
    [(source, size, target)] = targets.where("target != 0").collect()
    assert (source, target) == ("books", 2 * size)


@pytest.mark.parametrize("whole", [True, False])
def test_mix_meets_targets_in_disjoint_epochs(documents, whole):
    targets = compute_targets(documents)
    options = {
        "shards": 5,
        "block_words": 150,
        "whole_documents": whole,
        "size_column": "words",
    }
    mix = mix_sources(documents, targets, **options)
    sampled = mix.collect()
    input_counts = Counter(documents.collect())
    for source, size, target in targets.collect():
        group_rows = [row for row in sampled if row.document.source == source]
        max_words = max(row.words or 0 for row in input_counts if row.source == source)
        assert (
            abs(sum(row.taken for row in group_rows) - target)
            <= 0.5 + whole * max_words / 2
        )
        assert sum(row.taken < row.document.words for row in group_rows) <= (not whole)
        mix_counts = Counter(row.document for row in group_rows)
        for row in (row for row in input_counts if row.source == source and row.words):
            assert (
                target // size
                <= mix_counts[row] / input_counts[row]
                <= math.ceil(target / size)
            )
    for shard in range(5):
        group_rows = sorted(row[:2] for row in sampled if row.shard == shard)
        assert group_rows == [(shard, position) for position in range(len(group_rows))]
        assert len({row.document.source for row in sampled if row.shard == shard}) >= 4
    assert not uses_python(mix)


def test_mix_depends_on_seed_but_not_partitioning(documents, configure):
    def collect_mix(df, seed):
        mix = mix_sources(
            df, compute_targets(df), shards=3, seed=seed, size_column="words"
        )
        return collect_sorted_rows(mix, "shard", "position", "document.doc_id")

    baseline = collect_mix(documents, 0)
    reseeded = collect_mix(documents, 1)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert baseline == collect_mix(documents.repartition(7), 0) != reseeded


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_report_table(spark, [], SCHEMA)
    assert mix_sources(
        empty_df, compute_targets(empty_df), size_column="words"
    ).isEmpty()


def test_truncates_at_word_boundary(spark):
    df = make_text_df(spark, ["  one\ttwo \n three", "one", "", None])
    truncated = df.select(truncate_to_words(F.col("text"), F.lit(2))).collect()
    assert [text for (text,) in truncated] == ["  one\ttwo", "one", "", None]


def test_source_mix_accounts_for_every_document(spark, sample_dir):
    result = {row.doc_id: row for row in source_mix(spark, sample_dir).collect()}
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for document in read_sample_rows(sample_dir):
        row, source = result.pop(document["doc_id"]), document["source"]
        assert (
            row.size == len(split_words(document["text"]))
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[source] += row.size
        sampled_words[source] += row.taken
        targets[source] = row.target
    assert not result and targets == pytest.approx(reference_targets(sizes))
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_source_mix_counts_each_sample_once_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [(1, "one two", "a")] * 4 + [(None, "one two three", "a"), (None, None, "a")]
    df = create_report_table(spark, rows, "doc_id long, text string, source string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    result = (
        source_mix(spark, str(tmp_path)).select("doc_id", "size", "taken").collect()
    )
    assert Counter(map(tuple, result)) == {
        (1, 2, 2): 4,
        (None, 3, 3): 1,
        (None, 0, 0): 1,
    }
