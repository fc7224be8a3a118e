import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    find_matching_pairs,
    generate_text,
    query_sample,
    extract_shingles,
    reference_connected_components,
    make_text_df,
    with_conflicting_columns,
)
from tillcast.llm.fragments import FragmentSizes, build_overlap_profiles
from tillcast.llm.jaccard_join import (
    SimilarityThreshold,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillcast.llm.queries import document_duplicates
from tillcast.llm.queries_sql import DOCUMENT_DUPLICATES
from tillcast.llm.shingles import shingle_sets
from tillcast.sources.tables import create_report_table

TINY_FRAGMENT_SIZES = FragmentSizes(postings_per_fragment=2000, frequent_documents=16)


def brute_force_groups(texts: list, width: int = 5, percent: int = 80) -> list[tuple]:
    shingles = {i: extract_shingles(text, width) for i, text in enumerate(texts)}
    edges = find_matching_pairs(
        shingles, lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    )
    return [
        (i, len(shingles[i]), root)
        for i, root in reference_connected_components(shingles, edges).items()
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold variants, exact duplicates, chained edits and shared-prefix texts."""
    rng = random.Random(0)
    original = generate_text(rng, 90)
    prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)
    ]
    chain = itertools.accumulate(
        range(25),
        lambda t, _: apply_random_edits(rng, t, 1),
        initial=generate_text(rng, 80),
    )
    prefixed = [f"{prefix} {generate_text(rng, rng.randint(2, 30))}" for _ in range(50)]
    corpus = [
        *variants,
        *variants[:1] * 40,
        *chain,
        *prefixed,
        long_text,
        apply_random_edits(rng, long_text, 99),
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(corpus, len(corpus))


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\x85\xa0", max_size=30)),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(samples, width):
    row_indices, hashes = shingle_sets(pa.array(samples, pa.string()), width)
    hashed = [set(hashes[row_indices == i]) for i in range(len(samples))]
    unhashed = [extract_shingles(text, width) for text in samples]
    assert len(hashes) == sum(map(len, unhashed))
    overlaps = [len(a & b) for a in hashed for b in hashed]
    assert overlaps == [len(a & b) for a in unhashed for b in unhashed]


def test_partial_overlaps_sum_to_pairwise_intersection_sizes(spark, texts):
    _, profiles = build_overlap_profiles(
        make_text_df(spark, texts).toDF("id", "text"), 5, TINY_FRAGMENT_SIZES
    )
    counts = {
        row.id: Counter(dict(zip(row.circles, row.counts)))
        for row in profiles.collect()
    }
    shingles = [extract_shingles(text) for text in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = counts.get(a, Counter()) & counts.get(b, Counter())
        assert overlap.total() == len(shingles[a] & shingles[b])


def test_groups_match_brute_force_with_small_fragments_and_tiles(
    spark, nothing_is_small, texts
):
    groups = find_near_duplicate_groups(
        make_text_df(spark, texts), sizes=TINY_FRAGMENT_SIZES, tile_rows=8
    )
    assert collect_sorted_rows(groups) == brute_force_groups(texts)


def test_finds_matches_between_non_leader_documents(spark):
    rng = random.Random(1)
    samples = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(4, 9)))
        for _ in range(250)
    ]
    groups = find_near_duplicate_groups(
        make_text_df(spark, samples), SimilarityThreshold(0.6, 1), tile_rows=16
    )
    expected = brute_force_groups(samples, width=1, percent=60)
    assert (
        collect_sorted_rows(groups) == expected
        and 20 < len({root for *_, root in expected}) < 220
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    samples = [
        "a b c d e f g h i",
        "A B c d e f g\th",
        "a b c d e f g",
        "É x",
        "é x",
        "É  X",
    ]
    samples += EDGE_CASE_TEXTS * 2
    rows = [*enumerate(samples), (1, samples[1]), (None, samples[0])]
    df = with_conflicting_columns(
        create_report_table(spark, rows, TEXT_SCHEMA), "component_id", "_surplus"
    )
    expected = brute_force_groups(samples)
    assert [root for *_, root in expected[:6]] == [0, 0, 2, 3, 4, 3]
    assert collect_sorted_rows(find_near_duplicate_groups(df)) == [
        (None, 5, None),
        *expected,
    ]
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        *((i,) for i, _, root in expected if i == root),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_text_df(spark, [])).isEmpty()


def test_document_duplicates_matches_reference_sql(spark, sample_dir):
    expected = query_sample(DOCUMENT_DUPLICATES, sample_dir, "documents")
    assert_same_rows(document_duplicates(spark, sample_dir).toArrow(), expected)
