import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_invalid_utf8_df,
    generate_text,
    read_sample_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.llm.tokens import reference_token_ids
from tillcast.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tillcast.llm.packing_plan import (
    integer_partitions,
    nonnegative_least_squares,
    plan_packing,
)
from tillcast.llm.queries import packed_documents
from tillcast.sources.tables import create_report_table


def validate_sequence_lengths(packed: list) -> list[int]:
    """Assert that sequence ids and offsets are contiguous and return tokens per sequence."""
    lengths = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_integer_partitions_match_brute_force():
    candidates = (
        itertools.combinations_with_replacement(range(1, 13), n) for n in (1, 2, 3)
    )
    expected = [parts for parts in itertools.chain(*candidates) if sum(parts) == 12]
    assert sorted(integer_partitions(12, 3)) == sorted(expected)


@pytest.mark.parametrize("shape", [(30, 8), (12, 60)])
def test_nonnegative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(0)
    matrix = rng.random(shape)
    target = rng.random(shape[0])
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() == 0
        and neg_gradient.max() < 1e-7
        and abs(neg_gradient @ solution) < 1e-7
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 50) | st.integers(0, 10**11)))
def test_plan_packs_each_chunk_once_with_bounded_pattern_count(histogram):
    packed_counts = Counter()
    patterns = plan_packing(histogram, 30)
    for pattern in patterns:
        assert 0 < sum(pattern.lengths) <= 30 and pattern.repeats > 0
        for length in pattern.lengths:
            packed_counts[length] += pattern.repeats
    assert packed_counts == Counter(histogram) and len(patterns) < 300


def test_plan_is_optimal_where_greedy_packing_is_not():
    assert (
        sum(pattern.repeats for pattern in plan_packing({40: 600, 30: 1200}, 100))
        == 600
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    texts = [
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(80)),
        " a" * 63,
        " a" * 64,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    documents = with_conflicting_columns(
        create_report_table(spark, rows, TEXT_SCHEMA), "start", "ids"
    )
    chunks = with_conflicting_columns(
        chunk_documents(documents, window=64), "offset", "_rank", "_seat"
    )
    packed = pack_pieces(chunks, window=64)
    packed_rows = packed.collect()
    assert max(validate_sequence_lengths(packed_rows)) == 64

    assembled = assemble_sequences(packed, window=64, pad_id=9).collect()
    ids = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled}
    for row in assembled:
        assert ids[row.sequence_id][row.n_tokens :] == [9] * (64 - row.n_tokens)
    actual = Counter(
        (chunk.doc_id, chunk.start + i, ids[chunk.sequence_id][chunk.offset + i])
        for chunk in packed_rows
        for i in range(chunk.length)
    )
    expected = (
        (i, *token)
        for i, text in rows
        for token in enumerate([*reference_token_ids(text), 1])
    )
    assert actual == Counter(expected)
    repacked = pack_pieces(chunks.repartition(3), window=64)
    assert collect_sorted_rows(repacked) == collect_sorted_rows(packed)


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(chunk_documents(make_text_df(spark, [])))
    ).isEmpty()


def test_rejects_chunk_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            create_report_table(
                spark, [(1, 0, 9)], "doc_id int, start int, length int"
            ),
            window=8,
        )


def test_packed_documents_has_low_padding_and_valid_checksums(spark, larger_sample_dir):
    ids = {
        row["doc_id"]: [*reference_token_ids(row["text"]), 1]
        for row in read_sample_rows(larger_sample_dir)
    }
    packed = packed_documents(spark, larger_sample_dir).collect()
    for chunk in packed:
        tokens = np.array(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(tokens),
            len(ids[chunk.doc_id]),
        )
    lengths = validate_sequence_lengths(packed)
    assert sum(lengths) == sum(map(len, ids.values()))
    assert max(lengths) == 2048 and np.mean(lengths) > 0.98 * 2048


def test_invalid_utf8_is_tokenised_as_replacement_character(spark):
    [chunk] = chunk_documents(make_invalid_utf8_df(spark, "one \ufffd two")).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [
        *reference_token_ids("one \ufffd two"),
        1,
    ]
