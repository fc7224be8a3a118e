import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_invalid_utf8_df,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.llm.tokens import reference_token_ids, plain_tokenizer
from tillcast.llm import tokenizing
from tillcast.llm.queries import token_file_counts
from tillcast.llm.token_counts import (
    TokenFormat,
    count_tokens,
    list_token_files,
    write_token_files,
)
from tillcast.llm.tokenizing import TextEncoder
from tillcast.sources.tables import create_report_table

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZ7.'é€я日😀\x00"]
FRAGMENTS += ["'s", "'ll", "<|endoftext|>", "the"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text()
    encoder = TextEncoder(tokenizer_json)
    assert (encoder.token_bytes is None) == bool(
        json.loads(tokenizer_json)["normalizer"]
    )
    return encoder, plain_tokenizer(request.param)


def assert_matches_reference_encoding(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_matches_reference_encoding(encoders, texts)


def test_trailing_whitespace_is_encoded_independently_of_next_text(encoders):
    assert_matches_reference_encoding(encoders, ["\n\n", "a", "b\n", "\n", "c"])


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    rng = random.Random(0)
    for _ in range(6):
        assert_matches_reference_encoding(encoders, [generate_text(rng, 700, "bb")])


@pytest.mark.parametrize("token_bytes, block_tokens", [(2, 1), (4, 7), (2, 1000)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    token_format = TokenFormat(separator=0x0101, token_bytes=token_bytes)
    # When adjacent, these two IDs contain the separator's bytes at an unaligned offset.
    filler = [0x0100, 0x0001] * 50
    doc_lengths = {
        "a b%.bin": [3, 0, 0, 60, 6, 1],
        "open.bin": [5, 20],
        "one.bin": [30],
        "no.bin": [],
    }
    expected = []
    for name, sizes in doc_lengths.items():
        tokens = [
            token
            for size in sizes
            for token in [*filler[:size], token_format.separator]
        ]
        is_terminated = name == "a b%.bin"
        content = np.array(
            tokens if is_terminated else tokens[:-1], token_format.dtype
        ).tobytes()
        (tmp_path / name).write_bytes(content + b"\x01")
        for i, size in enumerate(sizes):
            expected.append(
                (name, i, sum(sizes[:i]) + i, size, is_terminated or i + 1 < len(sizes))
            )
    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = create_report_table(
        spark, [(None, 8), ("file:/nowhere", None)], "path string, length long"
    )
    df = with_conflicting_columns(
        files_df.union(files_df).union(invalid_df), "first", "tokens", "ends"
    )
    counts = count_tokens(df, token_format, block_tokens)
    result = counts.withColumn("path", F.substring_index("path", "/", -1))
    assert collect_sorted_rows(result) == sorted(expected)


def test_token_counts_of_written_documents_match_reference(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b"]),
        (3, "one"),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(
        create_report_table(spark, rows, TEXT_SCHEMA), "path", "ids"
    )
    manifest = write_token_files(documents, str(tmp_path / "flat files"))
    doc_id_lookup = manifest.select(
        "path", F.posexplode("ids").alias("document", "doc_id")
    )
    counts = count_tokens(manifest, block_tokens=500).join(
        doc_id_lookup, ["path", "document"]
    )
    expected = [(i, len(reference_token_ids(text))) for i, text in rows]
    assert sorted(collect_sorted_rows(counts, "doc_id", "n_tokens"), key=str) == sorted(
        expected, key=str
    )


def test_rejects_separator_that_occurs_in_text(spark, tmp_path):
    with pytest.raises(Exception, match="also occurs within texts"):
        write_token_files(
            make_text_df(spark, ["!"]), str(tmp_path / "out"), TokenFormat(separator=0)
        )


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert count_tokens(
        write_token_files(make_text_df(spark, []), str(tmp_path / "out"))
    ).isEmpty()


def test_invalid_utf8_is_written_as_replacement_character(spark, tmp_path):
    write_token_files(make_invalid_utf8_df(spark, "a\ufffd"), str(tmp_path / "out"))
    [file] = (tmp_path / "out").glob("*.bin")
    assert np.fromfile(file, "<u2").tolist() == [
        *reference_token_ids("a\ufffd"),
        TokenFormat.separator,
    ]


def test_job_indexes_only_files_matching_pattern(spark, tmp_path):
    for name in ("train.ids", "other.bin"):
        np.array([5, 6, 2, 7], "<u4").tofile(tmp_path / name)
    counts = token_file_counts(
        spark, str(tmp_path), pattern="*.ids", separator=2, token_bytes=4
    )
    assert collect_sorted_rows(counts.drop("path")) == [
        (0, 0, 2, True),
        (1, 3, 1, False),
    ]
