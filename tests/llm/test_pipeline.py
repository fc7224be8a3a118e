import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.tokens import reference_token_ids
from tillcast.cli import find_module_jobs, main
from tillcast.llm import queries
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_report_table

NUM_CLEAN_DOCUMENTS = 150


@pytest.fixture(scope="module")
def stages(spark):
    """Collect the input and each stage's output for clean documents plus injected edge cases."""
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), k=NUM_CLEAN_DOCUMENTS)
    texts = [
        generate_text(rng, rng.randint(100, 400), language) for language in languages
    ]
    rows = [
        (i, texts[i], languages[i], ["a", "b", None][i % 3])
        for i in range(NUM_CLEAN_DOCUMENTS)
    ]
    rows += [
        rows[3],
        (200, None, "aa", "a"),
        (201, "", None, None),
        (202, "the quick brown fox jumps over the lazy dog " * 9, None, "a"),
        (210, texts[0], languages[0], "b"),
        (211, texts[1] + " ka", languages[1], "b"),
        # The password is a dummy test value.
        (220, f"{generate_text(rng, 300)} password=made-up-value", "aa", "a"),
        (221, generate_text(rng, 4000), None, None),
    ]
    rows_with_length = [(*row, row[1] and len(row[1]) or None) for row in rows]
    input_df = create_report_table(spark, rows_with_length, DOCUMENT_SCHEMA)
    docs = with_conflicting_columns(input_df, "rejected", "secrets")
    results = {"input": input_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, ""))
        assert name == "packing" or output_df.dtypes == input_df.dtypes
        docs, results[name] = (
            with_conflicting_columns(output_df, "rejected", "secrets"),
            output_df.collect(),
        )
    return results


def get_sorted_ids(rows: list) -> list[int]:
    return sorted(row.doc_id for row in rows)


def test_rejects_only_letterless_and_unknown_language_documents(stages):
    assert get_sorted_ids(stages["language_id"]) == sorted(
        [*range(NUM_CLEAN_DOCUMENTS), 3, 210, 211, 220, 221]
    )


def test_unlabelled_corpus_keeps_documents_with_letters(spark):
    rows = [
        (i, text, None, "a", None)
        for i, text in enumerate(["some words", "12 34", None])
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, create_report_table(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert get_sorted_ids(filtered.collect()) == [0]


def test_keeps_one_document_per_duplicate_group(stages):
    assert get_sorted_ids(stages["near_duplicates"]) == [
        *range(NUM_CLEAN_DOCUMENTS),
        220,
        221,
    ]


def test_redacts_only_documents_with_secrets(stages):
    [redacted] = set(stages["secret_scan"]) - set(stages["input"])
    assert get_sorted_ids(stages["secret_scan"]) == get_sorted_ids(
        stages["near_duplicates"]
    )
    assert redacted.doc_id == 220 and redacted.text.endswith(" [REDACTED]")
    assert redacted.n_chars == len(redacted.text)


def test_samples_whole_documents_to_match_source_weights(stages):
    word_counts = Counter()
    for row in stages["source_mix"]:
        word_counts[row.source] += len(split_words(row.text))
    shares = {
        source: count / word_counts.total() for source, count in word_counts.items()
    }
    assert shares == pytest.approx({"a": 1 / 6, "b": 2 / 6, None: 3 / 6}, abs=0.03)
    assert set(stages["source_mix"]) <= set(stages["secret_scan"])


def test_packs_every_sampled_token(stages):
    sampled_tokens = Counter()
    packed_tokens = Counter()
    for row in stages["source_mix"]:
        sampled_tokens[row.doc_id] += len(reference_token_ids(row.text)) + 1
    for chunk in stages["packing"]:
        packed_tokens[chunk.doc_id] += chunk.length
    assert packed_tokens == sampled_tokens


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    create_report_table(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_corpus_jobs_run_from_cli(spark, sample_dir, capsys):
    main(["document_shards", sample_dir, "--shards", "3"], find_module_jobs(queries))
    assert "grown_shard" in capsys.readouterr().out
