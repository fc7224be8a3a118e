import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    read_sample_rows,
    make_text_df,
    with_conflicting_columns,
)
from tillcast.llm.kneser_ney import ALPHABET_SIZE, KneserNey, TextGrams
from tillcast.llm.language_id import identify_languages, train_identifier
from tillcast.llm.queries import language_predictions
from tillcast.sources.tables import create_report_table

LABELLED_SCHEMA = "text string, lang string"


def to_code_points(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.5,
        ),
        0.95,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aBéЯ 1.\n😀", max_size=12), min_size=1),
    st.integers(1, 5),
)
def test_batched_ngrams_match_per_text_ngrams(texts, order):
    ngrams = TextGrams.of(pa.array(texts, pa.string()), order)
    for text, start, end in zip(texts, ngrams.bounds, ngrams.bounds[1:]):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        padded = " " * (order - 1) + "".join(f"{word} " for word in words)
        actual = [
            "".join(map(chr, row)) for row in ngrams.distinct[ngrams.codes[start:end]]
        ]
        assert actual == [padded[i : i + order] for i in range(len(padded) - order + 1)]


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(random.Random(0), 60)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = KneserNey.fit(to_code_points(counts), np.array(list(counts.values())))
    query_ngrams = [*counts, "kaz", "zka", "zza", "zzz"]
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(to_code_points(query_ngrams)) == pytest.approx(expected)
    for context in ("ka", "za", "zz"):
        ngrams = to_code_points(
            context + chr(code_point) for code_point in range(ALPHABET_SIZE)
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(3, 80), lang), lang)
        for lang in SYLLABLES
        for _ in range(150)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "dd"),
        ("12 34", "dd"),
        ("without a label", None),
        rows[0],
    ]
    return with_conflicting_columns(
        create_report_table(spark, rows + edge_cases, LABELLED_SCHEMA),
        "language",
        "gram",
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled)


def test_classifies_unseen_texts_of_any_length(spark, identifier):
    rng = random.Random(2)
    cases = [
        (generate_text(rng, n, lang), lang)
        for lang in SYLLABLES
        for n in (1, 2, 5, 50, 30_000)
    ]
    cases.append(
        (f"{generate_text(rng, 500, 'aa')} {generate_text(rng, 5000, 'cc')}", "cc")
    )
    result = identify_languages(
        create_report_table(spark, cases, LABELLED_SCHEMA), identifier
    ).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in result)
    assert not any(row.rejected for row in result[:-1])


def test_rejects_unknown_languages_and_marks_letterless_texts_undetermined(
    spark, identifier
):
    unknown_texts = [
        "the quick brown fox jumps over the lazy dog",
        "これは日本語の文章です" * 3,
    ]
    df = make_text_df(
        spark, [None, "", "12 + 3 😀", "\u0301", *unknown_texts, unknown_texts[0]]
    )
    df = with_conflicting_columns(df, "score", "rejected", "_outcome")
    result = identify_languages(df, identifier).collect()
    assert [(row.lang_pred, row.score) for row in result[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred in SYLLABLES for row in result[4:])
    assert all(row.rejected and row["_outcome"] == "extra" for row in result)


def test_models_respect_max_ngrams(labelled):
    pruned = train_identifier(labelled, max_ngrams=300)
    assert all(
        50 < len(model.shares[-1].keys) <= 100 for model in pruned.models.values()
    )
    samples = pa.array(
        [generate_text(random.Random(3), 30, lang) for lang in SYLLABLES]
    )
    assert pruned.predict(samples).field("lang_pred").to_pylist() == list(SYLLABLES)


def test_language_ties_break_alphabetically(spark):
    df = create_report_table(
        spark, [("same words", "y"), ("same words", "x")], LABELLED_SCHEMA
    )
    result = identify_languages(df, train_identifier(df))
    assert (
        collect_sorted_rows(result, "lang_pred", "score", "rejected")
        == [("x", 0.5, False)] * 2
    )


def test_identifier_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = create_report_table(spark, [], LABELLED_SCHEMA)
    untrained = train_identifier(empty_df)
    assert identify_languages(empty_df, untrained).isEmpty()
    assert (
        identify_languages(make_text_df(spark, ["word"]), untrained).first().lang_pred
        == "und"
    )


def test_classifies_held_out_documents_accurately(spark, larger_sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(larger_sample_dir)}
    result = language_predictions(spark, larger_sample_dir).collect()
    held_out = [row for row in result if row.held_out]
    expected = {i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2}
    assert len(result) == len(labels) and {row.doc_id for row in held_out} == expected
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02
