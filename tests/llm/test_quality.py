"""The low-quality texts in these tests are synthetic and deliberately corrupted."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    make_text_df,
    uses_python,
    with_conflicting_columns,
    split_words,
)
from tillcast.llm.quality import evaluate_quality, text_statistics
from tillcast.llm.queries import quality_verdicts
from tillcast.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tillcast.sources.tables import create_report_table

GROUPED_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"
POINT_SCHEMA = "scope string, point array<double>"


def reference_text_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é😀", "#<", " ", " ", " ", "\n", "\n", "\r", "\x85"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "go on and " * 20_000,
    ]
    result = make_text_df(spark, texts).select(
        "doc_id", F.inline(F.array(text_statistics("text")))
    )
    assert collect_sorted_rows(result) == [
        (i, *reference_text_statistics(text)) for i, text in enumerate(texts)
    ]


def test_chi_square_quantiles_match_tabulated_values():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 4), (0.999, 5)]]
    assert actual == pytest.approx([3.841, 3.357, 20.515], abs=1e-3)


def test_robust_covariance_ignores_outliers_and_finds_minimum_determinant_subset(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400, 300], [300, 400]])
    clean = rng.multivariate_normal([50, -20], covariance, 3000)
    small_sample = np.vstack([clean[:9], clean[9:12] + [200, -150]])
    scopes = {
        "clean": clean,
        "tainted": np.vstack([clean, clean[:700] + [90, -90]]),
        "few": small_sample,
    }
    scopes["equal"] = np.ones((20, 2))
    rows = [
        (name, point) for name, points in scopes.items() for point in points.tolist()
    ]
    fitted = fit_robust_covariance(
        create_report_table(spark, rows, POINT_SCHEMA), dimensions=2
    ).collect()
    centres = {row.scope: row.centre for row in fitted}
    covariances = {
        row.scope: np.linalg.inv(np.reshape(row.precision, (2, 2))) for row in fitted
    }

    assert covariances["clean"] == pytest.approx(covariance, rel=0.12)
    assert (
        centres["tainted"] == pytest.approx([50, -20], abs=2)
        and covariances["tainted"][0, 1] > 300
    )
    subsets = map(np.array, itertools.combinations(small_sample, 9))
    min_det_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    assert centres["few"] == pytest.approx(min_det_subset.mean(axis=0))
    assert covariances["equal"] == pytest.approx(np.eye(2))


def test_quality_is_evaluated_within_peer_group(spark, nothing_is_small):
    rng = random.Random(2)

    def make_prose():
        return generate_text(rng, rng.randint(80, 300))

    def make_tabular_text():
        return make_prose().replace(" ", "| ")

    peers = [(make_prose(), "aa", "news", True) for _ in range(150)]
    peers += [(make_tabular_text(), None, "tables", True) for _ in range(45)]
    cases = [
        (make_tabular_text(), "aa", "news", False),
        (make_prose(), None, "tables", False),
        (" ".join(word * 9 for word in make_prose().split()), "aa", "news", False),
        (make_prose(), "aa", None, True),
        (make_tabular_text(), "aa", None, False),
        (make_prose(), "rare", "news", True),
        (make_tabular_text(), "rare", "news", False),
        *(
            (text, "aa", "news", False)
            for text in [*EDGE_CASE_TEXTS, "buy it now " * 40]
        ),
    ]
    rows = [(i, *case[:3]) for i, case in enumerate(peers + cases)]
    df = with_conflicting_columns(
        create_report_table(spark, rows, GROUPED_SCHEMA), "kept", "scope", "point"
    )
    result = evaluate_quality(df, min_peers=40)
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (i, c[3]) for i, c in enumerate(peers + cases)
    ]
    assert not uses_python(result)


def test_falls_back_to_base_rules_with_too_few_peers(spark):
    unique_words = [f"w{i}" for i in range(50)]
    half_repeated = unique_words[:13] * 2 + unique_words[20:46]
    texts = map(
        " ".join, (unique_words, unique_words[1:], half_repeated, half_repeated[:-1])
    )
    rows = [(i, text, "aa", "news") for i, text in enumerate(texts)]
    result = evaluate_quality(
        create_report_table(spark, [*rows, rows[0], (None,) * 4], GROUPED_SCHEMA)
    )
    expected = [(None, False), (0, True), (0, True), (1, False), (2, True), (3, False)]
    assert collect_sorted_rows(result, "doc_id", "kept") == expected
    assert result.where("distance IS NOT NULL OR kept = base_failed").isEmpty()


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(create_report_table(spark, [], GROUPED_SCHEMA)).isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, larger_sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, larger_sample_dir).collect()
    }
    labels = read_sample_rows(larger_sample_dir, "labels")
    labelled = [(verdicts[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [row.kept for row, is_good in labelled if is_good and not row.base_failed]
        )
        > 0.98
    )
    assert np.mean([row.kept for row, is_good in labelled if not is_good]) < 0.05
