"""Document quality filter: two fixed thresholds, then outlier detection per language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.expressions import WORD_PATTERN, let, null_to_empty, words
from tillcast.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` of a text as a struct. All fields are 0 for null text.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a word 3-gram that occurs more than once.
    """
    text = null_to_empty(text)

    def compute_stats(tokens: Column, lines: Column) -> Column:
        counts = [
            F.size(tokens),
            F.length(F.array_join(tokens, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(tokens) > REPEAT_WINDOW, _count_repeated_words(tokens)
            ).otherwise(0),
            F.size(lines),
        ]
        return F.struct(
            *(n.cast("long").alias(name) for n, name in zip(counts, STATISTICS))
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: compute_stats(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by their 64-bit hash within each row, so duplicates are adjacent.
    """
    offsets = range(REPEAT_WINDOW)
    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(*(tokens[i + offset] for offset in offsets))
    )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(ngrams, i - 1)
            next_ngram = F.get(ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.filter(ngrams, is_duplicate)["start"]

    ngrams = F.sort_array(F.arrays_zip(hashes.alias("hash"), starts.alias("start")))
    positions = F.transform(
        let(ngrams, find_repeat_starts), lambda i: F.array(*(i + j for j in offsets))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _scaled_features() -> list[Column]:
    """Build features by applying variance-stabilizing transforms to the text statistics.

    Each feature is divided by its smallest meaningful difference. Rounding to 1/256 makes
    floating-point sums of the features exact, so they do not depend on row order.
    """
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")

    def arcsine_transform(proportion: Column) -> Column:
        return F.asin(F.sqrt(proportion))

    transformed = [
        F.log(n_words) / 1.0,
        F.log(word_chars / n_words) / 0.05,
        arcsine_transform(F.col("n_symbols") / word_chars) / 0.025,
        arcsine_transform(F.col("n_dup_lines") / (F.col("n_lines") + 4)) / 0.1,
        arcsine_transform(F.col("n_repeat_words") / n_words) / 0.1,
    ]
    return [F.rint(value * 256) / 256 for value in transformed]


def evaluate_quality(
    documents: DataFrame,
    *,
    group_columns: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-4,
    min_peers: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, the ``STATISTICS`` and ``base_failed, distance, kept`` for each input row.

    A document fails the base rules if it has fewer than 50 words or more than half are repeats.
    Documents that pass (the peers) are used to estimate each group's robust mean and covariance.
    A peer is rejected as an outlier if its Mahalanobis ``distance`` exceeds the threshold that
    gives ``false_positive_rate`` on normally distributed data.

    A group with fewer than ``min_peers`` peers falls back to its parent group, dropping
    ``group_columns`` from the right until it reaches the whole table. If that is also too small,
    ``distance`` is null and only the base rules apply. Null is a valid group value. Null and empty
    texts fail the base rules, duplicate rows are counted separately, and empty input returns an
    empty result. Other columns are ignored.
    """
    features = _scaled_features()
    keys = [F.col(column).cast("string") for column in group_columns]
    scopes = [F.to_json(F.array(F.lit("all"), *keys[:n])) for n in range(len(keys) + 1)]
    stats = documents.select(
        F.col(id_column).alias("id"),
        F.array(*scopes).alias("scopes"),
        F.inline(F.array(text_statistics(text_column))),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    feature_vector = F.when(~base_failed, F.array(*features))
    rows = materialize(
        stats.withColumns({"base_failed": base_failed, "point": feature_vector})
    )
    rows = rows.withColumn("group", F.element_at("scopes", -1))

    peers = rows.where("NOT base_failed")
    group_scopes = materialize(_find_narrowest_scopes(peers, min_peers))
    points = peers.select(F.explode("scopes").alias("scope"), "point")
    training_points = materialize(
        join_lookup(points, group_scopes.select("scope").distinct(), ["scope"], "semi")
    )
    estimates = fit_robust_covariance(training_points, len(features), support_fraction)

    distance = F.sqrt(F.abs(squared_distance(len(features))))
    threshold = chi_square_quantile(1 - false_positive_rate, len(features)) ** 0.5
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= threshold, F.lit(True)
    )
    return (
        join_lookup(rows, group_scopes.join(estimates, "scope"), ["group"])
        .withColumn("distance", distance)
        .withColumn("kept", is_kept)
        .select(
            F.col("id").alias(id_column), *STATISTICS, "base_failed", "distance", "kept"
        )
    )


def _find_narrowest_scopes(peers: DataFrame, min_peers: int) -> DataFrame:
    """Map each ``group`` to its most specific ``scope`` with at least ``min_peers`` rows."""
    group_counts = peers.groupBy("group", "scopes").count()
    exploded = group_counts.select(
        "group", "count", F.posexplode("scopes").alias("depth", "scope")
    )
    scope_counts = exploded.groupBy("scope").agg(F.sum("count").alias("peers"))
    eligible_scopes = exploded.join(
        scope_counts.where(F.col("peers") >= min_peers), "scope"
    )
    return eligible_scopes.groupBy("group").agg(
        F.max_by("scope", "depth").alias("scope")
    )
