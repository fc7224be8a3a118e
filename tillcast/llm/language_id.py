"""Language identification using one Kneser-Ney character model per language.

Spark counts the n-grams of every labelled text. A text is assigned the language whose model has the
lowest cross-entropy (bits per character), and is rejected if even that exceeds a threshold. The
threshold is calibrated on held-out labelled texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.expressions import unique_column_names, sanitize_utf8
from tillcast.llm.kneser_ney import KneserNey, TextGrams
from tillcast.llm.workers import (
    prepare_workers,
    releasing_memory,
    text_slices,
    utf8_bytes,
)
from tillcast.sources.scratch import materialize

UNDETERMINED = "und"
MAX_BATCH_TEXT_BYTES = 2**21
MAX_COUNTS_IN_MEMORY = 500_000

# One in this many labelled texts is held out to calibrate the rejection threshold.
CALIBRATION_STRIDE = 8

# Text length at which sampling noise accounts for half of the variance in cross-entropy.
SHORT_TEXT_CHARS = 200

PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "scored_chars": "long",
    "rejected": "boolean",
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and median cross-entropies (``typical``), with a rejection threshold."""

    order: int
    models: dict[str, KneserNey]
    typical: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf

    def predict(self, texts: pa.Array) -> pa.StructArray:
        ngrams = TextGrams.of(texts, self.order)
        lengths = np.diff(ngrams.bounds)
        languages = list(self.models) or [UNDETERMINED]
        bits = np.zeros((len(languages), len(texts)))
        for row, model in zip(bits, self.models.values()):
            row += ngrams.totals(-np.log2(model.probabilities(ngrams.distinct)))
        entropies = bits / np.maximum(lengths, 1)
        best = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        # Scale by the square root of the length because adjacent characters are highly correlated.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(
            axis=0
        )

        medians = np.array(
            [self.typical.get(language, np.nan) for language in languages]
        )
        is_outlier = (
            _excess_entropy(min_entropy, medians[best], lengths) > self.max_excess
        )
        has_no_letters = ~ngrams.has_letter()
        is_unknown = has_no_letters | (not self.models)
        columns = [
            pa.array(languages + [UNDETERMINED]).take(
                np.where(is_unknown, len(languages), best)
            ),
            pa.array(np.where(is_unknown, 0.0, confidence)),
            pa.array(min_entropy, mask=is_unknown),
            pa.array(lengths),
            pa.array(has_no_letters | is_outlier),
        ]
        return pa.StructArray.from_arrays(columns, list(PREDICTION_FIELDS))


def train_identifier(
    documents: DataFrame,
    *,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.002,
    min_excess: float = 0.5,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Train on the full text of every row that has both a text and a label.

    Each language keeps its most frequent n-grams, up to ``max_ngrams`` across all models, which
    bounds the data collected and broadcast. At most ``false_rejection_rate`` of in-distribution
    texts will be rejected, and none within ``min_excess`` bits per character of its language's
    median. A language with too few texts to calibrate rejects nothing.
    """
    prepare_workers(documents.sparkSession)
    labelled = documents.select(
        F.col(label_column).cast("string").alias("language"),
        sanitize_utf8(text_column).alias("text"),
    ).dropna()
    # Split by text hash so that duplicates of a calibration text cannot leak into the training fold.
    folds = labelled.withColumn(
        "calibrates", F.pmod(F.xxhash64("text"), CALIBRATION_STRIDE) == 0
    )
    partial_counts = folds.mapInArrow(
        partial(_count_ngrams, order),
        "language string, gram binary, total long, fitting long",
    )
    sums = [F.sum(name).alias(name) for name in ("total", "fitting")]
    counts = materialize(partial_counts.groupBy("language", "gram").agg(*sums))
    top_ngrams = _select_top_ngrams(counts, max_ngrams).toArrow().sort_by("gram")

    uncalibrated = LanguageIdentifier(order, _fit_models(top_ngrams, "fitting", order))
    holdout_predictions = identify_languages(folds.where("calibrates"), uncalibrated)
    medians, threshold = _calibrate(holdout_predictions, false_rejection_rate)
    models = _fit_models(top_ngrams, "total", order)
    return LanguageIdentifier(order, models, medians, max(threshold, min_excess))


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred, score, cross_entropy, scored_chars, rejected``, based only on the text.

    ``score`` is the best language's normalized confidence, from 0 to 1; ties are broken by name.
    A rejected text still reports its closest language. A text that is null or has no letters is
    ``und``, scores 0 and is rejected. If the identifier has no models, all other texts are also
    ``und`` but are not rejected, as there is no basis for rejecting them.

    Rows are scored independently, including duplicates, and empty input gives an empty result.
    Columns with the names above are replaced; all others pass through.
    """
    prepare_workers(documents.sparkSession)
    identifier_bc = documents.sparkSession.sparkContext.broadcast(identifier)

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in PREDICTION_FIELDS.items())
    )
    def predict(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, MAX_BATCH_TEXT_BYTES)
        return pa.concat_arrays(
            [identifier_bc.value.predict(texts[rows]) for rows in slices]
        )

    # Mark as nondeterministic so Spark does not inline it into a later filter and score texts twice.
    predict_udf = predict.asNondeterministic()
    (result_column,) = unique_column_names(documents, "outcome")
    scored = documents.withColumn(
        result_column, predict_udf(sanitize_utf8(text_column))
    )
    return scored.withColumns(
        {name: F.col(result_column)[name] for name in PREDICTION_FIELDS}
    ).drop(result_column)


@releasing_memory
def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams with map-side aggregation, so a frequent n-gram yields one row per language."""
    pending_tables, pending_rows = [], 0
    for batch in batches:
        for language, is_holdout, texts in _group_by_language_and_fold(batch):
            ngrams = TextGrams.of(texts, order)
            counts = np.bincount(ngrams.codes, minlength=len(ngrams.distinct))
            buffers = [None, pa.py_buffer(ngrams.distinct.astype("<u4").tobytes())]
            packed = pa.Array.from_buffers(pa.binary(4 * order), len(counts), buffers)
            columns = {
                "language": pa.repeat(language, len(counts)),
                "gram": packed.cast(pa.binary()),
                "total": counts,
                "fitting": counts * (not is_holdout),
            }
            pending_tables.append(pa.table(columns).filter(counts > 0))
            if (pending_rows := pending_rows + len(counts)) > MAX_COUNTS_IN_MEMORY:
                yield from _merge_counts(pending_tables)
                pending_tables, pending_rows = [], 0
    if pending_tables:
        yield from _merge_counts(pending_tables)


def _group_by_language_and_fold(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, bool, pa.Array]]:
    keys = ["language", "calibrates"]
    indexed = pa.table(
        {name: batch[name] for name in keys} | {"row": np.arange(batch.num_rows)}
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    for group in groups.to_pylist():
        texts = batch["text"].take(group["row_list"])
        for rows in text_slices(texts, MAX_BATCH_TEXT_BYTES):
            yield group["language"], group["calibrates"], texts[rows]


def _merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(tables).group_by(["language", "gram"], use_threads=False)
    sums = groups.aggregate([("total", "sum"), ("fitting", "sum")])
    return sums.rename_columns(
        {"total_sum": "total", "fitting_sum": "fitting"}
    ).to_batches()


def _select_top_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Select top n-grams with an equal quota per language, using a histogram to avoid a sort."""
    quota = max_ngrams // max(1, counts.select("language").distinct().count())
    # Buckets increase with the count; the hash splits the many tied n-grams into small buckets.
    bucket = F.floor(F.log2("total") * 4) * 64 + F.pmod(F.xxhash64("gram"), 64)
    bucketed = counts.withColumn("grade", bucket)
    by_language = Window.partitionBy("language")
    by_frequency = by_language.orderBy(F.desc("grade"))
    occurrences = F.sum(F.sum("total"))
    ranks = bucketed.groupBy("language", "grade").agg(
        F.sum(F.count("*")).over(by_frequency).alias("rank"),
        (occurrences.over(by_frequency) / occurrences.over(by_language)).alias(
            "coverage"
        ),
    )
    within_quota = ranks.where(F.col("rank") <= quota).groupBy("language")
    cutoffs = within_quota.agg(
        F.min("grade").alias("cut"), F.max("coverage").alias("coverage")
    )
    # Only languages that keep an n-gram have a cutoff, so at most ``max_ngrams`` rows are broadcast.
    return (
        bucketed.join(F.broadcast(cutoffs), "language")
        .where("grade >= cut")
        .drop("grade", "cut")
    )


def _fit_models(
    counts: pa.Table, count_column: str, order: int
) -> dict[str, KneserNey]:
    observed = counts.filter(pc.field(count_column) > 0)
    models = {}
    for language in sorted(observed["language"].unique().to_pylist()):
        subset = observed.filter(pc.field("language") == language)
        ngrams = (
            utf8_bytes(subset["gram"].combine_chunks())[0]
            .view("<u4")
            .reshape(-1, order)
        )
        models[language] = KneserNey.fit(
            ngrams, subset[count_column].to_numpy(), subset["coverage"][0].as_py()
        )
    return models


def _calibrate(
    predictions: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's median cross-entropy and the conformal threshold on excess entropy.

    Only a histogram over rounded entropies and lengths is collected to the driver.
    """
    bins = predictions.where(
        "cross_entropy IS NOT NULL AND lang_pred = language"
    ).groupBy(
        "language",
        (F.ceil(F.col("cross_entropy") * 32) / 32).alias("entropy"),
        F.pow(2, F.ceil(F.log2("scored_chars"))).alias("length"),
    )
    histogram = bins.count().toArrow()
    if not histogram.num_rows:
        return {}, math.inf
    languages, entropies, lengths, counts = (
        column.to_numpy() for column in histogram.columns
    )
    medians = {
        language: _quantile(entropies[mask := languages == language], counts[mask], 0.5)
        for language in set(languages)
    }
    excesses = _excess_entropy(
        entropies, np.array([medians[name] for name in languages]), lengths
    )
    level = (1 - false_rejection_rate) * (1 + 1 / counts.sum())
    return medians, _quantile(excesses, counts, min(level, 1.0))


def _quantile(values: np.ndarray, weights: np.ndarray, level: float) -> float:
    return float(np.quantile(values, level, weights=weights, method="inverted_cdf"))


def _excess_entropy(
    entropy: np.ndarray, median: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return bits per character above the median, scaled down for short texts, which are noisier."""
    return (entropy - median) * np.sqrt(length / (length + SHORT_TEXT_CHARS))
