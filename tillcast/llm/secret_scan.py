"""Secret detection using a trigram inverted index, and redaction of the matches.

Each rule's regex is compiled to a Boolean trigram query. Intersections and unions of the posting
lists select candidate documents, and the regex runs only on those candidates. A rule with no
required trigrams, such as a run of hexadecimal digits, falls back to a full scan.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.expressions import (
    let,
    null_to_empty,
    prefix_scan,
    unique_column_names,
)
from tillcast.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from tillcast.sources.scratch import materialize

SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports ``pattern`` matches whose ``group`` has ``min_length`` or more characters.

    Matches are leftmost and non-overlapping, including those later discarded as too short. The
    pattern must have the same semantics in Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_postings(
    documents: DataFrame,
    trigrams: Collection[str] | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one ``trigram, document`` row per distinct trigram in each lowercased text.

    ``trigrams`` restricts the index to the postings needed by a known set of rules. ``document`` is
    a hash of the id; duplicate ids and hash collisions only produce extra candidates.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams is None:
            return F.array_distinct(
                F.regexp_extract_all(text, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
            )
        query_trigrams = F.lit(sorted(trigrams)).cast("array<string>")
        return F.filter(query_trigrams, lambda trigram: text.contains(trigram))

    exploded = F.explode_outer(
        let(F.lower(null_to_empty(text_column)), extract_trigrams)
    )
    postings = documents.select(
        exploded.alias("trigram"), F.xxhash64(id_column).alias("document")
    )
    return postings.where("trigram IS NOT NULL")


def write_index(postings: DataFrame, path: str | None = None) -> DataFrame:
    """Write postings sorted by trigram so that later scans can skip irrelevant pages.

    Each file indexes its own subset of documents, so frequent trigrams do not cause task skew.
    """
    return materialize(postings.sortWithinPartitions("trigram", "document"), path)


def find_candidates(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return ``document, rules`` per matching document, where ``rules`` lists matched query ids."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    query_postings = postings.where(F.col("trigram").isin(query_trigrams))
    doc_trigrams = query_postings.groupBy("document").agg(
        F.collect_set("trigram").alias("trigrams")
    )

    def build_predicate(query: Query) -> Column:
        if isinstance(query, str):
            return F.array_contains("trigrams", query)
        boolean_op = operator.and_ if isinstance(query, AllOf) else operator.or_
        return reduce(boolean_op, map(build_predicate, query.parts))

    matches = F.array(
        *(F.when(build_predicate(query), rule_id) for rule_id, query in queries.items())
    )
    rule_ids = F.array_compact(matches.cast("array<int>"))
    return doc_trigrams.select("document", rule_ids.alias("rules")).where(
        F.size("rules") > 0
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    index: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``start, rule, end, kind`` spans sorted by start, then rule.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans from different
    rules may overlap. ``index`` is a prebuilt full index of the same documents; if omitted, only
    the postings needed by ``rules`` are built.

    Null and empty texts have no spans. Each row gets the spans of its own text, even if its id is
    null or duplicated, and empty input returns an empty result. An existing ``secrets`` column is
    overwritten; all other columns pass through.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    index_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        query_trigrams = set().union(*map(trigrams_of, index_queries.values()))
        index = build_trigram_postings(
            documents, query_trigrams, id_column=id_column, text_column=text_column
        )
    hash_column, rules_column = unique_column_names(documents, "document", "possible")
    candidates = materialize(find_candidates(index, index_queries)).toDF(
        hash_column, rules_column
    )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        spans = _find_match_spans(null_to_empty(text_column), rule_id, rule)
        return (
            F.when(F.array_contains(rules_column, rule_id), spans)
            if rule_id in index_queries
            else spans
        )

    rule_spans = F.array(
        *(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules))
    )
    secrets = F.sort_array(
        F.flatten(F.array_compact(rule_spans.cast(f"array<{SPANS_SCHEMA}>")))
    )
    joined = documents.join(
        candidates, F.xxhash64(id_column) == F.col(hash_column), "left"
    )
    return joined.withColumn("secrets", secrets).drop(hash_column, rules_column)


def _find_match_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Compute spans from cumulative match and gap lengths, as Spark exposes no match offsets."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def get_match_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))

    def build_span(end: Column, length: Column) -> Column:
        return F.struct(
            (end - length).alias("start"),
            F.lit(rule_id).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    def compute_spans(lengths: Column) -> Column:
        gaps = F.slice(get_lengths(F.split(text, rule.pattern)), 1, F.size(lengths))
        spans = F.zip_with(
            prefix_scan(F.zip_with(gaps, lengths, lambda a, b: a + b)),
            lengths,
            build_span,
        )
        if rule.min_length:
            masked_spans = F.zip_with(
                spans,
                get_match_lengths(rule.group),
                lambda span, n: F.when(n >= rule.min_length, span),
            )
            spans = F.array_compact(masked_spans)
        return F.when(F.size(lengths) > 0, spans)

    return let(get_match_lengths(0), compute_spans)


def redact_text(
    text: Column, secrets: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each ``secrets`` span in ``text`` with ``placeholder``, merging overlapping spans."""

    def replace_spans(chars: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder))
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        redacted = let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: let(
                F.split(text, ""), lambda chars: replace_spans(chars, spans, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(secrets, redact)
