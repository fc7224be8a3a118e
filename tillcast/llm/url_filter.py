"""Classify URLs by explicit host rules, falling back to a weighted vocabulary."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.expressions import null_to_empty, unique_column_names, sanitize_utf8
from tillcast.llm.workers import prepare_workers

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags a URL as pornography, drug spam, piracy or fraud.
STRICT_TERMS = """
    bdsm camgirl camgirls cialis gangbang hentai keygen levitra livesex milf onlinecasino porn porno
    pornstar sexcam sexcams viagra warez xxx
""".split()

# Terms from those categories, plus gambling and advertising, that also have benign uses.
TOPIC_TERMS = """
    ads adserver adult affiliate backlinks bet bets betting blackjack bookmaker casino casinos crack
    erotic escort escorts fetish gambling hookup jackpot lottery naked nsfw nude nudes payday
    pharmacy pills poker popunder replica roulette sex sexy slots spam steroids torrent
""".split()

# Promotional terms, which block a URL only alongside a topic term or when several match.
SPAM_TERMS = """
    bonus buy cams cash cheap click discount free girls hot instant prize promo spins track tracker
    win winner
""".split()

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

HITS_TYPE = pa.struct(
    [
        ("strict_hits", pa.list_(pa.string())),
        ("soft_hits", pa.list_(pa.string())),
        ("soft_score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class HostRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by one ``strict`` term, or by at least ``min_soft_terms`` ``soft`` terms whose
    total weight reaches ``soft_limit``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 4.0
    min_soft_terms: int = 2


DEFAULT_VOCABULARY = Vocabulary(
    STRICT_TERMS, dict.fromkeys(TOPIC_TERMS, 3.0) | dict.fromkeys(SPAM_TERMS, 1.0)
)


class TermMatcher:
    """An Aho-Corasick automaton, which finds any number of terms in one pass over a URL."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.strict = {term.casefold() for term in vocabulary.strict}
        self.weights = {
            term.casefold(): weight for term, weight in vocabulary.soft.items()
        }
        self.automaton = ahocorasick.Automaton()
        for term in self.strict | self.weights.keys():
            self.automaton.add_word(term, term)
        self.automaton.make_automaton()

    def hits(self, url: str | None) -> dict:
        """Find and score distinct terms with no adjacent letter: "sex" does not match "essex"."""
        text = f" {unquote(url or '').casefold()} "
        matches = (
            self.automaton.iter(text, 1, len(text) - 1) if len(self.automaton) else ()
        )
        terms = {
            term
            for end, term in matches
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        }
        soft_terms = sorted(terms - self.strict)
        return {
            "strict_hits": sorted(terms & self.strict),
            "soft_hits": soft_terms,
            "soft_score": sum(self.weights[term] for term in soft_terms),
        }


def classify_urls(
    pages: DataFrame,
    rules: Sequence[HostRule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host, path, rule, verdict, strict_hits, soft_hits, soft_score``, without a shuffle.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    whole URL is percent-decoded and matched case-insensitively against the vocabulary. Invalid
    UTF-8 is replaced with U+FFFD.

    A URL that is null or lacks ``://`` has an empty host and path; null URLs are allowed. Rows are
    classified independently and not deduplicated, and empty input returns an empty result. Existing
    columns with the names above are overwritten; all others pass through.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf(
        "strict_hits array<string>, soft_hits array<string>, soft_score double"
    )
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(vocabulary)
        for urls in batches:
            yield pa.array([matcher.hits(url) for url in urls.to_pylist()], HITS_TYPE)

    url = null_to_empty(sanitize_utf8(url_column))
    host = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)
    hits_col, rule_col = unique_column_names(pages, "hits", "fitting")
    annotated = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
            hits_col: find_terms(url),
        }
    ).withColumn(rule_col, _match_longest_rule(F.col("host"), F.col("path"), rules))

    hits = {field.name: F.col(hits_col)[field.name] for field in HITS_TYPE}
    has_min_soft_terms = F.size(hits["soft_hits"]) >= vocabulary.min_soft_terms
    is_blocked = (F.size(hits["strict_hits"]) > 0) | (
        has_min_soft_terms & (hits["soft_score"] >= vocabulary.soft_limit)
    )
    verdict = F.coalesce(
        F.col(rule_col)["verdict"], F.when(is_blocked, BLOCK).otherwise(ALLOW)
    )
    result = annotated.withColumns(
        {"rule": F.col(rule_col)["name"], "verdict": verdict, **hits}
    )
    return result.drop(hits_col, rule_col)


def _match_longest_rule(
    host: Column, path: Column, rules: Sequence[HostRule]
) -> Column:
    def matches(rule: HostRule) -> Column:
        domain = rule.host.lower()
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            rule.path
        )

    def to_struct(rule: HostRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *(F.when(matches(rule), to_struct(rule)) for rule in ranked), no_rule
    )
