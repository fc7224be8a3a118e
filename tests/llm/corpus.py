"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import itertools
import random
import re
import string
from collections.abc import Callable, Iterable, Mapping

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.tables import create_report_table

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"

# Synthetic languages with disjoint syllable sets.
SYLLABLES = {
    "aa": "ka ta ri mo su ne pa lo".split(),
    "bb": "ström berg lund hök vik dal äng sjö".split(),
    "cc": "ра то ми ск ов да не ль".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\xa0b\u2003c \x00 😀 d\x0be",
    "x" * 50_000,
]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_text_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return create_report_table(spark, enumerate(texts), TEXT_SCHEMA)


def make_invalid_utf8_df(spark, text: str) -> DataFrame:
    """Build one synthetic document with each U+FFFD replaced by an invalid UTF-8 byte."""
    raw_bytes = text.encode().replace("\ufffd".encode(), b"\xff")
    return make_text_df(spark, [""]).withColumn("text", F.lit(raw_bytes).cast("string"))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' column names, plus one that needs quoting."""
    default_names = ["id", "size", "count", "root", "_piece", "_offset0", "a.b"]
    return df.withColumns(dict.fromkeys([*default_names, *names], F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_shingles(text: str | None, width: int = 5) -> set[tuple]:
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(ascii_lower))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_matching_pairs(items: Mapping, is_match: Callable) -> list[tuple]:
    return [
        (a, b)
        for a, b in itertools.combinations(items, 2)
        if is_match(items[a], items[b])
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_sample(sql: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(sql))


def uses_python(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow|ExistingRDD", df._jdf.queryExecution().toString()
        )
    )
