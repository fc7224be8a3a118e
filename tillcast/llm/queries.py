"""Queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.embedding_dedup import find_embedding_duplicates
from tillcast.llm.expressions import null_to_empty, word_count
from tillcast.llm.jaccard_join import find_near_duplicate_groups
from tillcast.llm.language_id import identify_languages, train_identifier
from tillcast.llm.mixing import mix_sources, cyclic_weights, compute_source_targets
from tillcast.llm.packing import chunk_documents, pack_pieces
from tillcast.llm.quality import evaluate_quality
from tillcast.llm.secret_scan import BASE_RULES, find_secrets
from tillcast.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_for_key,
    write_shards,
)
from tillcast.llm.tables import read_documents, read_embeddings, read_pages
from tillcast.llm.token_counts import TokenFormat, count_tokens, list_token_files
from tillcast.llm.url_filter import ALLOW, BLOCK, HostRule, classify_urls
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)

HOST_RULES = (
    HostRule(ALLOW, "org"),
    HostRule(BLOCK, "example.org", "/es/"),
    HostRule(BLOCK, "example.org", "/en/1"),
    HostRule(ALLOW, "com", "/fr/"),
    HostRule(BLOCK, "com", "/de/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at cosine similarity >= 0.98 and keep one per cluster."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir))


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Write sharded documents and return their assignments before and after adding one shard.

    ``size`` (UTF-8 bytes plus one) and ``text_crc32`` are computed from the written data, so they
    can be used to verify a copy. Null text is treated as empty.
    """
    assigned = assign_shards(read_documents(spark, data_dir), equal_weights(shards))
    text_bytes = null_to_empty("text").cast("binary")
    return write_shards(assigned, output_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), equal_weights(shards + 1)).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and return each document's sampled word count.

    The mix is the same size as the corpus and samples each document at most three times. ``shards``
    lists the shard of each sample. Rows with a null or duplicate id are reported separately.
    """
    documents = read_documents(spark, data_dir)
    word_counts = documents.select("doc_id", "source", word_count("text").alias("size"))
    sizes = materialize(
        word_counts.withColumn("row_id", F.monotonically_increasing_id())
    )
    targets = compute_source_targets(sizes, cyclic_weights(SOURCE_WEIGHTS))
    mix = mix_sources(sizes, targets, whole_documents=False, seed=seed)
    sample_totals = mix.groupBy("document.row_id").agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )

    def with_null_safe_key(df: DataFrame) -> DataFrame:
        return df.withColumn("source", F.to_json(F.array("source")))

    return (
        join_lookup(with_null_safe_key(sizes), with_null_safe_key(targets), ["source"])
        .join(sample_totals, "row_id", "left")
        .withColumns(
            {"taken": F.coalesce("taken", F.lit(0)), "shards": _listed(F.col("shards"))}
        )
        .select("doc_id", "size", "source_size", "target", "taken", "shards")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the host rules, falling back to the terms in its URL."""
    classified = classify_urls(
        read_pages(spark, data_dir).select("page_id", "url"), HOST_RULES
    )
    terms = _listed(F.concat("strict_hits", "soft_hits")).alias("terms")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_score"
    )


def token_file_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "*.bin",
    separator: int = TokenFormat.separator,
    token_bytes: int = TokenFormat.token_bytes,
) -> DataFrame:
    """Return the start offset and length of each document in a directory of flat token files."""
    token_files = list_token_files(spark, data_dir, pattern)
    return count_tokens(token_files, TokenFormat(separator, token_bytes))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a quarter of them from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_identifier(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence and offset."""
    chunks = chunk_documents(read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    packed = pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as kept or rejected by comparing text statistics per language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, without the secret values.

    The counts and ``base_sha256`` cover the three base rules; ``spans`` covers all rules.
    """
    secrets = F.col("secrets")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        return _listed(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    base_spans = F.filter(secrets, lambda span: span["rule"] < len(BASE_RULES))
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def _listed(values: Column) -> Column:
    return F.concat_ws(",", values.cast("array<string>"))
