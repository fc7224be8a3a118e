"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return exactly the columns of ``documents``. Empty input gives empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.expressions import word_count
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.language_id import identify_languages, train_identifier
from tillcast.llm.mixing import mix_sources, cyclic_weights, compute_source_targets
from tillcast.llm.packing import chunk_documents, pack_pieces
from tillcast.llm.queries import SOURCE_WEIGHTS
from tillcast.llm.secret_scan import find_secrets, redact_text
from tillcast.llm.tables import read_documents
from tillcast.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The models are trained on the documents' own labels, which are left unchanged. Unlabelled
    documents and duplicate rows are classified like any other row. If the corpus has no labels at
    all, only texts that are null or have no letters are dropped.
    """
    documents = docs.select(COLUMNS)
    predictions = identify_languages(documents, train_identifier(documents))
    return predictions.where("NOT rejected").select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest id in each group of near duplicates.

    Texts that are null or have no words never match as near duplicates and are retained.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder and update ``n_chars`` on redacted rows only."""
    scanned = find_secrets(docs.select(COLUMNS))
    redacted = scanned.withColumn("text", redact_text(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, to match the target source weights.

    Returns one row per sample. Null is treated as its own source, and texts with no words are
    never sampled.
    """
    sized_docs = docs.select(*COLUMNS, word_count("text").alias("size"))
    mix = mix_sources(
        sized_docs, compute_source_targets(sized_docs, cyclic_weights(SOURCE_WEIGHTS))
    )
    return mix.select("document.*").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Null text counts as empty.

    Each chunk has its token ids and their checksum; ``assemble_sequences`` concatenates and pads
    the chunks.
    """
    return pack_pieces(chunk_documents(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
