"""Count tokens per document in flat token files, which have separator ids but no index.

Files are split into blocks regardless of document boundaries, and each task scans its blocks for
the separator with one vectorised comparison. Because a document can span many blocks, a prefix scan
over one summary row per block computes the number of documents that end before each block and the
end offset of the last one.

Files are read and written through ``pyarrow.fs``: local and mounted paths, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.expressions import sanitize_utf8, integer_divide
from tillcast.llm.tokenizing import (
    TEXT_BYTES_AT_ONCE,
    broadcast_tokenizer,
    worker_encoder,
)
from tillcast.llm.workers import prepare_workers, releasing_memory, text_slices
from tillcast.operators.sizing import shuffle_partitions
from tillcast.sources import files
from tillcast.sources.scratch import materialize


@dataclass(frozen=True)
class TokenFormat:
    """Little-endian unsigned ids of ``token_bytes`` each; ``separator`` ends every document."""

    separator: int = 50256
    token_bytes: int = 2

    def __post_init__(self) -> None:
        if (
            self.token_bytes not in (2, 4)
            or not 0 <= self.separator < 256**self.token_bytes
        ):
            raise ValueError(
                "Tokens take 2 or 4 bytes, and the separator must fit into them"
            )

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.token_bytes}")


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return ``path, length`` for the files under ``folder`` without reading their contents."""
    reader = spark.read.format("binaryFile").options(pathGlobFilter=pattern)
    return (
        reader.option("recursiveFileLookup", True).load(folder).select("path", "length")
    )


def count_tokens(
    token_files: DataFrame,
    layout: TokenFormat = TokenFormat(),
    block_tokens: int = 2**20,
) -> DataFrame:
    """Count the tokens in each document of the files given by ``path, length`` (in bytes).

    Returns one row per document: ``path``, ``document`` (zero-based index in the file), ``start``
    (token offset), ``n_tokens`` (excluding the separator) and ``terminated``, which is false for
    tokens after a file's last separator. Consecutive separators produce a document with 0 tokens.

    Empty files and rows with a null path or length are skipped, and files are deduplicated by path.
    A trailing partial token and any extra columns are ignored.
    """
    spark = token_files.sparkSession
    prepare_workers(spark)
    num_tokens = integer_divide(F.max("length"), layout.token_bytes)
    sizes = token_files.groupBy("path").agg(num_tokens.alias("tokens"))
    offsets = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    blocks = sizes.where("path IS NOT NULL AND tokens > 0").withColumn(
        "first", F.explode(offsets)
    )
    document_ends = materialize(
        blocks.repartition(shuffle_partitions(spark), "path", "first").mapInArrow(
            partial(_find_document_ends, layout, block_tokens),
            "path string, tokens long, first long, ends array<long>",
        )
    ).where(F.size("ends") > 0)

    window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = document_ends.select(
        "path",
        "first",
        F.size("ends").alias("found"),
        F.element_at("ends", -1).alias("last"),
    )
    prefix_stats = block_summaries.select(
        "path",
        "first",
        F.coalesce(F.sum("found").over(window), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(window), F.lit(-1)).alias("end_before"),
    )

    def build_span(end, i):
        start = F.coalesce(F.get("ends", i - 1), "end_before") + 1
        doc_index = F.col("documents_before") + i
        return F.struct(
            doc_index.alias("document"), start.alias("start"), end.alias("end")
        )

    spans = document_ends.join(prefix_stats, ["path", "first"]).select(
        "path", "tokens", F.inline(F.transform("ends", build_span))
    )
    return spans.select(
        "path",
        "document",
        "start",
        (F.col("end") - F.col("start")).alias("n_tokens"),
        (F.col("end") < F.col("tokens")).alias("terminated"),
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, percent-encoding it first because Arrow expects a URI."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _find_document_ends(
    layout: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            offset = block["first"]
            count = min(block_tokens, block["tokens"] - block["first"])
            file_system, fs_path = _resolve_path(block["path"])
            with file_system.open_input_file(fs_path) as file:
                content = file.read_at(
                    count * layout.token_bytes, offset * layout.token_bytes
                )
            ids = np.frombuffer(content, layout.dtype, count)
            ends = offset + np.flatnonzero(ids == layout.separator)
            if offset + count == block["tokens"] and ids[-1] != layout.separator:
                ends = np.append(ends, block["tokens"])
            yield batch[i : i + 1].append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def write_token_files(
    documents: DataFrame,
    folder: str,
    layout: TokenFormat = TokenFormat(),
    *,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise the documents into flat files in a new ``folder``, and return its manifest.

    The manifest is stored in ``folder/manifest`` and has ``path, length`` and the ordered document
    ``ids`` of each file. Only the files it lists are valid: a failed task may leave orphan files.

    Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and rows are not
    deduplicated. The separator must be an id that the tokenizer never produces for text.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    write = partial(
        _write_files, folder, layout, broadcast_tokenizer(spark, tokenizer_path)
    )
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_utf8(text_column).alias("text"),
    )
    manifest = texts.mapInArrow(write, "path string, length long, ids array<long>")
    return materialize(manifest, f"{folder}/manifest")


@releasing_memory
def _write_files(
    folder: str,
    layout: TokenFormat,
    tokenizer: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer.value)
    if encoder.tokenizer.get_vocab_size() > 256**layout.token_bytes:
        raise ValueError(
            f"The tokenizer's ids do not fit into {layout.token_bytes} bytes"
        )
    file_system, fs_path = _resolve_path(folder)
    for batch in batches:
        for row_slice in text_slices(batch["text"], TEXT_BYTES_AT_ONCE):
            ids, offsets = encoder.encode(batch["text"][row_slice], layout.separator)
            if np.count_nonzero(ids == layout.separator) != len(offsets) - 1:
                raise ValueError(
                    f"The separator {layout.separator} also occurs within texts"
                )
            file_name = f"tokens-{uuid.uuid4().hex}.bin"
            with file_system.open_output_stream(f"{fs_path}/{file_name}") as file:
                length = file.write(ids.astype(layout.dtype).tobytes())
            doc_ids = pa.ListArray.from_arrays(
                [0, len(offsets) - 1], batch["id"][row_slice]
            )
            path = f"{folder}/{file_name}"
            yield pa.record_batch({"path": [path], "length": [length], "ids": doc_ids})
