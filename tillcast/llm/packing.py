"""Pack tokenised documents into fixed-length training sequences with little padding.

Only the histogram of chunk lengths is collected to the driver. ``plan_packing`` turns it into
patterns, and each chunk is assigned a slot by its rank among the chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.expressions import (
    random_sort_key,
    unique_column_names,
    sanitize_utf8,
    integer_divide,
)
from tillcast.llm.numbering import with_exclusive_prefix_sums
from tillcast.llm.packing_plan import Pattern, plan_packing
from tillcast.llm.tokenizing import (
    TEXT_BYTES_AT_ONCE,
    broadcast_tokenizer,
    worker_encoder,
)
from tillcast.llm.workers import releasing_memory, text_slices
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_report_table

WINDOW = 2048
ID_BYTES = 4

SLOT_SCHEMA = "length long, first_rank long, count long, each long, first_sequence long, offset long"


def chunk_documents(
    documents: DataFrame,
    *,
    window: int = WINDOW,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into full windows and a remainder.

    Returns ``doc_id, start, length, doc_tokens, ids`` per chunk, with the ids encoded as
    little-endian uint32. A null or empty text yields only ``end_id``, and invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows and rows with a null id are included; other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_utf8(text_column).alias("text"),
    )
    return texts.mapInArrow(
        partial(_chunk_batches, window, end_id, tokenizer),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


@releasing_memory
def _chunk_batches(
    window: int, end_id: int, tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer.value)
    for batch in batches:
        for rows in text_slices(batch["text"], TEXT_BYTES_AT_ONCE):
            ids, doc_bounds = encoder.encode(batch["text"][rows], end_id)
            num_tokens = np.diff(doc_bounds)
            num_chunks = -(-num_tokens // window)
            doc_index = np.repeat(np.arange(len(num_tokens)), num_chunks)
            start = (
                np.arange(len(doc_index))
                - (np.cumsum(num_chunks) - num_chunks)[doc_index]
            ) * window
            chunk_bounds = np.append(doc_bounds[doc_index] + start, len(ids))
            buffers = [
                None,
                pa.py_buffer(chunk_bounds * ID_BYTES),
                pa.py_buffer(ids.astype("<u4")),
            ]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["id"][rows].take(doc_index),
                    "start": start,
                    "length": np.diff(chunk_bounds),
                    "doc_tokens": num_tokens[doc_index],
                    "ids": token_bytes.cast(pa.binary()),
                }
            )


def pack_pieces(
    chunks: DataFrame, *, window: int = WINDOW, depth: int = 3
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within it, both 0-based and without gaps.

    ``chunks`` has ``doc_id, start, length``. Chunks of equal length are ordered by a hash of
    ``doc_id`` and ``start``, so results are deterministic and sequences mix the corpus. Duplicate
    chunks each get a slot; empty chunks are dropped. Empty input gives an empty result. Columns
    named ``sequence_id`` or ``offset`` are replaced; all others pass through.
    """
    non_empty = materialize(chunks.where("length > 0"))
    length_counts = non_empty.groupBy(F.least("length", F.lit(window + 1))).count()
    histogram = dict(length_counts.collect())
    rank_column, slot_column = unique_column_names(non_empty, "rank", "seat")
    ranked = with_exclusive_prefix_sums(
        non_empty,
        {rank_column: F.lit(1)},
        ["length"],
        random_sort_key("doc_id", "start"),
        ties=["doc_id", "start"],
        largest_share=max(histogram.values(), default=0)
        / max(1, sum(histogram.values())),
    )

    # The number of patterns is bounded by the window size, regardless of the histogram counts.
    slots = _build_slots(non_empty.sparkSession, plan_packing(histogram, window, depth))
    slot_range = F.col(slot_column)
    index = F.col(rank_column) - slot_range["first_rank"]
    in_range = (F.col("length") == slot_range["length"]) & index.between(
        0, slot_range["count"] - 1
    )
    assigned = ranked.join(
        F.broadcast(slots.select(F.struct("*").alias(slot_column))), in_range
    )
    position = {
        "sequence_id": slot_range["first_sequence"]
        + index % integer_divide(slot_range["count"], slot_range["each"]),
        "offset": slot_range["offset"]
        + slot_range["length"]
        * integer_divide(index * slot_range["each"], slot_range["count"]),
    }
    return assigned.withColumns(position).drop(rank_column, slot_column)


def _build_slots(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Build one slot range per pattern and length, holding ``each`` chunks per sequence."""
    slot_ranges = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            count = per_sequence * pattern.repeats
            slot_ranges.append(
                (length, next_rank[length], count, per_sequence, first_sequence, offset)
            )
            next_rank[length] += count
            offset += per_sequence * length
        first_sequence += pattern.repeats
    return create_report_table(spark, slot_ranges, SLOT_SCHEMA)


def assemble_sequences(
    packed: DataFrame, *, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens``, ``offsets`` and ``doc_ids``.

    The offsets mark where attention masks and position ids must reset.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(token_bytes, window * ID_BYTES, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )
