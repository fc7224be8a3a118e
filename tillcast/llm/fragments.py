"""Shingle set overlap counting using vertical partitioning (Rong et al., 2017).

The shingle hash space is range-partitioned into equal-width fragments. Every document is split at
the same boundaries, so each shingle is shuffled once and full sets are never compared directly.
Each fragment counts partial overlaps among its segments, and these are summed across fragments.

Emitting a partial overlap for every pair would be quadratic in the number of documents that share a
passage. Fragments therefore aggregate by *document group* (the ``circle`` column): the exact set of
documents containing a shingle. The overlap of two documents is the sum of the shingle counts of
their common groups, and most groups have only two members. A group's id is the sum of its members'
hashes, so it is consistent across fragments.

To avoid skew, frequent shingles are partitioned by document id instead of by shingle hash. Each
forms its own group, which yields the same overlaps.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shingles import shingle_sets
from tillcast.llm.workers import (
    prepare_workers,
    releasing_memory,
    run_starts,
    splitmix64_mix,
    text_slices,
    utf8_bytes,
)
from tillcast.operators.sizing import shuffle_partitions
from tillcast.sources.scratch import materialize

MAX_BATCH_TEXT_BYTES = 2**21

# Caps the broadcast size. Any shingle past this limit has under a millionth of all postings.
MAX_FREQUENT_SHINGLES = 1_000_000

# Expected number of sample occurrences for a shingle exactly at the frequency threshold.
PROBE_HITS = 8

PROFILE_SCHEMA = (
    "id long, circles array<long>, counts array<long>, remaining array<long>"
)


@dataclass(frozen=True)
class FragmentSizes:
    """Partitioning settings. These affect performance only, not results."""

    postings_per_fragment: int = 1_500_000
    frequent_documents: int = 8192


def build_overlap_profiles(
    documents: DataFrame, width: int, sizes: FragmentSizes
) -> tuple[DataFrame, DataFrame]:
    """Return shingle set sizes (``id, size``) and overlap profiles for ``id, text`` rows.

    A profile lists a document's groups in ascending order of size (``circles``), the shingle count
    of each group (``counts``), and the inclusive suffix sums of those counts (``remaining``).
    Documents with no shared shingles have no profile.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    stride = max(1, sizes.frequent_documents // PROBE_HITS)
    shingle_stats = materialize(
        documents.mapInArrow(
            partial(_count_and_sample_shingles, width, stride),
            "id long, size long, probes array<long>",
        )
    )
    num_postings = shingle_stats.agg(F.sum("size")).first()[0] or 0
    parts = max(
        shuffle_partitions(spark), math.ceil(num_postings / sizes.postings_per_fragment)
    )
    frequent = spark.sparkContext.broadcast(
        _find_frequent_shingles(shingle_stats, stride)
    )

    def shuffle(df: DataFrame) -> DataFrame:
        return df.repartitionById(parts, "part")

    segments = documents.where("id IS NOT NULL").mapInArrow(
        partial(_partition_postings, width, parts, frequent),
        "part int, shingle binary, id binary",
    )
    partial_overlaps = shuffle(segments).mapInArrow(
        partial(_count_fragment, parts, frequent),
        "part int, id binary, circle binary, members binary, count binary",
    )
    set_sizes = shingle_stats.groupBy("id").agg(F.max("size").alias("size"))
    return set_sizes, shuffle(partial_overlaps).mapInArrow(
        _sum_over_fragments, PROFILE_SCHEMA
    )


@releasing_memory
def _count_and_sample_shingles(
    width: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size and a 1-in-``stride`` sample for finding frequent shingles."""
    for batch, row_indices, shingles in _shingle_batches(batches, width):
        ids = batch["id"].fill_null(0).to_numpy()
        is_sampled = (
            splitmix64_mix(shingles + splitmix64_mix(ids)[row_indices])
            % np.uint64(stride)
            == 0
        )
        offsets = np.searchsorted(row_indices[is_sampled], np.arange(len(ids) + 1))
        samples = pa.ListArray.from_arrays(offsets, shingles[is_sampled].view(np.int64))
        set_sizes = np.bincount(row_indices, minlength=len(ids))
        yield pa.record_batch({"id": batch["id"], "size": set_sizes, "probes": samples})


def _find_frequent_shingles(
    shingle_stats: DataFrame, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of frequent shingles and their estimated document frequencies."""
    sample_counts = (
        shingle_stats.select(F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    frequent = materialize(sample_counts.where(F.col("count") >= PROBE_HITS))
    top = (
        frequent.orderBy(F.desc("count"), "shingle")
        .limit(MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    return top["shingle"].to_numpy().view(np.uint64), top["count"].to_numpy() * stride


@releasing_memory
def _partition_postings(
    width: int, parts: int, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, row_indices, shingles in _shingle_batches(batches, width):
        ids = batch["id"].to_numpy()
        is_frequent = _lookup_indices(shingles, frequent.value[0]) >= 0
        partition_keys = np.where(
            is_frequent, splitmix64_mix(ids)[row_indices], shingles
        )
        yield _pack_partitions(
            partition_keys, parts, shingle=shingles, id=ids[row_indices]
        )


@releasing_memory
def _count_fragment(
    parts: int, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count this fragment's shingles per document group and emit the count for each member."""
    shingles, ids = _unpack(batches, "shingle", "id")
    frequent_shingles, frequencies = frequent.value
    order = np.argsort(shingles)
    shingles, ids = shingles[order], ids[order]
    is_shared = (_run_lengths(shingles) > 1) | (
        _lookup_indices(shingles, frequent_shingles) >= 0
    )
    shingles = shingles[is_shared]
    ids = ids[is_shared]
    unique_idx, _ = _sum_by_pair(shingles, ids)
    shingles = shingles[unique_idx]
    ids = ids[unique_idx]

    starts = run_starts(shingles)
    group_sizes = _run_lengths(shingles)
    group_ids = np.repeat(
        np.add.reduceat(splitmix64_mix(ids), starts).view(np.int64), group_sizes[starts]
    )
    frequent_idx = _lookup_indices(shingles, frequent_shingles)
    is_frequent = frequent_idx >= 0
    group_ids[is_frequent], group_sizes[is_frequent] = (
        shingles[is_frequent],
        frequencies[frequent_idx[is_frequent]],
    )

    first_idx, counts = _sum_by_pair(ids, group_ids)
    ids = ids[first_idx]
    group_ids = group_ids[first_idx]
    group_sizes = group_sizes[first_idx]
    yield _pack_partitions(
        splitmix64_mix(ids),
        parts,
        id=ids,
        circle=group_ids,
        members=group_sizes,
        count=counts,
    )


@releasing_memory
def _sum_over_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, group_ids, group_sizes, counts = _unpack(
        batches, "id", "circle", "members", "count"
    )
    first_idx, counts = _sum_by_pair(ids, group_ids, counts)
    ids = ids[first_idx]
    group_ids = group_ids[first_idx]
    group_sizes = group_sizes[first_idx]

    size_order = np.lexsort((group_sizes, ids))
    group_ids = group_ids[size_order]
    counts = counts[size_order]
    offsets = np.append(run_starts(ids), len(ids))
    prefix_sums = np.append(0, np.cumsum(counts))
    suffix_sums = (
        np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - prefix_sums[:-1]
    )
    list_columns = {"circles": group_ids, "counts": counts, "remaining": suffix_sums}
    yield pa.record_batch(
        {"id": ids[offsets[:-1]]}
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in list_columns.items()
        }
    )


def _shingle_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], MAX_BATCH_TEXT_BYTES):
            yield batch[row_slice], *shingle_sets(batch["text"][row_slice], width)


def _lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(values.view(np.uint64), pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def _run_lengths(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the length of its run of consecutive equal values."""
    lengths = np.diff(run_starts(values), append=len(values))
    return np.repeat(lengths, lengths)


def _sum_by_pair(
    major_keys: np.ndarray, minor_keys: np.ndarray, values: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and sum of ``values`` per distinct key pair, in ascending order."""
    order = np.lexsort((minor_keys, major_keys))
    starts = run_starts(major_keys[order], minor_keys[order])
    return order[starts], np.add.reduceat(
        np.broadcast_to(values, order.shape)[order], starts
    )


def _pack_partitions(
    partition_keys: np.ndarray, parts: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Split rows into ``parts`` equal key ranges and pack each into one row of binary columns.

    Shuffling one row per posting would add overhead many times the size of the posting itself.
    """
    partition_ids = ((partition_keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(
        32
    )
    partition_ids = partition_ids.astype(np.min_scalar_type(parts))
    order = np.argsort(partition_ids, kind="stable")
    starts = run_starts(partition_ids[order])
    offsets = pa.py_buffer((8 * np.append(starts, len(order))).astype(np.int32))

    def pack_column(values: np.ndarray) -> pa.Array:
        buffers = [None, offsets, pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    packed_columns = {name: pack_column(values) for name, values in columns.items()}
    return pa.record_batch(
        {"part": partition_ids[order[starts]].astype(np.int32), **packed_columns}
    )


def _unpack(batches: Iterator[pa.RecordBatch], *column_names: str) -> list[np.ndarray]:
    buffers = {name: bytearray() for name in column_names}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += utf8_bytes(batch[name])[0].data
    return [np.frombuffer(buffer, np.int64) for buffer in buffers.values()]
