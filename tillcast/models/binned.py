"""Binned training data, at most one byte per feature, cached on the executors in columnar blocks.

A block is a tuple of the binned feature bundles, the labels and the row hashes.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.bundles import BINS, BlockBins, Bundle, bundle_features, rules_of
from tillcast.models.nodes import TreeNode
from tillcast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Large enough to amortise NumPy call overhead, and small enough to fit in the CPU cache.
BLOCK_ROWS = 120_000

# Each task returns statistics for every open node, so keep the number of tasks to a minimum.
LEAST_TASK_ROWS = 50_000
MOST_TASK_ROWS = 4_000_000

# Maximum number of times a row can appear in a sample.
MOST_DRAWS = 16

Block = tuple[list[Bundle], np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """``count`` rows binned by per-feature ``edges``; ``reach`` bounds the absolute label value.

    ``blocks`` are derived from the cached ``source``, which may contain additional labels.
    """

    blocks: RDD
    edges: list[np.ndarray]
    count: int
    reach: float
    source: RDD

    @classmethod
    def of(cls, df: DataFrame, edges: list[np.ndarray], count: int) -> list[Self]:
        """Bin and cache ``df`` once, and return one instance per label column.

        The columns must be ordered as features, labels, then the row hash.
        """

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch[0].flatten().to_numpy(zero_copy_only=False)
                features, labels = np.split(
                    values.reshape(len(batch), -1).T, [len(edges)]
                )
                bins = np.array([*map(np.searchsorted, edges, features)], np.uint8)
                arrays = {"bins": bins, "labels": labels, "hashes": batch[1].to_numpy()}
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in arrays.items()}
                )

        num_cores = df.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(count / MOST_TASK_ROWS / num_cores)
        num_partitions = min(
            tasks_per_core * num_cores, math.ceil(count / LEAST_TASK_ROWS)
        )
        # Spark transfers one array column to Python several times faster than separate columns.
        *value_cols, hash_col = df.columns
        array_df = df.select(F.array(*value_cols).alias("values"), hash_col)
        packed_df = array_df.mapInArrow(
            pack_batches, "bins binary, labels binary, hashes binary"
        )
        source = packed_df.repartition(num_partitions).rdd.mapPartitions(
            _coalesce_blocks
        )
        source.persist(StorageLevel.MEMORY_AND_DISK)
        max_abs_labels = source.map(lambda block: np.abs(block[1]).max(axis=1)).reduce(
            np.maximum
        )
        if not np.isfinite(max_abs_labels).all():
            source.unpersist()
            raise ValueError("Labels must not be null, NaN or infinite")

        def select_label(index: int) -> Self:
            blocks = source.map(lambda block: (block[0], block[1][index], block[2]))
            return cls(blocks, edges, count, max_abs_labels.item(index), source)

        return [*map(select_label, range(len(max_abs_labels)))]

    @property
    def label_step(self) -> float:
        """The power-of-two quantisation step that makes label sums exact in any row order."""
        return 2.0 ** (math.frexp(self.reach * self.count * MOST_DRAWS)[1] - 52)

    @cached_property
    def mean(self) -> float:
        step = self.label_step
        total = self.blocks.map(lambda block: np.rint(block[1] / step).sum()).sum()
        return float(total * step / self.count)

    def root_mean_square(self) -> float:
        sums_of_squares = self.blocks.map(lambda block: np.square(block[1]).sum())
        return math.sqrt(sums_of_squares.sum() / self.count)

    def lowered(self, amount: float) -> Self:
        """Return a copy with ``amount`` subtracted from the labels."""
        blocks = self.blocks.map(lambda block: (block[0], block[1] - amount, block[2]))
        return replace(self, blocks=blocks, reach=self.reach + abs(amount))

    def less(self, trees: Sequence[TreeNode], weight: float) -> Self:
        """Return a copy with ``weight`` times the trees' predictions subtracted from the labels."""
        rules = [*map(rules_of, trees)]

        def subtract_predictions(block: Block) -> Block:
            bundles, labels, hashes = block
            predictions = BlockBins(bundles, len(labels)).summed_leaves(rules)
            return bundles, labels - weight * predictions, hashes

        label_bound = self.reach + abs(weight) * sum(map(_max_abs_leaf_value, trees))
        return replace(
            self, blocks=self.blocks.map(subtract_predictions), reach=label_bound
        )


def compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoints that split ``sample`` into at most ``BINS`` roughly equal-frequency bins."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= BINS:
        return midpoints
    cdf = counts.cumsum()[:-1] / counts.sum()
    indices = np.arange(BINS - 1)
    nearest = np.abs(cdf - (indices[:, None] + 1) / BINS).argmin(axis=1)
    # Shift duplicate edges at a frequent value to neighbouring midpoints, so that no bin is lost.
    offsets = np.minimum(
        np.maximum.accumulate(nearest - indices), len(midpoints) - len(indices)
    )
    return midpoints[offsets + indices]


def _coalesce_blocks(pieces: Iterable[Sequence[bytes]]) -> Iterator[Block]:
    buffer, num_rows = [], 0
    for bins, labels, hashes in pieces:
        hashes = np.frombuffer(hashes, np.uint64)
        arrays = np.frombuffer(bins, np.uint8), np.frombuffer(labels)
        buffer.append((*(array.reshape(-1, len(hashes)) for array in arrays), hashes))
        num_rows += len(hashes)
        if num_rows >= BLOCK_ROWS:
            yield _build_block(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield _build_block(buffer)


def _build_block(pieces: Sequence[Sequence[np.ndarray]]) -> Block:
    bins, labels, hashes = map(np.hstack, zip(*pieces))
    return bundle_features(bins), labels, hashes


def _max_abs_leaf_value(node: TreeNode) -> float:
    return max(map(_max_abs_leaf_value, node.children), default=abs(node.value))
