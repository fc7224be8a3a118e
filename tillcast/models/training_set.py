"""Training data with a deterministic layout, so a fit depends only on the rows and the seed.

For large tables, trees are trained on binned rows and sample by row hash. MLlib samples per
partition, so its feature vectors are hash-partitioned and sorted within partitions, with a
partition count derived only from the row count. The same rows therefore produce the same model on
any cluster, and a lost partition is recomputed identically.
"""

import copy
import math
import threading
from collections.abc import Sequence
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillcast.columns import LABEL, SPLIT, TRAIN
from tillcast.models.binned import BinnedRows, compute_bin_edges
from tillcast.models.fitted import FEATURES, to_numeric_columns, with_features
from tillcast.operators.panel import Panel, plain
from tillcast.sources.scratch import shared_folder

ROW_HASH = "row_hash"

# Each tree training task returns statistics for every open node, regardless of its row count. Use
# small partitions only up to a fixed count, and large partitions beyond that.
SMALL_PARTITION_ROWS, SMALL_PARTITIONS = 32_000, 8
LARGE_PARTITION_ROWS = 250_000

# MLlib stores eight bytes per feature and scans every row at every tree level. Above this many
# training rows that costs too much time and disk, so the rows are binned instead. For deep trees
# the threshold is scaled by DEEP_SHARE.
MLLIB_ROWS, DEEP_SHARE = 250_000, 0.4

# Sample size for computing bin edges. All rows are still binned and used for training.
EDGE_SAMPLE_ROWS = 20_000


def partition_count(rows: int, deep: bool = False) -> int:
    """Return the number of partitions for the given row count.

    ``deep`` trees have thousands of open nodes, so they get half as many small partitions.
    """
    small_count = min(math.ceil(rows / SMALL_PARTITION_ROWS), SMALL_PARTITIONS)
    return max(
        math.ceil(small_count / 2) if deep else small_count,
        math.ceil(rows / LARGE_PARTITION_ROWS),
    )


def empty_split_error(split: str) -> ValueError:
    return ValueError(f"The history has no rows in the months of the {split} split")


class TrainingSet:
    """Context manager for a materialized feature table shared by ``users`` training threads.

    ``other_labels`` are binned together with ``label``, so fits on them reuse the same binning.
    """

    def __init__(
        self,
        table: DataFrame | Panel,
        inputs: Sequence[str],
        label: str = LABEL,
        users: int = 1,
        other_labels: Sequence[str] = (),
    ):
        self.table = plain(table)
        self.inputs = list(inputs)
        self.label = label
        self.users = users
        self._labels = [label, *other_labels]
        self._stored = table
        self._counts: dict[str, int] = {}
        self._cached: dict[tuple[str, str, int], DataFrame] = {}
        self._binned: dict[str, list[BinnedRows]] = {}
        self._edges: list[np.ndarray] = []
        self._lock = threading.Lock()

    def __enter__(self) -> Self:
        # MLlib only truncates lineage between iterations if a checkpoint directory is set.
        shared_folder(self.table.sparkSession)
        return self

    def __exit__(self, *exc_info) -> None:
        for vectors in self._cached.values():
            vectors.unpersist()
        for binned, *_ in self._binned.values():
            binned.source.unpersist()

    def labelled(self, label: str) -> Self:
        """Return a view targeting one of ``other_labels``, valid within the same ``with`` block."""
        view = copy.copy(self)
        view.label = label
        return view

    def rows(self, split: str = TRAIN) -> DataFrame:
        return self.table.where(F.col(SPLIT) == split)

    def as_stored(self, split: str = TRAIN) -> DataFrame | Panel:
        """Return a split in its storage format, which stays nested if the table is a ``Panel``."""
        return self._stored.where(F.col(SPLIT) == split)

    def is_large(self, deep: bool = False) -> bool:
        """Return whether to train trees on ``binned`` rows. Raises on an empty training split."""
        with self._lock:
            return self._count(TRAIN) > MLLIB_ROWS * (DEEP_SHARE if deep else 1)

    def vectors(self, split: str = TRAIN, deep: bool = False) -> DataFrame:
        """Return a split as ``ROW_HASH, FEATURES, LABEL``, partitioned, sorted and cached.

        Raises if the split is empty.
        """
        with self._lock:
            cache_key = split, self.label, partition_count(self._count(split), deep)
            if cache_key not in self._cached:
                self._cached[cache_key] = self._laid_out(*cache_key).persist()
                self._cached[cache_key].count()
            return self._cached[cache_key]

    def binned(self, split: str = TRAIN) -> BinnedRows:
        """Bin a split with the training bin edges and cache it. Raises if the split is empty."""
        with self._lock:
            if split not in self._binned:
                self._edges = self._edges or self._training_edges()
                numeric_df = self._numbers(split, self._labels)
                row_count = self._count(split)
                self._binned[split] = BinnedRows.of(numeric_df, self._edges, row_count)
            return self._binned[split][self._labels.index(self.label)]

    def concurrent_fits(self, deep: bool = False) -> int:
        """Return how many fits saturate one thread's share of cores. Does not affect results."""
        cores = self.table.sparkSession.sparkContext.defaultParallelism // self.users
        return max(1, cores // partition_count(self._count(TRAIN), deep))

    def _count(self, split: str) -> int:
        if split not in self._counts:
            self._counts[split] = self.rows(split).count()
        if not self._counts[split]:
            raise empty_split_error(split)
        return self._counts[split]

    def _row_hash(self) -> Column:
        # Exclude doubles from the hash where possible: a recomputed sum can differ slightly.
        schema = self.table.schema
        integer_cols = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        return F.xxhash64(*(integer_cols or self.inputs)).alias(ROW_HASH)

    def _numbers(self, split: str, labels: Sequence[str] = ()) -> DataFrame:
        numeric_cols = *to_numeric_columns(self.inputs), *(
            F.col(label).cast("double") for label in labels
        )
        aliased_cols = (
            column.alias(f"value{index}") for index, column in enumerate(numeric_cols)
        )
        return self.rows(split).select(*aliased_cols, self._row_hash())

    def _training_edges(self) -> list[np.ndarray]:
        numeric_df = self._numbers(TRAIN)
        is_sampled = (
            F.pmod(ROW_HASH, F.lit(math.ceil(self._count(TRAIN) / EDGE_SAMPLE_ROWS)))
            == 0
        )
        # With few distinct hashes the sample can be empty, so fall back to the unfiltered rows.
        for candidate_df in (numeric_df.where(is_sampled), numeric_df):
            sample = (
                candidate_df.orderBy(numeric_df.columns[::-1])
                .limit(EDGE_SAMPLE_ROWS)
                .toArrow()
            )
            if sample.num_rows:
                break
        return [compute_bin_edges(column.to_numpy()) for column in sample.columns[:-1]]

    def _laid_out(self, split: str, label: str, num_partitions: int) -> DataFrame:
        vectors = with_features(self.rows(split), self.inputs).select(
            self._row_hash(),
            FEATURES,
            F.col(label).cast("double").alias(LABEL),
        )
        repartitioned = vectors.repartition(num_partitions, ROW_HASH)
        return repartitioned.sortWithinPartitions(ROW_HASH, LABEL)
