"""A dense shop-by-item panel that stores item-level and shop-level values only once.

Nearly all columns of a wide panel repeat across shops or across items. Parquet compresses the
repeated values, but they take as long to write and read as any others.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillcast.columns import BLOCK
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import fits_broadcast
from tillcast.sources import files
from tillcast.sources.scratch import materialize

SHOP_GROUP = "shop_group"
GROUP_KEY = [BLOCK, SHOP_GROUP]
PLACE = "_place"

# Number of items a task flattens at a time, chosen to fit in the CPU cache.
ITEMS_AT_ONCE = 128

# A per-partition function that maps matrices of shape (columns, rows) to Arrow record batches.
NumpyBatchTask = Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Panel:
    """A logical table of ``columns`` with one row per cell (block, shop, item), nested by item.

    ``items`` has a row per block, shop group and item. Its array columns hold one value per cell,
    indexed by the shop's ``PLACE``. ``shops`` has a row per block and shop. ``provisos`` maps a
    column to a masking rule: the flags that must all be true, and the fill value used otherwise.
    """

    items: DataFrame
    shops: DataFrame
    columns: Sequence[str]
    provisos: Mapping[str, tuple[Sequence[str], float | None]]

    @cached_property
    def rows(self) -> DataFrame:
        """The flattened DataFrame. Cells are expanded in the task that consumes them."""

        def build_column(name: str) -> Column:
            value = F.col(name)[F.col(PLACE)] if name in self._lists else F.col(name)
            if name not in self.provisos:
                return value
            flags, fill_value = self.provisos[name]
            return F.call_function(
                "if", F.expr(" AND ".join(flags)), value, F.lit(fill_value)
            )

        cells = join_lookup(self.items, self.shops, GROUP_KEY, "inner")
        return cells.select(*(build_column(name).alias(name) for name in self.columns))

    def where(self, condition: Column) -> Self:
        """Filter the panel by a ``condition`` on block-level or item-level columns."""
        return replace(self, items=self.items.where(condition))

    def map_numbers(
        self, columns: Sequence[str], func: NumpyBatchTask, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's ``columns`` as NumPy matrices, with nulls set to 0.

        Spark serializes values to Python one at a time, so cells are sent nested and flattened in
        the Python worker.
        """
        mask_rules = {
            name: self.provisos[name] for name in columns if name in self.provisos
        }
        flag_columns = {flag for flags, _ in mask_rules.values() for flag in flags}
        required_columns = {BLOCK, *columns, *flag_columns}
        cell_columns = sorted(required_columns & set(self._lists))
        item_columns = sorted(
            required_columns & set(self.items.columns) - set(cell_columns)
        )
        shop_columns = [PLACE, *sorted(required_columns - set(self.items.columns))]

        shop_vectors = F.sort_array(F.collect_list(_numbers(shop_columns))).alias(
            "_shops"
        )
        shop_groups, broadcast_shops = (
            materialize(self.shops.groupBy(GROUP_KEY).agg(shop_vectors)),
            None,
        )
        if fits_broadcast(shop_groups, GROUP_KEY):
            shops_by_key = {
                (block, group): np.array(shops)
                for block, group, shops in shop_groups.collect()
            }
            broadcast_shops = shop_groups.sparkSession.sparkContext.broadcast(
                shops_by_key
            )
            shop_groups = shop_groups.select(GROUP_KEY)

        def get_shop_values(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """Return the shop-level values for each cell and the number of cells per item."""
            if broadcast_shops is None:
                shop_lists = batch["_shops"]
                return (
                    shop_lists.flatten().flatten().to_numpy(),
                    shop_lists.value_lengths().to_numpy(),
                )
            shop_arrays = [
                broadcast_shops.value[key]
                for key in zip(batch[0].to_pylist(), batch[1].to_pylist())
            ]
            return np.concatenate(shop_arrays), np.array([*map(len, shop_arrays)])

        def flatten_batch(batch: pa.RecordBatch) -> np.ndarray:
            shop_values, cell_counts = get_shop_values(batch)
            item_values = (
                batch["_item"].flatten().to_numpy().reshape(-1, len(item_columns))
            )
            column_arrays = dict(
                zip(shop_columns, shop_values.reshape(-1, len(shop_columns)).T)
            )
            column_arrays |= zip(
                item_columns, item_values.T.repeat(cell_counts, axis=1)
            )
            shop_indices = column_arrays[PLACE].astype(np.intp)
            for name in cell_columns:
                # Null arrays yield arbitrary values, which the masking rule overwrites below.
                flat_indices = (
                    batch[name].offsets.to_numpy()[:-1].repeat(cell_counts)
                    + shop_indices
                )
                values = batch[name].values.to_numpy()
                column_arrays[name] = (
                    values.take(flat_indices, mode="clip")
                    if len(values)
                    else flat_indices
                )
            masked_indices = {
                flag: np.flatnonzero(column_arrays[flag] == 0) for flag in flag_columns
            }
            matrix = np.array([column_arrays[name] for name in columns], float)
            for column_values, name in zip(matrix, columns):
                flags, fill_value = mask_rules.get(name, ((), None))
                for flag in flags:
                    column_values[masked_indices[flag]] = fill_value or 0
            return matrix

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return func(
                flatten_batch(batch.slice(start, ITEMS_AT_ONCE))
                for batch in batches
                for start in range(0, len(batch), ITEMS_AT_ONCE)
            )

        nested_df = self.items.select(
            *GROUP_KEY, _numbers(item_columns).alias("_item"), *cell_columns
        )
        return join_lookup(
            nested_df, shop_groups, GROUP_KEY, "inner", stored=True
        ).mapInArrow(process_partition, schema)

    def save(self, path: str) -> None:
        materialize(self.items, f"{path}/items")
        materialize(self.shops, f"{path}/shops")
        layout = json.dumps({"columns": self.columns, "provisos": self.provisos})
        files.write_text(self.items.sparkSession, f"{path}/layout.json", layout)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        items, shops = (
            spark.read.parquet(f"{path}/{subdir}") for subdir in ("items", "shops")
        )
        return cls(
            items, shops, **json.loads(files.read_text(spark, f"{path}/layout.json"))
        )

    @cached_property
    def _lists(self) -> list[str]:
        return [
            field.name
            for field in self.items.schema
            if isinstance(field.dataType, ArrayType)
        ]


def plain(table: DataFrame | Panel) -> DataFrame:
    return table.rows if isinstance(table, Panel) else table


def _numbers(columns: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'coalesce(double({name}), 0D)' for name in columns)})"
    )
