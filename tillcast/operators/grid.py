"""The zero-filled monthly panel of shops by items.

The panel is several times larger than the sales it comes from, so it is never shuffled. A ``Grid``
holds its three smaller factors instead. Lags and medians are worked out on those, and the cells are
produced last, inside the task that consumes them.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, CELL_KEYS, ITEM, SHOP_ITEM_KEYS, SHOP, lag_name
from tillcast.operators.impute import fill_constants
from tillcast.operators.joins import join_lookup
from tillcast.operators.lags import lags_as_of, with_calendar_lags
from tillcast.operators.panel import GROUP_KEY, PLACE, SHOP_GROUP, Panel
from tillcast.operators.quantiles import unpivot_values
from tillcast.operators.sizing import shuffle_partitions
from tillcast.sources.scratch import materialize

# Shops are hashed into groups of about this size. It bounds the sales packed into one row and the
# cells that one row expands to, however many shops there are.
SHOPS_PER_GROUP = 64

_ACTIVE = {ITEM: "_item_active", SHOP: "_shop_active"}
_PARTNER = {ITEM: SHOP, SHOP: ITEM}


@dataclass(frozen=True)
class Grid:
    """In each block, the shops of ``shop_months`` paired with the items of ``item_months``.

    Each table has one row per key; its other columns are *measures*. A cell carries the measures of
    its item and its shop in that block, and its own from ``cells``, which are 0 if it has no row
    there. Every row of ``cells`` lies on the grid. A lag of any measure is null if the earlier cell
    is not on the grid.
    """

    cells: DataFrame
    item_months: DataFrame
    shop_months: DataFrame

    @classmethod
    def active(cls, cells: DataFrame) -> Self:
        """The shops and items that have a row of ``cells`` in each block."""
        cells = materialize(cells)
        return cls(
            cells,
            cells.select(BLOCK, ITEM).distinct(),
            cells.select(BLOCK, SHOP).distinct(),
        )

    @classmethod
    def gap_free(
        cls, cells: DataFrame, last_block: int, item_columns: Sequence[str] = ()
    ) -> Self:
        """All shops and all items of ``cells`` in every block from 0 to ``last_block``.

        ``item_columns`` are attributes of the item, which the added cells take over.
        """
        cells = materialize(cells)
        every_block = F.explode(F.sequence(F.lit(0), F.lit(last_block)))
        return cls(
            cells.where(F.col(BLOCK).between(0, last_block)).drop(*item_columns),
            cells.select(ITEM, *item_columns).distinct().withColumn(BLOCK, every_block),
            cells.select(SHOP).distinct().withColumn(BLOCK, every_block),
        )

    def expand(
        self,
        lags: Sequence[int] = (),
        blocks: Column | None = None,
        fills: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """One row per cell, with all measures and their ``lags``.

        ``blocks`` is a condition that picks the months to return; lags still reach the others.
        ``fills`` gives columns a value in place of null. Without it, the result is known to be
        partitioned by item and ``SHOP_GROUP``, so a window that names both needs no shuffle.
        """
        group_count = self._group_count()
        items, shops = self._months(
            self._packed(group_count), group_count, lags, blocks, fills
        )
        panel = join_lookup(items, shops, GROUP_KEY, "inner")
        unpacked = (
            f"try_element_at({lag_name('_sold', lag)}, {SHOP}).{name} AS {lag_name(name, lag)}"
            for lag in (0, *lags)
            for name in _measure_columns(self.cells)
        )
        return panel.selectExpr("*", *unpacked).selectExpr(
            *CELL_KEYS, SHOP_GROUP, *self._on_grid_measures((0, *lags), fills or {})
        )

    def nest(
        self, lags: Sequence[int], blocks: Column, fills: Mapping[str, float]
    ) -> Panel:
        """The cells of ``expand``, nested by item: the form in which a wide panel is stored."""
        group_count = self._group_count()
        place = (
            F.row_number().over(
                Window.partitionBy(_shop_bucket(group_count)).orderBy(SHOP)
            )
            - 1
        )
        places = materialize(
            self.shop_months.select(SHOP).distinct().withColumn(PLACE, place)
        )
        listed = self._listed(group_count, places)
        lists = (
            lag_name(name, lag)
            for name in _measure_columns(self.cells)
            for lag in (0, *lags)
        )
        scalar_fills = {**fills, **dict.fromkeys(lists)}
        items, shops = self._months(listed, group_count, lags, blocks, scalar_fills)
        provisos, columns = {}, [*CELL_KEYS, SHOP_GROUP]
        for lag in (0, *lags):
            active = {key: lag_name(flag, lag) for key, flag in _ACTIVE.items()}
            needs = {
                lag_name(measure, lag): [active[_PARTNER[key]]]
                for key, months in self._sides().items()
                for measure in _measure_columns(months)
            }
            needs |= {
                lag_name(name, lag): [*active.values()]
                for name in _measure_columns(self.cells)
            }
            columns += needs
            provisos |= {
                name: (flags, fills.get(name)) for name, flags in needs.items() if lag
            }
        return Panel(items, shops.join(places, SHOP), columns, provisos)

    def lags_for(self, pairs: DataFrame, block: int, lags: Sequence[int]) -> DataFrame:
        """Give each row of ``pairs`` the lags that its shop and item have in ``block``."""
        rows = join_lookup(
            pairs,
            lags_as_of(
                self.cells, SHOP_ITEM_KEYS, _measure_columns(self.cells), lags, block
            ),
            SHOP_ITEM_KEYS,
        )
        for key, months in self._sides().items():
            marked = months.withColumn(_ACTIVE[key], F.lit(True))
            lagged = lags_as_of(marked, [key], _measure_columns(marked), lags, block)
            rows = join_lookup(rows, lagged, [key], base=pairs)
        return rows.selectExpr(*pairs.columns, *self._on_grid_measures(lags, {}))

    def values(
        self, measures: Sequence[str], blocks_by_lag: Mapping[int, Column]
    ) -> DataFrame:
        """The values that lags of item and shop measures take on the panel, for a ``Distribution``.

        An item's lag appears once for each shop that is active in both months, and the other way
        round, so each is emitted once with that weight. ``blocks_by_lag`` names the lags (0 is the
        measure itself), each with a condition that picks the months whose cells count.
        """
        lags = [lag for lag in blocks_by_lag if lag]
        sides = {
            key: _with_measure_lags(
                months.drop(*set(_measure_columns(months)) - set(measures)), key, lags
            )
            for key, months in self._sides().items()
        }

        def weighted(key: str) -> DataFrame:
            partner = _PARTNER[key]
            counts = (
                F.count_if(blocks & F.col(lag_name(_ACTIVE[partner], lag))).alias(
                    f"_cells{lag}"
                )
                for lag, blocks in blocks_by_lag.items()
            )
            weights = {
                lag_name(measure, lag): f"_cells{lag}"
                for lag in blocks_by_lag
                for measure in measures
                if measure in sides[key].columns
            }
            rows = join_lookup(
                sides[key], sides[partner].groupBy(BLOCK).agg(*counts), [BLOCK]
            )
            return unpivot_values(rows, list(weights), weights=weights)

        return weighted(ITEM).unionByName(weighted(SHOP))

    def sizes(self) -> DataFrame:
        """``shop_count``, ``item_count`` and ``grid_cells`` of each block."""
        shops = self.shop_months.groupBy(BLOCK).agg(F.count("*").alias("shop_count"))
        items = self.item_months.groupBy(BLOCK).agg(F.count("*").alias("item_count"))
        cells = F.col("shop_count") * F.col("item_count")
        return shops.join(items, BLOCK).withColumn("grid_cells", cells)

    def _sides(self) -> dict[str, DataFrame]:
        return {ITEM: self.item_months, SHOP: self.shop_months}

    def _group_count(self) -> int:
        shop_count = self.shop_months.agg(F.count_distinct(SHOP)).first()[0]
        return max(1, math.ceil(shop_count / SHOPS_PER_GROUP))

    def _months(
        self,
        items: DataFrame,
        group_count: int,
        lags: Sequence[int],
        blocks: Column | None,
        fills: Mapping[str, float] | None,
    ) -> tuple[DataFrame, DataFrame]:
        """The months of ``items`` and of the shops in ``blocks``, with lags and shop groups."""
        shops = _with_measure_lags(self.shop_months, SHOP, lags).withColumn(
            SHOP_GROUP, _shop_bucket(group_count)
        )
        items = _with_measure_lags(items, ITEM, lags)
        if blocks is not None:
            shops = shops.where(blocks)
            items = items.where(blocks)
        if fills:
            shops = _prefill_nulls(shops, lags, fills)
            items = _prefill_nulls(items, lags, fills)
        return items, shops

    def _listed(self, group_count: int, places: DataFrame) -> DataFrame:
        """``item_months`` once per shop group, with each measure of its cells listed by place."""
        spots = range((places.agg(F.max(PLACE)).first()[0] or 0) + 1)
        keys = [ITEM, *GROUP_KEY]
        measures = _measure_columns(self.cells)
        tasks = shuffle_partitions(places.sparkSession)
        sold = join_lookup(self.cells, places, [SHOP], "inner", stored=True)
        sold = sold.withColumn(SHOP_GROUP, _shop_bucket(group_count)).repartition(
            tasks, *keys
        )
        wide = sold.groupBy(keys).pivot(PLACE, [*spots]).agg(*map(F.max, measures))
        wide = wide.toDF(
            *keys, *(f"{name}_{spot}" for spot in spots for name in measures)
        )
        every_group = F.explode(F.sequence(F.lit(0), F.lit(group_count - 1)))
        items = self.item_months.withColumn(SHOP_GROUP, every_group)
        lists = (
            f"array({', '.join(f'coalesce({name}_{spot}, 0)' for spot in spots)}) AS {name}"
            for name in measures
        )
        listed = items.join(wide.hint("merge"), keys, "left").selectExpr(
            *items.columns, *lists
        )
        return listed.repartition(tasks, ITEM, SHOP_GROUP)

    def _packed(self, group_count: int) -> DataFrame:
        """``item_months`` once per shop group, with the group's cells as a map from shop id."""
        every_group = F.explode(F.sequence(F.lit(0), F.lit(group_count - 1)))
        sold = self.cells.select(
            BLOCK,
            ITEM,
            _shop_bucket(group_count).alias(SHOP_GROUP),
            F.struct(SHOP, F.struct(*_measure_columns(self.cells))).alias("_entry"),
        )
        rows = self.item_months.withColumn(SHOP_GROUP, every_group).unionByName(
            sold, allowMissingColumns=True
        )
        # A fixed partition count: adaptive execution would size tasks for the unexpanded rows.
        spread = rows.repartition(
            shuffle_partitions(rows.sparkSession), ITEM, SHOP_GROUP
        )
        return spread.groupBy(ITEM, SHOP_GROUP, BLOCK).agg(
            F.map_from_entries(F.collect_list("_entry")).alias("_sold"),
            *(
                F.max(measure).alias(measure)
                for measure in _measure_columns(self.item_months)
            ),
        )

    def _on_grid_measures(
        self, lags: Sequence[int], fills: Mapping[str, float]
    ) -> Iterator[str]:
        """SQL for each measure and lag; a cell that is on the grid without a row has 0."""

        def provided(condition: str, value: str, name: str) -> str:
            fill = fills.get(name, "NULL")
            literal = f"{fill!r}D" if isinstance(fill, float) else fill
            return f"if({condition}, {value}, {literal}) AS {name}"

        for lag in lags:
            active = {key: lag_name(flag, lag) for key, flag in _ACTIVE.items()}
            for key, months in self._sides().items():
                for name in (
                    lag_name(measure, lag) for measure in _measure_columns(months)
                ):
                    yield provided(active[_PARTNER[key]], name, name)
            for name in (
                lag_name(measure, lag) for measure in _measure_columns(self.cells)
            ):
                yield provided(
                    " AND ".join(active.values()), f"coalesce({name}, 0)", name
                )


def _measure_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column not in (*CELL_KEYS, SHOP_GROUP)]


def _shop_bucket(group_count: int) -> Column:
    return F.pmod(F.hash(SHOP), F.lit(group_count))


def _with_measure_lags(months: DataFrame, key: str, lags: Sequence[int]) -> DataFrame:
    """One side of the grid, with the lags of its measures and of a flag that it was active."""
    marked = months.withColumn(_ACTIVE[key], F.lit(True))
    series = [column for column in (key, SHOP_GROUP) if column in months.columns]
    return with_calendar_lags(marked, series, _measure_columns(marked), lags)


def _prefill_nulls(
    side: DataFrame, lags: Sequence[int], fills: Mapping[str, float]
) -> DataFrame:
    """Fill one side's nulls before the expansion, so that no null check runs for every cell.

    ``coalesce`` moves no row here. It keeps these fills out of the expansion's generated method,
    which for a wide panel would grow too long for the JVM to compile.
    """
    inactive = {lag_name(flag, lag): False for flag in _ACTIVE.values() for lag in lags}
    filled = fill_constants(side, {**fills, **inactive})
    return filled.coalesce(shuffle_partitions(side.sparkSession))
