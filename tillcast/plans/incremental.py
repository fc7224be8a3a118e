"""Tables updated incrementally from the sales feed, without rereading the daily history.

The feed has at-least-once delivery. Each merge commits its record ids atomically with its rows,
so retries and restarts are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, CELL_KEYS, ITEM, SHOP, UNITS, lag_name
from tillcast.operators.grid import Grid
from tillcast.operators.monthly import (
    CELL_SCHEMA,
    TOTALS,
    TOTALS_SCHEMA,
    as_monthly_sales,
    aggregate_monthly_units,
    sum_sales,
)
from tillcast.sources.scratch import job_folder, materialize
from tillcast.sources.stored_tables import KeyedTable
from tillcast.sources.tables import read_table
from tillcast.timeline import LAGS

MERGE_ACTION = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNIT_COLUMNS = [lag_name(UNITS, lag) for lag in (0, *LAGS)]


class MonthlySalesTable:
    """Monthly totals per shop and item. ``merge_action`` records how the feed changed each row."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{CELL_SCHEMA}, {TOTALS_SCHEMA}, {MERGE_ACTION} string"
        self.table = KeyedTable(spark, root, schema, CELL_KEYS)

    def build(self, sales: DataFrame) -> None:
        self.table.upsert(sum_sales(sales).withColumn(MERGE_ACTION, F.lit(UNCHANGED)))

    def merge(self, feed: DataFrame) -> None:
        new_records = materialize(self.table.unmerged(feed))
        blocks = self.table.parts_of(new_records)
        if not blocks:
            return
        existing = self.table.read(blocks)
        joined = (
            sum_sales(new_records)
            .alias("new")
            .join(existing.alias("old"), CELL_KEYS, "left")
        )
        totals = (
            F.expr(f"new.{total} + coalesce(old.{total}, 0) AS {total}")
            for total in TOTALS
        )
        action = F.when(F.col(MERGE_ACTION) != INSERTED, UPDATED).otherwise(INSERTED)
        self.table.upsert(
            joined.select(*CELL_KEYS, *totals, action.alias(MERGE_ACTION)),
            records=new_records,
        )

    def read(self) -> DataFrame:
        monthly = as_monthly_sales(self.table.read())
        return monthly.select(*monthly.drop(MERGE_ACTION).columns, MERGE_ACTION)


class LagPanelTable:
    """Units and their calendar lags on the active grid."""

    def __init__(self, spark: SparkSession, root: str):
        units_schema = ", ".join(f"{column} bigint" for column in UNIT_COLUMNS)
        self.table = KeyedTable(
            spark, root, f"{CELL_SCHEMA}, {units_schema}", CELL_KEYS
        )

    def build(self, sales: DataFrame) -> None:
        self.table.upsert(Grid.active(aggregate_monthly_units(sales)).expand(LAGS))

    def merge(self, feed: DataFrame) -> DataFrame:
        """Merge new feed records into the panel and return the inserted or updated rows.

        A record affects its own month and later months whose lags reference it. Only those months
        are recomputed, reading just the stored months needed for their units and lags.
        """
        new_records = materialize(self.table.unmerged(feed))
        blocks = self.table.parts_of(new_records)
        affected_blocks = sorted(
            {block + lag for block in blocks for lag in (0, *LAGS)}
        )
        lookback_blocks = sorted(
            {block - lag for block in affected_blocks for lag in (0, *LAGS)}
        )
        grid = _build_change_grid(self.table.read(lookback_blocks), new_records)
        panel = grid.expand(LAGS, F.col(BLOCK).isin(affected_blocks))

        old_units = F.array(*(_units_before_update(lag) for lag in (0, *LAGS)))
        changed_rows = panel.where(~F.array(UNIT_COLUMNS).eqNullSafe(old_units))
        action = F.when(_units_before_update(0).isNull(), INSERTED).otherwise(UPDATED)
        changes = materialize(
            changed_rows.select(*CELL_KEYS, *UNIT_COLUMNS, action.alias(MERGE_ACTION))
        )
        if affected_blocks:
            self.table.upsert(changes, records=new_records)
        return changes


def _build_change_grid(panel: DataFrame, new_records: DataFrame) -> Grid:
    """Build a grid from the stored panel and new records, keeping pre-update values as measures.

    A single expansion then yields each cell's old and new values, avoiding a join of two panels.
    """
    is_stored = F.col("stored")
    combined = panel.select(*CELL_KEYS, UNITS, F.lit(True).alias("stored")).union(
        new_records.select(*CELL_KEYS, UNITS, F.lit(False))
    )

    def get_active_months(key: str) -> DataFrame:
        return combined.groupBy(BLOCK, key).agg(F.max(is_stored).alias(f"{key}_stored"))

    by_cell = combined.where(F.col(UNITS) != 0).groupBy(CELL_KEYS)
    cells = by_cell.agg(
        F.sum(UNITS).alias(UNITS),
        F.sum(F.when(is_stored, F.col(UNITS))).alias("before"),
    )
    return Grid(cells, get_active_months(ITEM), materialize(get_active_months(SHOP)))


def _units_before_update(lag: int) -> Column:
    item_stored, shop_stored = (
        F.col(lag_name(f"{key}_stored", lag)) for key in (ITEM, SHOP)
    )
    return F.when(item_stored & shop_stored, F.col(lag_name("before", lag)))


def merge_monthly_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored monthly table, building it first if it does not exist."""
    monthly = MonthlySalesTable(spark, f"{job_folder(spark, output_dir)}/monthly_sales")
    if not monthly.table.exists():
        monthly.build(read_table(spark, data_dir, "daily_sales"))
    monthly.merge(read_table(spark, data_dir, "sales_feed"))
    return monthly.read()


def monthly_sales_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the monthly table twice to simulate a retry, which is a no-op."""
    output_dir = job_folder(spark, output_dir)
    merge_monthly_sales(spark, data_dir, output_dir=output_dir)
    return merge_monthly_sales(spark, data_dir, output_dir=output_dir)


def lag_panel_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored panel of unit lags and return the changed rows."""
    panel = LagPanelTable(spark, f"{job_folder(spark, output_dir)}/lag_panel")
    if not panel.table.exists():
        panel.build(read_table(spark, data_dir, "daily_sales"))
    return panel.merge(read_table(spark, data_dir, "sales_feed"))
