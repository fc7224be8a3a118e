"""Streaming job that scores incoming forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import MONTH_UNITS, SHOP_ITEM_KEYS, UNITS
from tillcast.functions.demand import units_from_log
from tillcast.models.autoregression import with_log_demand
from tillcast.models.fitted import LinearModel
from tillcast.operators.joins import join_lookup
from tillcast.operators.lags import lags_as_of
from tillcast.plans.simple_models import fit_autoregression, unit_grid
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.stored_tables import AppendTable
from tillcast.sources.tables import read_table
from tillcast.sources.versions import VersionedFolders
from tillcast.streaming.runner import run_stream, stream_folder, read_table_stream
from tillcast.timeline import FORECAST_BLOCK, LAGS, Timeline


class StoredScorer:
    """Scores requests with the autoregressive model and shop-item lag features at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.model = LinearModel.load(spark, path)
        self.recent_units = spark.read.parquet(f"{path}/recent_units")

    @staticmethod
    def build(sales: DataFrame, timeline: Timeline, path: str) -> None:
        grid = unit_grid(sales, timeline)
        train_blocks = range(
            timeline.first_train_block, timeline.first_validation_block
        )
        fit_autoregression(grid, train_blocks).save(sales.sparkSession, path)
        recent_units = lags_as_of(
            grid.cells, SHOP_ITEM_KEYS, [UNITS], LAGS, timeline.forecast_block
        )
        recent_units.write.parquet(f"{path}/recent_units")

    def answer(self, requests: DataFrame) -> DataFrame:
        features = with_log_demand(
            join_lookup(requests, self.recent_units, SHOP_ITEM_KEYS, stored=True)
        )
        return features.withColumn(MONTH_UNITS, units_from_log(self.model.prediction()))


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    forecast_block: int = FORECAST_BLOCK,
) -> DataFrame:
    """Score each incoming request and append its forecast to a table exactly once.

    The first run fits and saves the model; later runs reuse it.
    """
    folder = stream_folder(spark, output_dir, f"request_scoring_{forecast_block}")
    model_versions = VersionedFolders(spark, f"{folder}/model")
    if model_versions.latest() is None:
        sales = read_table(spark, data_dir, "daily_sales")
        with model_versions.create() as version:
            StoredScorer.build(sales, Timeline(forecast_block), version.path)
    scorer = StoredScorer(spark, model_versions.latest().path)
    schema = f"{schema_ddl('forecast_requests')}, {MONTH_UNITS} double"
    forecasts_table = AppendTable(spark, f"{folder}/table", schema)
    run_stream(
        read_table_stream(spark, data_dir, "forecast_requests"),
        folder,
        lambda requests, tag: forecasts_table.append(scorer.answer(requests), tag),
    )
    return forecasts_table.read()
