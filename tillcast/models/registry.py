"""Versioned model storage and metadata logging for training runs."""

import dataclasses
import json
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.fitted import FittedModel
from tillcast.models.presets import ModelSettings
from tillcast.models.training import SplitRmse
from tillcast.sources import files
from tillcast.sources.versions import VersionedFolders

logger = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_no int, finished_at timestamp, job string, model_name string, settings string, "
    "train_rmse double, validation_rmse double, model_version int, trained boolean, "
    "forecast_block int, forecast_path string, first_date date, last_date date, "
    "train_rows bigint, forecast_rows bigint"
)


@dataclasses.dataclass(frozen=True)
class StoredModel:
    model: FittedModel
    version: int


class ModelStore:
    """Stores the versions of one model under ``OUTPUT/models/NAME``."""

    def __init__(self, spark: SparkSession, output_dir: str, settings: ModelSettings):
        self.spark = spark
        self.model_type = settings.model_type
        self.versions = VersionedFolders(spark, f"{output_dir}/models/{settings.name}")

    def save(self, model: FittedModel) -> StoredModel:
        with self.versions.create() as version:
            model.save(self.spark, version.path)
        return StoredModel(model, version.number)

    def load_newest(self) -> StoredModel | None:
        version = self.versions.latest()
        if version is None:
            return None
        return StoredModel(
            self.model_type.load(self.spark, version.path), version.number
        )


class RunLog:
    """Stores one JSON record per model run under ``OUTPUT/runs``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.versions = VersionedFolders(spark, f"{output_dir}/runs", "run")

    def record(
        self, job: str, settings: ModelSettings, metrics: SplitRmse, **metadata
    ) -> None:
        with self.versions.create() as run:
            record = {
                "run_no": run.number,
                "finished_at": datetime.now(UTC).isoformat(timespec="seconds"),
                "job": job,
                "model_name": settings.name,
                "settings": dataclasses.asdict(settings),
                **dataclasses.asdict(metrics),
                **metadata,
            }
            files.write_text(self.spark, f"{run.path}/run.json", json.dumps(record))
        logger.info("Finished %s", record)

    def read(self) -> DataFrame:
        paths = [f"{run.path}/run.json" for run in self.versions.complete()]
        return self.spark.read.json(paths, RUN_SCHEMA)
