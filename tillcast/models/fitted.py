"""Fitted models that track their input columns, score a DataFrame and persist to a directory.

All features, including IDs, are treated as numeric, and nulls are treated as 0.
"""

import dataclasses
import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import PREDICTION
from tillcast.concurrency import map_concurrently
from tillcast.models.forest import Forest
from tillcast.sources import files

FEATURES = "features"
_TOTAL = "_total"


def _numeric_expr(column: str, centres: Mapping[str, float]) -> str:
    expr = f"coalesce(double({column}), 0D)"
    return f"({expr} - {centres[column]!r}D)" if column in centres else expr


def to_numeric_columns(feature_cols: Sequence[str]) -> list[Column]:
    return [F.expr(_numeric_expr(column, {})) for column in feature_cols]


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into the vector column that MLlib expects.

    This stays within Spark's generated code, whereas ``VectorAssembler`` calls a UDF for every row.
    """
    features_sql = ", ".join(_numeric_expr(column, {}) for column in feature_cols)
    return df.withColumn(FEATURES, array_to_vector(F.expr(f"array({features_sql})")))


@dataclasses.dataclass(frozen=True)
class TreeModel:
    """A model predicting ``offset + sum(weight * ensemble)``, with one broadcast per ensemble."""

    inputs: list[str]
    ensembles: list[Model | Forest]
    weights: list[float]
    offset: float = 0.0

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        scored_df = with_features(df, self.inputs).withColumn(
            _TOTAL, F.lit(self.offset)
        )
        for ensemble, weight in zip(self.ensembles, self.weights, strict=True):
            if isinstance(ensemble, Forest):
                scored_df = scored_df.withColumn(
                    PREDICTION, ensemble.prediction(self.inputs)
                )
            else:
                scored_df = ensemble.transform(scored_df)
            total = F.col(_TOTAL) + weight * F.col(PREDICTION)
            scored_df = scored_df.withColumn(_TOTAL, total).drop(PREDICTION)
        return scored_df.drop(FEATURES).withColumnRenamed(_TOTAL, PREDICTION)

    def importances(self) -> list[float]:
        """Return each feature's share of the squared error reduction (single ensemble only)."""
        [ensemble] = self.ensembles
        if isinstance(ensemble, Forest):
            return ensemble.importances()
        return ensemble.featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        def save_ensemble(index: int) -> None:
            ensemble = self.ensembles[index]
            folder = f"{path}/ensemble-{index}"
            if isinstance(ensemble, Forest):
                ensemble.save(spark, folder)
            else:
                PipelineModel([ensemble]).save(folder)

        map_concurrently(spark, save_ensemble, range(len(self.ensembles)), threads=3)
        metadata = {
            "inputs": self.inputs,
            "weights": self.weights,
            "offset": self.offset,
        }
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        folders = (
            f"{path}/ensemble-{index}" for index in range(len(metadata["weights"]))
        )
        ensembles = [
            Forest.load(spark, folder) or PipelineModel.load(folder).stages[0]
            for folder in folders
        ]
        return cls(ensembles=ensembles, **metadata)


@dataclasses.dataclass(frozen=True)
class LinearModel:
    """A model predicting ``intercept + sum(weight * (feature - centre))``.

    Centring avoids catastrophic cancellation with large ID values.
    """

    intercept: float
    weights: dict[str, float]
    centres: dict[str, float] = dataclasses.field(default_factory=dict)

    def prediction(self) -> Column:
        terms = (
            f"{w!r}D * {_numeric_expr(name, self.centres)}"
            for name, w in self.weights.items()
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return df.withColumn(PREDICTION, self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(
            spark, f"{path}/model.json", json.dumps(dataclasses.asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**json.loads(files.read_text(spark, f"{path}/model.json")))


FittedModel = TreeModel | LinearModel
