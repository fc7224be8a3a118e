"""Fit a model on the training split of a feature table and evaluate its RMSE."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import LABEL, PREDICTION, SPLIT, TRAIN, VALIDATION
from tillcast.concurrency import map_concurrently
from tillcast.functions.demand import rmse
from tillcast.models.binned import BinnedRows
from tillcast.models.fitted import FittedModel, LinearModel, TreeModel
from tillcast.models.forest import Forest
from tillcast.models.least_squares import linear_rmse
from tillcast.models.presets import ModelSettings
from tillcast.models.training_set import TrainingSet
from tillcast.operators.panel import Panel, plain
from tillcast.session import WIDE_ROW_SETTINGS, default_settings

# Scoring binned rows evaluates a bitset at every node, which is only efficient up to this size.
MAX_SHALLOW_NODES = 512


@dataclass(frozen=True)
class SplitRmse:
    """RMSE of the raw predictions for each split; ``None`` for an empty split."""

    train_rmse: float | None
    validation_rmse: float | None

    def added_to(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.lit(value).cast("double") for name, value in vars(self).items()}
        )


def fit_model(
    settings: ModelSettings,
    data: DataFrame | Panel,
    feature_cols: Sequence[str],
    label: str = LABEL,
) -> FittedModel:
    """Fit on the training split. Materialize ``data`` first, except for single-pass linear fits."""
    with default_settings(plain(data).sparkSession, WIDE_ROW_SETTINGS):
        with TrainingSet(data, feature_cols, label) as training_set:
            return settings.fit(training_set)


def fit_and_evaluate(
    settings: ModelSettings,
    data: DataFrame | Panel,
    feature_cols: Sequence[str],
    label: str = LABEL,
) -> tuple[FittedModel, SplitRmse]:
    """Fit a model as in ``fit_model`` and return it with its training and validation RMSE.

    Shallow trees trained on binned rows are scored on those rows to avoid rereading the split.
    """
    with default_settings(plain(data).sparkSession, WIDE_ROW_SETTINGS):
        with TrainingSet(data, feature_cols, label) as training_set:
            model = settings.fit(training_set)
            train_rmse = (
                _compute_binned_rmse(model, training_set.binned())
                if _is_shallow(model)
                else None
            )
    if train_rmse is None:
        return model, compute_split_rmse(model, data, label)
    validation_metrics = compute_split_rmse(
        model, data.where(F.col(SPLIT) == VALIDATION), label
    )
    return model, SplitRmse(train_rmse, validation_metrics.validation_rmse)


def compute_split_rmse(
    model: FittedModel, data: DataFrame | Panel, label: str = LABEL
) -> SplitRmse:
    """Compute the RMSE on the training and validation splits, scoring each row once."""
    spark = plain(data).sparkSession
    if isinstance(model, LinearModel) and isinstance(data, Panel):
        split_panels = (
            data.where(F.col(SPLIT) == split) for split in (TRAIN, VALIDATION)
        )
        rmse_values = map_concurrently(
            spark, lambda panel: linear_rmse(model, panel, label), split_panels
        )
        return SplitRmse(*rmse_values)
    rmse_expr = rmse(F.col(PREDICTION), F.col(label))
    with default_settings(spark, WIDE_ROW_SETTINGS):
        rmse_by_split = dict(
            model.predict(plain(data)).groupBy(SPLIT).agg(rmse_expr).collect()
        )
    return SplitRmse(rmse_by_split.get(TRAIN), rmse_by_split.get(VALIDATION))


def _is_shallow(model: FittedModel) -> bool:
    return isinstance(model, TreeModel) and all(
        isinstance(ensemble, Forest)
        and max(map(len, ensemble.trees)) <= MAX_SHALLOW_NODES
        for ensemble in model.ensembles
    )


def _compute_binned_rmse(model: TreeModel, binned: BinnedRows) -> float:
    residuals = binned.lowered(model.offset)
    for forest, weight in zip(model.ensembles, model.weights, strict=True):
        residuals = residuals.less(forest.roots(binned.edges), weight)
    return residuals.root_mean_square()
