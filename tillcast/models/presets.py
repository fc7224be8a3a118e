"""Default hyperparameters and training logic for the four regression models."""

import dataclasses
import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import SparkSession

from tillcast.columns import TRAIN
from tillcast.concurrency import map_concurrently
from tillcast.models.boosting import BoostedTrees
from tillcast.models.deep_trees import grow_deep_trees
from tillcast.models.fitted import LinearModel, TreeModel
from tillcast.models.forest import Forest
from tillcast.models.growth import TreeConfig, grow_trees
from tillcast.models.least_squares import fit_least_squares
from tillcast.models.training_set import TrainingSet, empty_split_error
from tillcast.sources import files

# Limit batch size and concurrency: MLlib needs many times a tree's final memory to train it.
DEEP_TREES_PER_FIT, DEEP_FITS_AT_ONCE = 3, 4


@dataclass(frozen=True)
class RandomForest:
    """Bootstrapped trees that consider every feature at every split."""

    name: ClassVar[str] = "random_forest"
    model_type: ClassVar = TreeModel
    trees: int = 50
    max_depth: int = 7
    seed: int = 0

    def fit(self, training_set: TrainingSet) -> TreeModel:
        if training_set.is_large():
            binned = training_set.binned()
            tree_configs = [
                TreeConfig(self.seed, tree_index, self.max_depth, bootstrap=True)
                for tree_index in range(self.trees)
            ]
            forest = Forest.of(grow_trees(binned, tree_configs), binned.edges)
            return TreeModel(training_set.inputs, [forest], [1 / self.trees])
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="all",
            seed=self.seed,
        )
        return TreeModel(
            training_set.inputs, [forest.fit(training_set.vectors())], [1.0]
        )


@dataclass(frozen=True)
class ExtraTrees:
    """Deep trees trained on all rows, with no minimum leaf size.

    Each split is the best among a random third of the features. For small tables, MLlib trains and
    broadcasts the trees in small batches, each with its own seed.
    """

    name: ClassVar[str] = "extra_trees"
    model_type: ClassVar = TreeModel
    trees: int = 25
    max_depth: int = 20
    seed: int = 0

    def fit(self, training_set: TrainingSet) -> TreeModel:
        if training_set.is_large(deep=True):
            forest = grow_deep_trees(
                training_set.binned(), self.trees, self.max_depth, 1 / 3, self.seed
            )
            return TreeModel(training_set.inputs, [forest], [1 / self.trees])
        batch_starts = range(0, self.trees, DEEP_TREES_PER_FIT)
        batch_sizes = {
            start: min(DEEP_TREES_PER_FIT, self.trees - start) for start in batch_starts
        }

        def fit_batch(start: int):
            return RandomForestRegressor(
                numTrees=batch_sizes[start],
                maxDepth=self.max_depth,
                bootstrap=False,
                featureSubsetStrategy="onethird",
                seed=self.seed * self.trees + start,
                cacheNodeIds=True,
            ).fit(training_set.vectors(deep=True))

        parallelism = min(training_set.concurrent_fits(deep=True), DEEP_FITS_AT_ONCE)
        forests = map_concurrently(
            training_set.table.sparkSession, fit_batch, batch_sizes, parallelism
        )
        return TreeModel(
            training_set.inputs,
            forests,
            [size / self.trees for size in batch_sizes.values()],
        )


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept, solved from the normal equations."""

    name: ClassVar[str] = "linear"
    model_type: ClassVar = LinearModel

    def fit(self, training_set: TrainingSet) -> LinearModel:
        if (
            model := fit_least_squares(
                training_set.as_stored(), training_set.inputs, training_set.label
            )
        ) is None:
            raise empty_split_error(TRAIN)
        return model


ModelSettings = RandomForest | ExtraTrees | BoostedTrees | LeastSquares

# The initial prediction no longer matters after 500 rounds, so boosting uses the faster option.
PRESETS = {
    settings.name: settings
    for settings in (
        RandomForest(),
        ExtraTrees(),
        BoostedTrees(from_mean=False),
        LeastSquares(),
    )
}


def get_preset(name: str, config: Mapping[str, Mapping] | None = None) -> ModelSettings:
    """Return the named model's default settings with any overrides from ``config`` applied."""
    config = config or {}
    for model in (name, *config):
        if model not in PRESETS:
            raise ValueError(
                f"Unknown model {model!r}; choose one of {', '.join(PRESETS)}"
            )
        defaults = dataclasses.asdict(PRESETS[model])
        for setting in config.get(model, {}).keys() - defaults:
            raise ValueError(
                f"{model} has no setting {setting!r}, only: {', '.join(defaults)}"
            )
    return dataclasses.replace(PRESETS[name], **config.get(name, {}))


def read_model_config(spark: SparkSession, config: str | None) -> dict[str, dict]:
    """Read per-model settings from a file or inline JSON: ``{"random_forest": {"trees": 9}}``."""
    if config is None:
        return {}
    return json.loads(
        config if config.lstrip().startswith("{") else files.read_text(spark, config)
    )
