"""Gradient boosting on squared error: each round fits one tree to the residuals."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import LABEL, PREDICTION, TRAIN
from tillcast.models.binned import BinnedRows
from tillcast.models.fitted import TreeModel
from tillcast.models.forest import Forest
from tillcast.models.growth import TreeConfig, grow_tree
from tillcast.models.nodes import TreeNode
from tillcast.models.training_set import ROW_HASH, TrainingSet
from tillcast.models.trees import Tree, build_additive_ensemble

# MLlib fits each boosted tree after the first to the gradient of squared error, which is twice the
# residual.
GRADIENT_SCALE = 2

# Checkpoint interval for residuals, which caps the number of trees that a round evaluates.
ROUNDS_PER_CHECKPOINT = 32

# Number of hash buckets used for row subsampling.
SAMPLING_BUCKETS = 2**20


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting initialised at the mean label, with each tree shrunk by ``learning_rate``.

    ``min_child_weight`` is the minimum number of rows per leaf, and ``gamma`` the minimum reduction
    in total squared error for a split. ``subsample`` is the fraction of rows sampled per tree, and
    ``colsample`` the fraction of features sampled per split.

    If ``from_mean`` is false and ``gamma`` is 0, the first tree is not shrunk. Small tables then
    use MLlib's booster, which is several times faster because it does not re-bin every round.
    """

    name: ClassVar[str] = "boosted_trees"
    model_type: ClassVar = TreeModel
    rounds: int = 500
    max_depth: int = 8
    min_child_weight: int = 1000
    gamma: float = 0.0
    subsample: float = 0.7
    colsample: float = 0.7
    learning_rate: float = 0.3
    seed: int = 0
    from_mean: bool = True

    def fit(self, data: TrainingSet) -> TreeModel:
        shrink_all = self.from_mean or self.gamma
        if shrink_all or data.is_large():
            booster = (
                self.booster(data)
                if shrink_all
                else BinnedBooster(self, data, unshrunk=1)
            )
            [(trees, _)] = deque(booster.rounds(), maxlen=1)
            return booster.model(trees)
        estimator = GBTRegressor(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_child_weight,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample)),
            stepSize=self.learning_rate / GRADIENT_SCALE,
            seed=self.seed,
        )
        return TreeModel(data.inputs, [estimator.fit(data.vectors())], [1.0])

    def booster(self, data: TrainingSet) -> "Booster | BinnedBooster":
        return BinnedBooster(self, data) if data.is_large() else Booster(self, data)

    def recipe(self, round_no: int) -> TreeConfig:
        return TreeConfig(
            self.seed,
            round_no,
            self.max_depth,
            least_rows=self.min_child_weight,
            row_share=self.subsample,
            input_share=self.colsample,
        )

    def grow(self, residuals: DataFrame | BinnedRows, round_no: int) -> Tree | TreeNode:
        """Fit one round's unpruned tree. Row sampling depends only on the seed and round."""
        if isinstance(residuals, BinnedRows):
            return grow_tree(residuals, self.recipe(round_no))
        bucket = F.pmod(
            F.xxhash64(ROW_HASH, F.lit(f"{self.seed}/{round_no}")), SAMPLING_BUCKETS
        )
        sample = residuals.where(bucket < self.subsample * SAMPLING_BUCKETS)
        # Use a single-tree forest because MLlib's decision tree cannot subsample features.
        estimator = RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_child_weight,
            featureSubsetStrategy=str(float(self.colsample)),
            seed=self.seed + round_no,
        )
        return Tree.of(estimator.fit(residuals if sample.isEmpty() else sample))


class Booster:
    """Training state shared across boosting rounds."""

    def __init__(self, settings: BoostedTrees, data: TrainingSet):
        self.settings, self.data = settings, data
        self.mean = data.vectors().agg(F.avg(LABEL)).first()[0]

    def centred(self, split: str = TRAIN) -> DataFrame:
        """Return a split's feature vectors with mean-centred labels (the initial residuals)."""
        return self.data.vectors(split).withColumn(LABEL, F.col(LABEL) - self.mean)

    def after(self, residuals: DataFrame, trees: Sequence[Tree]) -> DataFrame:
        """Return the updated residuals after adding ``trees`` to the model."""
        if not trees:
            return residuals
        updated = F.col(LABEL) - self.settings.learning_rate * F.col(PREDICTION)
        return (
            build_additive_ensemble(trees)
            .transform(residuals)
            .withColumn(LABEL, updated)
            .drop(PREDICTION)
        )

    def model(self, trees: Sequence[Tree]) -> TreeModel:
        rate = self.settings.learning_rate
        return TreeModel(
            self.data.inputs, [build_additive_ensemble(trees)], [rate], self.mean
        )

    def rounds(
        self, *eval_sets: str
    ) -> Iterator[tuple[list[Tree], dict[str, DataFrame]]]:
        """After each round, yield the trees so far and the training and ``eval_sets`` residuals.

        Rounds are fitted lazily.
        """
        residuals = checkpoints = {
            split: self.centred(split) for split in (TRAIN, *eval_sets)
        }
        trees, pending_trees = [], []
        for round_no in range(1, self.settings.rounds + 1):
            if len(pending_trees) == ROUNDS_PER_CHECKPOINT:
                residuals = checkpoints = {
                    name: df.checkpoint() for name, df in residuals.items()
                }
                pending_trees = []
            tree = self.settings.grow(residuals[TRAIN], round_no).pruned(
                self.settings.gamma
            )
            trees, pending_trees = [*trees, tree], [*pending_trees, tree]
            residuals = {
                split: self.after(df, pending_trees)
                for split, df in checkpoints.items()
            }
            yield trees, residuals


class BinnedBooster:
    """A ``Booster`` for large tables that bins the rows once and reuses them in every round.

    No shrinkage is applied to the first ``unshrunk`` trees.
    """

    def __init__(self, settings: BoostedTrees, data: TrainingSet, unshrunk: int = 0):
        self.settings = settings
        self.data = data
        self.unshrunk = unshrunk
        self.mean = data.binned().mean

    def centred(self, split: str = TRAIN) -> BinnedRows:
        return self.data.binned(split).lowered(self.mean)

    def after(self, residuals: BinnedRows, trees: Sequence[TreeNode]) -> BinnedRows:
        return (
            residuals.less(trees, self.settings.learning_rate) if trees else residuals
        )

    def model(self, trees: Sequence[TreeNode]) -> TreeModel:
        forest = Forest.of(trees, self.data.binned().edges)
        return TreeModel(
            self.data.inputs, [forest], [self.settings.learning_rate], self.mean
        )

    def rounds(
        self, *eval_sets: str
    ) -> Iterator[tuple[list[TreeNode], dict[str, BinnedRows]]]:
        """After each round, yield the trees so far and the training and ``eval_sets`` residuals.

        Residuals stay cached until the next round's are computed, so each tree is evaluated once.
        """
        residuals = {split: self.centred(split) for split in (TRAIN, *eval_sets)}
        trees, cached_rdds = [], deque()
        try:
            for round_no in range(1, self.settings.rounds + 1):
                tree = self.settings.grow(residuals[TRAIN], round_no).pruned(
                    self.settings.gamma
                )
                if round_no <= self.unshrunk:
                    tree = tree.scaled(1 / self.settings.learning_rate)
                while len(cached_rdds) > len(residuals):
                    cached_rdds.popleft().unpersist()
                trees = [*trees, tree]
                residuals = {
                    split: self.after(rows, [tree]) for split, rows in residuals.items()
                }
                for rows in residuals.values():
                    cached_rdds.append(
                        rows.blocks.persist(StorageLevel.MEMORY_AND_DISK)
                    )
                    if round_no % ROUNDS_PER_CHECKPOINT == 0:
                        rows.blocks.checkpoint()
                yield trees, residuals
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()


def residual_rmse(residuals: DataFrame | BinnedRows) -> float:
    if isinstance(residuals, BinnedRows):
        return residuals.root_mean_square()
    return residuals.agg(F.sqrt(F.avg(F.col(LABEL) ** 2))).first()[0]
