"""A small autoregressive model that predicts a pair's log demand from its monthly lags.

Least squares needs only the Gram matrix of its variables. A single pass collects one matrix per
month, after which any range of months can be fitted or scored without rescanning the data.
"""

import dataclasses
import itertools
import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, UNITS, lag_name
from tillcast.functions.demand import log_demand
from tillcast.models.fitted import LinearModel
from tillcast.timeline import LAGS

# Singular values below this fraction of the largest are treated as zero (collinear features).
COLLINEARITY_TOLERANCE = 1e-11


def lagged_log_demand(lag: int) -> Column:
    """Return log demand ``lag`` months earlier, treating a missing month as zero demand."""
    return log_demand(F.coalesce(lag_name(UNITS, lag), F.lit(0)))


def log_demand_name(lag: int) -> str:
    return lag_name("log_demand", lag)


def with_log_demand(df: DataFrame, lags: Iterable[int] = LAGS) -> DataFrame:
    """Add the lagged log demand features to a DataFrame that has the lagged unit columns."""
    return df.withColumns(
        {log_demand_name(lag): lagged_log_demand(lag) for lag in lags}
    )


@dataclasses.dataclass(frozen=True)
class Moments:
    """The Gram matrix of ``(1, *lagged log demand, log demand)`` over a set of panel rows."""

    sums: np.ndarray

    @property
    def rows(self) -> int:
        return round(self.sums[0, 0])

    def fit(self) -> tuple[LinearModel, bool]:
        """Return a least-squares model and whether the solution is unique."""
        norms = np.sqrt(np.diag(self.sums)[:-1])
        norms[norms == 0] = 1
        solution, _, rank, _ = np.linalg.lstsq(
            self.sums[:-1, :-1] / np.outer(norms, norms),
            self.sums[:-1, -1] / norms,
            rcond=COLLINEARITY_TOLERANCE,
        )
        intercept, *weights = (solution / norms).tolist()
        model = LinearModel(
            intercept, dict(zip(map(log_demand_name, LAGS), weights, strict=True))
        )
        return model, rank == len(norms)

    def rmse(self, model: LinearModel) -> float:
        residual_weights = np.array([model.intercept, *model.weights.values(), -1.0])
        return math.sqrt(
            max(residual_weights @ self.sums @ residual_weights, 0.0) / self.rows
        )


class MonthlyMoments:
    """Per-month ``Moments`` for a panel with units and their calendar lags."""

    def __init__(self, panel: DataFrame):
        variables = [F.lit(1.0), *map(lagged_log_demand, (*LAGS, 0))]
        self._size = len(variables)
        index_pairs = list(
            itertools.combinations_with_replacement(range(self._size), 2)
        )
        aliased = panel.select(
            BLOCK, *(col.alias(f"v{i}") for i, col in enumerate(variables))
        )
        monthly = aliased.groupBy(BLOCK).agg(
            *(F.expr(f"sum(v{i} * v{j})") for i, j in index_pairs)
        )
        self._sums = {}
        for month, *sums in monthly.collect():
            matrix = self._sums[month] = np.zeros((self._size, self._size))
            for (i, j), value in zip(index_pairs, sums, strict=True):
                matrix[i, j] = matrix[j, i] = value

    def over(self, months: Iterable[int]) -> Moments:
        matrices = (self._sums[month] for month in months if month in self._sums)
        return Moments(sum(matrices, np.zeros((self._size, self._size))))
