"""Per-group minimum covariance determinant (MCD) estimation in Spark SQL.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points with the
smallest covariance determinant, which makes it robust to outliers. It is fitted with concentration
steps (C-steps; Rousseeuw and Van Driessen, 1999): select the points nearest to the current
estimate, then refit. Two deterministic initializations run in parallel, and the result with the
lower determinant is used.

Each C-step is one pass over the data. Points are pre-aggregated into narrow distance buckets
(``shell``) before the shuffle, reducing a group of any size to a few hundred rows. The bucket at
the cutoff gets a fractional weight.

Points are expressed in units of the smallest meaningful difference, and the covariance is
regularized by adding 1 to the diagonal (compare Boudt et al., 2020). This keeps the matrix
invertible when most points have the same value in a dimension.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

SHELLS_PER_DOUBLING = 16
ESTIMATES_PER_FILE = 2000

# Convergence tolerance: stop when no log-determinant decreases by more than this.
TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(100 + 2 * int(x))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def squared_distance(dimensions: int) -> Column:
    """Compute the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    deltas = [f"(point[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support: float = 0.75, max_iterations: int = 20
) -> DataFrame:
    """Fit an MCD estimate for each scope from ``scope, point`` rows.

    Returns ``scope, centre, precision, log_determinant``. ``support`` is the fraction of each
    scope's points used in its estimate. The covariance is scaled to be unbiased for normally
    distributed data, and ``precision`` is its inverse in row-major order.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("support must lie between 0.5 and 1")
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    initial_estimates = materialize(_initial_estimates(points, dimensions))
    file_count = 1 + initial_estimates.count() // ESTIMATES_PER_FILE
    estimates = materialize(initial_estimates.coalesce(file_count))
    for _ in range(max_iterations):
        moments = _nearest_moments(points, estimates, dimensions, support)
        refitted = moments.select(
            "scope", "start", "before", *_moment_fit(dimensions, consistency_factor)
        )
        estimates = materialize(
            _invert_scatter(refitted, dimensions).coalesce(file_count)
        )
        if estimates.where(
            F.col("before") - F.col("log_determinant") > TOLERANCE
        ).isEmpty():
            break
    best = F.min(F.struct("log_determinant", "start", "centre", "precision")).alias(
        "best"
    )
    return estimates.groupBy("scope").agg(best).select("scope", "best.*").drop("start")


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Return the per-point SQL terms for the count, sums and sums of products."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    return {
        "n": "1D",
        **{f"sum_{i}": f"point[{i}]" for i in range(dimensions)},
        **{f"product_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _moment_fit(dimensions: int, consistency_factor: float) -> list[Column]:
    def build_scatter_entry(i: int, j: int) -> str:
        covariance = f"product_{min(i, j)}_{max(i, j)} / n - sum_{i} / n * sum_{j} / n"
        return f"{consistency_factor!r}D * ({covariance}) + {int(i == j)}"

    axes = range(dimensions)
    centre = ", ".join(f"sum_{i} / n" for i in axes)
    scatter = ", ".join(build_scatter_entry(i, j) for i in axes for j in axes)
    return [
        F.expr(f"array({centre}) AS centre"),
        F.expr(f"array({scatter}) AS scatter"),
    ]


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialize two estimates per scope: mean with covariance, and medians with the identity."""
    axes = range(dimensions)
    medians = F.array(
        *(F.percentile_approx(F.rint(F.col("point")[i]), 0.5) for i in axes)
    )
    summary = points.groupBy("scope").agg(
        *_moment_sums(dimensions), medians.alias("medians")
    )
    identity = F.lit([float(i == j) for i in axes for j in axes])
    estimates = F.array(
        F.struct(F.lit(0).alias("start"), *_moment_fit(dimensions, 1.0)),
        F.struct(
            F.lit(1).alias("start"),
            F.col("medians").alias("centre"),
            identity.alias("scatter"),
        ),
    )
    inverted = _invert_scatter(summary.select("scope", F.inline(estimates)), dimensions)
    return inverted.withColumn("log_determinant", F.lit(math.inf))


def _nearest_moments(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Aggregate moments over the ``support`` fraction of a scope's points nearest each estimate."""
    bucket = F.floor(F.log2(squared_distance(dimensions) + 0.1) * SHELLS_PER_DOUBLING)
    bucket_moments = (
        join_lookup(points, estimates, ["scope"], "inner", stored=True)
        .groupBy("scope", "start", bucket.alias("shell"))
        .agg(*_moment_sums(dimensions), F.max("log_determinant").alias("before"))
    )
    estimate_window = Window.partitionBy("scope", "start")
    n_support = F.ceil(F.sum("n").over(estimate_window) * support)
    n_preceding = F.sum("n").over(estimate_window.orderBy("shell")) - F.col("n")
    weighted = bucket_moments.withColumn(
        "part", F.least((n_support - n_preceding) / F.col("n"), F.lit(1.0))
    )
    sums = [
        F.expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(dimensions)
    ]
    subsets = weighted.where("part > 0").groupBy("scope", "start")
    return subsets.agg(*sums, F.max("before").alias("before"))


def _invert_scatter(estimates: DataFrame, dimensions: int) -> DataFrame:
    """Replace ``scatter`` with ``precision`` and ``log_determinant`` via Gauss-Jordan pivoting."""

    def apply_pivot(acc: Column, k: Column) -> Column:
        def get_entry(i: Column, j: Column) -> Column:
            return acc["precision"][i * dimensions + j]

        def update_entry(value: Column, index: Column) -> Column:
            i = (index / dimensions).cast("int")
            j = index % dimensions
            return (
                F.when((i == k) & (j == k), 1 / value)
                .when(i == k, value / get_entry(k, k))
                .when(j == k, -value / get_entry(k, k))
                .otherwise(value - get_entry(i, k) * get_entry(k, j) / get_entry(k, k))
            )

        return F.struct(
            F.transform(acc["precision"], update_entry).alias("precision"),
            (acc["log_determinant"] + F.log(get_entry(k, k))).alias("log_determinant"),
        )

    initial = F.struct(
        F.col("scatter").alias("precision"), F.lit(0.0).alias("log_determinant")
    )
    inverse = F.aggregate(F.lit(list(range(dimensions))), initial, apply_pivot)
    return estimates.select("*", F.inline(F.array(inverse))).drop("scatter")
