"""Single-pass ordinary least squares: each task computes a Gram matrix, and these are summed.

The Gram matrix holds the pairwise products of the constant 1, the features and the label. Values
are centred first to avoid catastrophic cancellation on large ids. Any row is close enough to the
others to serve as the centre, so each task uses its first row.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.fitted import LinearModel, to_numeric_columns
from tillcast.models.shipping import register_pickle_by_value
from tillcast.operators.panel import Panel

register_pickle_by_value(__name__)

# Singular values below this fraction of the largest are treated as rounding noise.
COLLINEARITY_TOLERANCE = 1e-13

# A centre vector and the Gram matrix of the values centred on it.
Moments = tuple[np.ndarray, np.ndarray]
_MOMENTS_SCHEMA = "centre array<double>, products array<double>"


def fit_least_squares(
    data: DataFrame | Panel, feature_cols: Sequence[str], label: str
) -> LinearModel | None:
    """Regress ``label`` on the features, or return None if empty. Collinear ones share a weight."""
    if isinstance(data, Panel):
        partial_moments = data.map_numbers(
            [*feature_cols, label], _compute_moments, _MOMENTS_SCHEMA
        )
    else:
        numeric_df = data.select(
            F.array(*to_numeric_columns(feature_cols), F.col(label).cast("double"))
        )
        partial_moments = numeric_df.toDF("numbers").mapInArrow(
            _compute_row_moments, _MOMENTS_SCHEMA
        )
    if not (
        collected := partial_moments.repartition(1)
        .mapInArrow(_reduce_moments, _MOMENTS_SCHEMA)
        .collect()
    ):
        return None
    centre, products = _unpack_moments(*collected[0])
    if not np.isfinite(products).all():
        raise ValueError(
            "Inputs and labels must be finite, and labels must not be null"
        )
    means = products[0, 1:] / products[0, 0]
    covariance = products[1:, 1:] / products[0, 0] - np.outer(means, means)
    nonconstant = np.flatnonzero(covariance.diagonal()[:-1] > 0)
    stddev = np.sqrt(covariance.diagonal()[nonconstant])
    correlation = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
        stddev, stddev
    )
    solution, *_ = np.linalg.lstsq(
        correlation, covariance[nonconstant, -1] / stddev, rcond=COLLINEARITY_TOLERANCE
    )
    weights = np.zeros(len(feature_cols))
    weights[nonconstant] = solution / stddev
    return LinearModel(
        float(centre[-1] + means[-1] - weights @ means[:-1]),
        dict(zip(feature_cols, weights.tolist(), strict=True)),
        dict(zip(feature_cols, centre[1:-1].tolist(), strict=True)),
    )


def linear_rmse(model: LinearModel, panel: Panel, label: str) -> float | None:
    """Return the RMSE of ``model`` over all cells of ``panel``, or None if it is empty."""
    intercept = model.intercept
    weights = np.array([*model.weights.values(), -1])
    centre = np.array([*(model.centres.get(name, 0) for name in model.weights), 0])

    def sum_squared_errors(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sse, count = 0.0, 0
        for matrix in matrices:
            errors = intercept + weights @ (matrix - centre[:, None])
            sse = sse + errors @ errors
            count = count + len(errors)
        yield pa.record_batch({"squares": [sse], "count": [count]})

    partial_sums = panel.map_numbers(
        [*model.weights, label], sum_squared_errors, "squares double, count bigint"
    )
    return partial_sums.agg(
        F.sqrt(F.try_divide(F.sum("squares"), F.sum("count")))
    ).first()[0]


def _compute_row_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _compute_moments(
        batch[0].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).T
        for batch in filter(len, batches)
    )


def _compute_moments(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    centre, products = None, 0
    for matrix in matrices:
        if centre is None:
            centre = np.append(0, matrix[:, 0])
        centred = np.empty_like(matrix, shape=(len(centre), matrix.shape[1]))
        centred[0] = 1
        np.subtract(matrix, centre[1:, None], out=centred[1:])
        products += centred @ centred.T
    if centre is not None:
        yield _packed(centre, products)


def _reduce_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_moments = (
        _unpack_moments(**row)
        for batch in batches
        for row in batch.to_pandas().to_dict("records")
    )
    if (first := next(partial_moments, None)) is not None:
        yield _packed(*functools.reduce(_merge_moments, partial_moments, first))


def _merge_moments(moments: Moments, other: Moments) -> Moments:
    """Shift ``other`` to the centre of ``moments`` and sum the two Gram matrices."""
    (centre, products), (other_centre, other_products) = moments, other
    shift = np.eye(len(centre))
    shift[:, 0] += other_centre - centre
    return centre, products + shift @ other_products @ shift.T


def _packed(centre: np.ndarray, products: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"centre": [centre], "products": [products.ravel()]})


def _unpack_moments(centre: Sequence[float], products: Sequence[float]) -> Moments:
    return np.array(centre), np.reshape(products, (len(centre), len(centre)))
