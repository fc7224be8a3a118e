"""Target transforms and evaluation metrics for demand forecasting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly demand forecasts per shop and item are clamped to [0, MAX_UNITS].
MAX_UNITS = 20


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls (unlike ``least`` and ``greatest``)."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clamp_units(units: Column) -> Column:
    return clamp(units, 0, MAX_UNITS)


def log_demand(units: Column) -> Column:
    """Return ``ln(1 + clamped units)``, skipping the logarithm in the common case of no sales."""
    return F.when(units <= 0, 0.0).otherwise(F.log1p(clamp_units(units)))


def clamp_log_demand(prediction: Column) -> Column:
    """Clamp a prediction to the range of ``log_demand``."""
    return clamp(prediction, 0.0, math.log1p(MAX_UNITS))


def units_from_log(prediction: Column) -> Column:
    """Convert a prediction on the ``log_demand`` scale back to clamped units."""
    return clamp_units(F.expm1(prediction))


def rmse(predicted: Column, actual: Column) -> Column:
    """Return the root mean squared error, aggregated over rows where both values are non-null."""
    error = (predicted - actual).cast("double")
    return F.sqrt(F.avg(error * error))
