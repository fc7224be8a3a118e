"""Tests for the least-squares fit, in which each task centres its data independently."""

import pytest
from pyspark.sql import functions as F

from tillcast.models.presets import LeastSquares
from tillcast.models.training import fit_model


def test_fit_is_single_pass_and_exact_across_partitions(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def compute_label(row_id):
        rows_read.add(1)
        return 7 + 0.5 * row_id - 2.0 * (row_id % 5)

    features = {
        "item": F.col("id") + 2**50,
        "rest": F.col("id") % 5,
        "fixed": F.lit(0.1),
    }
    df = spark.range(300, numPartitions=3).withColumns(
        {"split": F.lit("train"), "label": compute_label("id"), **features}
    )
    model = fit_model(LeastSquares(), df, list(features))
    assert rows_read.value == 300
    assert model.weights == pytest.approx({"item": 0.5, "rest": -2, "fixed": 0})
    assert model.predict(
        df.drop("label").where("id = 0")
    ).first().prediction == pytest.approx(7)
