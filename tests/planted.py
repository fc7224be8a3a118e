"""A small synthetic dataset with a known signal, and a brute-force reference regression tree."""

import numpy as np
import pandas as pd

from tests.comparing import collect_sorted_rows
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_report_table

INPUTS = ["step", "slope", "noise", "blank"]


def make_synthetic_df(spark):
    """Build a dataset whose label increases by 4 at ``step`` 5 and linearly with ``slope``.

    Feature cardinality is low enough for each value to get its own bin.
    """
    rng = np.random.default_rng(3)
    records = []
    for row_id in range(900):
        step, slope, noise = rng.integers([10, 30, 20]).tolist()
        label = 4.0 * (step >= 5) + slope / 10 + rng.normal(scale=0.3)
        split = "validation" if row_id % 3 == 0 else "train"
        records.append((row_id, split, step, slope, noise or None, None, label))
    schema = (
        "id int, split string, step int, slope int, noise int, blank int, label double"
    )
    return materialize(create_report_table(spark, records, schema).repartition(2))


def collect_predictions(model, df) -> list[tuple]:
    return collect_sorted_rows(model.predict(df), "id", "prediction")


def reference_tree_predictions(
    train_pdf: pd.DataFrame, max_depth: int, least_rows: int = 1
) -> list[float]:
    def sum_squared_errors(labels: pd.Series) -> float:
        return ((labels - labels.mean()) ** 2).sum()

    def fit_predict(node_pdf: pd.DataFrame, levels: int) -> pd.Series:
        splits = (
            node_pdf[name] <= value
            for name in INPUTS
            for value in node_pdf[name].unique()
            if levels
        )
        valid_splits = [
            left for left in splits if min(left.sum(), (~left).sum()) >= least_rows
        ]
        if not valid_splits:
            return pd.Series(node_pdf.label.mean(), node_pdf.index)
        left = min(
            valid_splits,
            key=lambda left: sum_squared_errors(node_pdf.label[left])
            + sum_squared_errors(node_pdf.label[~left]),
        )
        return pd.concat(
            [
                fit_predict(node_pdf[left], levels - 1),
                fit_predict(node_pdf[~left], levels - 1),
            ]
        )

    return list(fit_predict(train_pdf.fillna(0), max_depth).loc[train_pdf.index])
