"""Helpers for loading a data directory's encoded exams as NumPy arrays, without Spark."""

from typing import NamedTuple

import numpy as np

from tallyfit.plans.exams import sql
from tallyfit.plans.exams.prepare import NUMERIC_PREDICTORS
from tallyfit.sources.tables import PREDICTORS, literal_table
from tests.compare import run_sql


class ExamSplit(NamedTuple):
    """One split's keys, labels and predictors: 7 encoded (x), 13 encoded (full) and 13 raw."""

    keys: list
    y: np.ndarray
    x: np.ndarray
    full: np.ndarray
    raw: np.ndarray


def load_train_test_splits(data_dir):
    statement = (
        f"FROM ({sql.DESIGN_MATRIX}) JOIN patients USING (row_key) ORDER BY row_key"
    )
    exams = run_sql(statement, data_dir).to_pandas()
    raw = exams[list(PREDICTORS)].to_numpy()
    encoded = np.column_stack(
        [
            (
                column
                if name in NUMERIC_PREDICTORS
                else column[:, None] == np.unique(column)[1:]
            )
            for name, column in zip(PREDICTORS, raw.T, strict=True)
        ]
    )
    y = exams["label"].to_numpy()
    x = np.stack(exams["features"])
    split_masks = (exams["split"] == name for name in ("train", "test"))
    return [
        ExamSplit(
            exams["row_key"][mask].tolist(), y[mask], x[mask], encoded[mask], raw[mask]
        )
        for mask in split_masks
    ]


def compute_resample_weights(data_dir):
    """Return one row of weights per bootstrap resample, in training set order."""
    resamples = run_sql(
        f"FROM ({sql.BOOTSTRAP_RESAMPLES}) ORDER BY resample, row_key", data_dir
    )
    return resamples["weight"].to_numpy().reshape(25, -1)


def make_features_df(spark, x, y):
    rows = zip(range(len(y)), np.asarray(x, float).tolist(), map(int, y), strict=True)
    return literal_table(
        spark, rows, "row_key bigint, features array<double>, label int"
    )
