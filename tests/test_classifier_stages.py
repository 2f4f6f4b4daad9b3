"""Tests for the classifiers as ``pyspark.ml`` estimators against MLlib and NumPy references."""

import numpy as np
import pytest
from tallyfit.models.encoding import IndicatorEncoder
from tallyfit.plans.exams.pipeline import diagnosis_pipeline_job
from tallyfit.sources.tables import literal_table, read_table
from tests.compare import assert_same_rows
from tests.exams import make_features_df

X = np.random.default_rng(0).integers(-10, 11, (300, 2)).astype(float)
# The class boundary is a circle, so the labels are not linearly separable.
IN_DISC = ((X**2).sum(axis=1) < 64).astype(int)


def predict_majority_vote(x, y, queries, k):
    distances = ((queries[:, None] - x) ** 2).sum(axis=2)
    is_neighbor = distances <= np.sort(distances, axis=1)[:, [k - 1]]
    return (2 * (is_neighbor * y).sum(axis=1) > is_neighbor.sum(axis=1)).astype(int)


def predictions(model, df):
    return [row.prediction for row in model.transform(df).orderBy("row_key").collect()]


def make_wide_df(spark, y):
    # "features", "tree" and "node_id" collide with column names the models use internally.
    return make_features_df(spark, X, y).selectExpr(
        "features[0] a",
        "features[1] b",
        "double(label) ill",
        "'f' features",
        "1 tree",
        "2 node_id",
    )


def test_encoder_learns_levels_from_complete_rows(spark):
    values = [(3, 1.5), (7, 2.5), (None, 0.0), (9, np.nan)]
    df = literal_table(spark, values, "code int, size double")
    encoding = IndicatorEncoder(
        inputCols=["code", "size"], categoricalCols=["code"]
    ).fit(df)
    assert encoding.levels == {"code": [3, 7]}
    encoded = [row.features for row in encoding.transform(df).collect()]
    assert encoded == [[0, 1.5], [1, 2.5], None, None]


def test_job_scores_each_visit_once_and_saved_model_matches(
    spark, awkward_dir, tmp_path
):
    scored_df = diagnosis_pipeline_job(spark, awkward_dir, str(tmp_path))
    visits_df = (
        read_table(spark, awkward_dir, "patient_intake").select("visit_id").distinct()
    )
    assert_same_rows(scored_df.select("visit_id"), visits_df)
    assert scored_df.filter("(status = 'scored') != (prediction IS NOT NULL)").isEmpty()
    assert scored_df.first().expected_accuracy > 0.55
    rescored_df = diagnosis_pipeline_job(
        spark, awkward_dir, model_dir=f"{tmp_path}/model"
    )
    assert_same_rows(rescored_df, scored_df)
