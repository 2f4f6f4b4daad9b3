"""The logistic diagnosis model: coefficients, accuracy and scoring of new exams."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.models.logistic import LogisticModel, fit_logistic, held_out_accuracy
from tallyfit.operators.metrics import accuracy, confusion_counts, log_loss
from tallyfit.plans.exams.design import (
    NUM_RESAMPLES,
    Design,
    make_design,
    load_design,
    with_split,
)
from tallyfit.plans.exams.prepare import SELECTED_PREDICTORS, load_cases
from tallyfit.session import run_concurrently
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path
from tallyfit.sources.tables import PREDICTORS, read_table


def publish_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> str:
    """Fit the model on the stored training cases, save it and return its directory."""
    model_dir = model_dir or scratch_path(spark, "diagnosis-model")
    _fit(load_design(spark, data_dir)).publish(model_dir)
    return model_dir


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feature's log-odds coefficient. The stored ``fit`` table records convergence."""
    model = LogisticModel.published(spark, publish_model(spark, data_dir, output_dir))
    return model.terms(spark).select("feature", "level_no", "coefficient").dropna()


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease probability and predicted label for each test case."""
    scored = _score_test(load_design(spark, data_dir))
    return scored.select("row_key", "label", "probability", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set's confusion matrix with the overall accuracy."""
    return confusion_counts(logistic_predictions(spark, data_dir))


def logistic_bootstrap_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-bag accuracy of a fit on each of the 25 resamples. Test cases are excluded."""
    design = load_design(spark, data_dir)
    points = design.resampled_points()
    scores = held_out_accuracy(points, fit_logistic(points, design.encoding))
    resamples = spark.range(1, NUM_RESAMPLES + 1).selectExpr("int(id) AS sample")
    return resamples.join(scores, "sample", "left").selectExpr(
        "sample AS resample",
        "coalesce(n, 0) AS n_in_bag",
        "coalesce(held, 0) AS n_out_of_bag",
        "accuracy",
    )


def predictor_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy and log loss between the 7 selected predictors and all 13."""
    cases = with_split(load_cases(spark, data_dir))

    def evaluate(predictors: Sequence[str]) -> DataFrame:
        design = make_design(cases, predictors)
        return _score_test(design).agg(
            lit(len(predictors)).alias("n_predictors"),
            lit(design.inputs).alias("n_inputs"),
            accuracy().alias("accuracy"),
            log_loss().alias("log_loss"),
        )

    selected, full = run_concurrently(
        spark, [partial(evaluate, SELECTED_PREDICTORS), partial(evaluate, PREDICTORS)]
    )
    return selected.union(full)


def score_new_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Deduplicate new visits, score them with a saved model and write the predictions.

    ``status`` gives the reason a visit could not be scored. If ``model_dir`` is omitted, a model
    is first fitted on the stored exams and published.
    """
    model = LogisticModel.published(spark, model_dir or publish_model(spark, data_dir))
    intake = read_table(spark, data_dir, "patient_intake")
    visits = intake.select("visit_id", *model.encoding.predictors).distinct()
    predictions = model.transform(visits).select(
        "visit_id", "status", "probability", "prediction"
    )
    folder = CommitFolder(spark, output_dir or scratch_path(spark, "visit-predictions"))
    return folder.commit({"predictions": predictions})["predictions"]


def _fit(design: Design) -> LogisticModel:
    [model] = fit_logistic(design.points(), design.encoding)
    return model


def _score_test(design: Design) -> DataFrame:
    return _fit(design).transform(design.test)
