"""Baseline diagnosis models: least squares, and linear and quadratic discriminant analysis."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyfit.models.discriminant import DiscriminantAnalysis
from tallyfit.models.least_squares import LeastSquares
from tallyfit.operators.metrics import accuracy
from tallyfit.plans.exams.design import make_design, load_design, with_split
from tallyfit.plans.exams.prepare import load_cases
from tallyfit.sources.tables import PREDICTORS, literal_table

# Whether each discriminant method pools the covariance matrix across both classes.
POOLED_BY_METHOD = {"lda": True, "qda": False}


def discriminant_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LDA and QDA disease probabilities and predictions for each test case.

    Both models are fitted on the seven selected predictors in one scan of the training set. Results
    are null if either class has fewer than two training cases.
    """
    design = load_design(spark, data_dir)
    estimator = DiscriminantAnalysis()
    param_maps = [
        {estimator.probabilityCol: k, estimator.pooled: pooled}
        for k, pooled in POOLED_BY_METHOD.items()
    ]
    scored = PipelineModel(estimator.fit(design.train, param_maps)).transform(
        design.test
    )
    prediction_exprs = (
        expr
        for k in POOLED_BY_METHOD
        for expr in (
            f"{k}[1] AS {k}_probability",
            f"int({k}[1] >= 0.5) AS {k}_prediction",
        )
    )
    return scored.selectExpr("row_key", "label", *prediction_exprs)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the diagnosis by least squares on all 13 predictors; return the terms and test accuracy.

    A term that is collinear with earlier terms has a null coefficient and standard error. A fitted
    value of 0.5 or more predicts disease.
    """
    design = make_design(with_split(load_cases(spark, data_dir)), PREDICTORS)
    model = LeastSquares(predictionCol="fitted").fit(design.train)
    (test_accuracy,) = (
        model.transform(design.test)
        .agg(accuracy("label", "int(fitted >= 0.5)"))
        .first()
    )
    terms = [
        ("intercept", 0),
        *((t.feature, t.level_no) for t in design.encoding.terms),
    ]
    rows = [
        (
            *term,
            model.coefficients.get(index),
            model.std_errors.get(index),
            test_accuracy,
        )
        for index, term in enumerate(terms)
    ]
    schema = "feature string, level_no int, coefficient double, std_error double, accuracy double"
    return literal_table(spark, rows, schema)
