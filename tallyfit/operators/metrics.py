"""Evaluation metrics. A null prediction makes the metric null instead of being silently skipped."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from tallyfit.functions.literals import array_sql


def rmse(actual: str, predicted: str) -> Column:
    """Return an aggregate for the root mean squared error of two columns or SQL expressions."""
    return sqrt(_null_propagating_mean(f"pow(({actual}) - ({predicted}), 2)"))


def accuracy(label: str = "label", prediction: str = "prediction") -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return _null_propagating_mean(f"double(({label}) = ({prediction}))")


def log_loss(label: str = "label", log_odds: str = "log_odds") -> Column:
    """Return an aggregate for the mean negative log-likelihood of the true label."""
    negative_margin = f"IF({label} = 1, -({log_odds}), {log_odds})"
    return _null_propagating_mean(
        f"greatest({negative_margin}, 0) + log1p(exp(-abs({negative_margin})))"
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the four confusion matrix cells, including empty ones, with the overall accuracy."""
    cells_sql = array_sql(
        f"struct({predicted} AS prediction, {actual} AS label,"
        f" count_if(prediction = {predicted} AND label = {actual}) AS n)"
        for predicted, actual in product((0, 1), repeat=2)
    )
    totals = predictions.agg(
        F.expr(f"{cells_sql} AS cells"), accuracy().alias("accuracy")
    )
    return totals.selectExpr("inline(cells)", "accuracy")


def _null_propagating_mean(expr: str) -> Column:
    return F.expr(f"IF(count({expr}) = count(*), avg({expr}), NULL)")
