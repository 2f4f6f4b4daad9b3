"""Shared ``pyspark.ml`` base classes for the four binary (0/1) classifiers.

All of them train on weighted points, so one scan of the input serves any number of classifiers,
parameter settings and resamples.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_max, col, when

from tallyfit.models.points import Points, aggregate_points
from tallyfit.models.stages import SharedScanEstimator, TableModel, to_feature_array
from tallyfit.models.tuning import TuningCurve


class ClassifierModel(TableModel, HasFeaturesCol, HasPredictionCol):
    """A fitted classifier that accepts ML vectors or numeric arrays.

    A feature vector with a null or non-finite value is treated as null. Output columns replace
    input columns of the same name; all other columns pass through, regardless of their names.
    """

    @abstractmethod
    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its supporting columns to rows with a ``features`` array."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        alias_to_name = {f"_column_{i}": name for i, name in enumerate(dataset.columns)}
        df = dataset.select("*", _finite_features(dataset, self.getFeaturesCol()))
        scored = self.classify(df.toDF(*alias_to_name, "features")).drop("features")
        scored = scored.withColumnRenamed("prediction", self.getPredictionCol())
        output_cols = [name for name in scored.columns if name not in alias_to_name]
        passthrough_cols = [
            col(alias).alias(name)
            for alias, name in alias_to_name.items()
            if name not in output_cols
        ]
        return scored.select(*passthrough_cols, *output_cols)


class TuningResult(NamedTuple):
    """Resampled accuracies and a callable that refits the best candidate on all rows."""

    curve: TuningCurve
    refit: Callable[[], ClassifierModel]


class Classifier(SharedScanEstimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Fits a :class:`ClassifierModel` to the rows that have a label and finite features."""

    @abstractmethod
    def fit_points(self, points: Points) -> ClassifierModel:
        """Fit a model on all rows represented by the weighted points."""

    @abstractmethod
    def tune(self, points: Points, candidates: Sequence[float]) -> TuningResult:
        """Evaluate candidate values of the main Param on each resample's held-out rows.

        If there are no candidates, the Param's current value is evaluated.
        """

    def _scans(self) -> tuple[str, str]:
        return self.getFeaturesCol(), self.getLabelCol()

    @classmethod
    def _fit_together(
        cls, df: DataFrame, estimators: Sequence["Classifier"]
    ) -> list[ClassifierModel]:
        points = validate_points(
            aggregate_points(select_trainable_rows(df, *estimators[0]._scans()), 0)
        )
        return [estimator.fit_points(points) for estimator in estimators]


def select_trainable_rows(
    df: DataFrame, features_col: str, label_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``features``, ``label`` and ``extra_cols`` from labelled rows with finite features."""
    columns = _finite_features(df, features_col), col(label_col).cast("double").alias(
        "label"
    )
    return df.select(*columns, *extra_cols).dropna(subset=["features", "label"])


def validate_points(points: Points) -> Points:
    """Validate feature lengths and labels, and return the points with their true feature count."""
    min_length, max_length, is_binary = points.frame.selectExpr(
        "min(array_size(features))",
        "max(array_size(features))",
        "every(label IN (0, 1))",
    ).first()
    if not max_length or min_length < max_length or not is_binary:
        raise ValueError(
            "Expected rows with finite features of one length, and labels 0 or 1"
        )
    int_label_df = points.frame.withColumn("label", col("label").cast("int"))
    return replace(points, frame=int_label_df, inputs=max_length)


def _finite_features(df: DataFrame, features_col: str) -> Column:
    values = to_feature_array(df, features_col)
    # Spark orders NaN above infinity, and array_contains is null if it finds a null and no match.
    is_finite = (array_max(values) < float("inf")) & ~array_contains(
        values, float("-inf")
    )
    return when(is_finite, values).alias("features")
