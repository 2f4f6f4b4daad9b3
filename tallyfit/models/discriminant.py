"""Linear and quadratic discriminant analysis, modelling each class as a multivariate Gaussian.

A single scan computes each class's count, mean and scatter matrix. Scatter matrices are centred on
the batch mean and merged pairwise (Chan et al., 1983), avoiding the catastrophic cancellation of
raw sums of squares. Scoring whitens rows by the inverse Cholesky factor and compares log densities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRegParam,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    lit,
    reverse,
)

from tallyfit.models.points import to_matrix
from tallyfit.models.stages import (
    TableReader,
    SharedScanEstimator,
    TableModel,
    to_feature_array,
)
from tallyfit.operators.reduction import reduce_batches
from tallyfit.sources.tables import literal_table

# Per-class row counts, means and scatter matrices (summed outer products of the centred rows).
Moments = tuple[np.ndarray, np.ndarray, np.ndarray]

_CLASS_STATS_SCHEMA = (
    "label int, n bigint, mean array<double>, covariance array<array<double>>"
)


@dataclass(eq=False)
class DiscriminantModel(
    TableModel, HasFeaturesCol, HasProbabilityCol, HasPredictionCol
):
    """Fitted model holding each class's training row count, mean and covariance matrix."""

    counts: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def as_tables(self) -> dict[str, DataFrame]:
        """Serialize the model to a table with one row per class."""
        columns = (self.counts.tolist(), self.means.tolist(), self.covariances.tolist())
        rows = zip(range(len(self.counts)), *columns, strict=True)
        return {
            "classes": literal_table(SparkSession.active(), rows, _CLASS_STATS_SCHEMA)
        }

    @classmethod
    def from_tables(cls, read_table: TableReader) -> "DiscriminantModel":
        """Load the model from the tables produced by :meth:`as_tables`."""
        _, *columns = zip(*sorted(read_table("classes").collect()), strict=True)
        return cls(*map(np.array, columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add an array of posterior class probabilities and the predicted class.

        Ties resolve to the higher label. Both columns are null for rows with null or non-finite
        features, and for all rows if any class had fewer than two training rows.
        """
        posteriors = lit(None).cast("array<double>")
        if self.counts.min() >= 2:
            posteriors = self._posteriors()(
                to_feature_array(dataset, self.getFeaturesCol())
            )
        probs = col(self.getProbabilityCol())
        prediction = len(self.counts) - array_position(reverse(probs), array_max(probs))
        scored_df = dataset.withColumn(self.getProbabilityCol(), posteriors)
        return scored_df.withColumn(self.getPredictionCol(), prediction.cast("int"))

    def _posteriors(self):
        means = self.means
        chol = np.linalg.cholesky(self.covariances)
        whitening = np.linalg.inv(chol.transpose(0, 2, 1))
        log_weights = np.log(self.counts) - np.log(chol.diagonal(axis1=1, axis2=2)).sum(
            axis=1
        )

        @arrow_udf("array<double>")
        def posteriors(features: pa.Array) -> pa.Array:
            x = np.full((len(features), means.shape[1]), np.nan)
            non_null = features.drop_null()
            if len(non_null):
                x[features.is_valid().to_numpy(zero_copy_only=False)] = to_matrix(
                    non_null
                )
            is_finite = np.isfinite(x).all(axis=1)
            probs = _softmax(
                log_weights, np.where(is_finite[:, None], x, 0), means, whitening
            )
            offsets = np.arange(len(x) + 1, dtype=np.int32) * len(means)
            return pc.if_else(
                is_finite, pa.ListArray.from_arrays(offsets, probs.ravel()), None
            )

        return posteriors


class DiscriminantAnalysis(
    SharedScanEstimator,
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasPredictionCol,
    HasRegParam,
):
    """Fits a :class:`DiscriminantModel` to rows with finite features and zero-based labels.

    Priors are the observed class proportions. ``regParam`` is added to the diagonal of each
    sample covariance matrix, so that constant or collinear features can still be fitted.
    """

    pooled = Param(
        Params._dummy(),
        "pooled",
        "whether the classes share one covariance matrix (linear) or not (quadratic)",
        TypeConverters.toBoolean,
    )
    numClasses = Param(
        Params._dummy(), "numClasses", "the number of classes", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(pooled=True, numClasses=2, regParam=1e-6)

    def _scans(self) -> tuple[str, str, int]:
        return (
            self.getFeaturesCol(),
            self.getLabelCol(),
            self.getOrDefault(self.numClasses),
        )

    @classmethod
    def _fit_together(
        cls, df: DataFrame, estimators: Sequence["DiscriminantAnalysis"]
    ) -> list[DiscriminantModel]:
        moments = class_moments(df, *estimators[0]._scans())
        return [estimator._model(*moments) for estimator in estimators]

    def _model(
        self, counts: np.ndarray, means: np.ndarray, scatters: np.ndarray
    ) -> DiscriminantModel:
        dof = np.maximum(counts - 1, 1)[:, None, None]
        if self.getOrDefault(self.pooled):
            scatters = np.broadcast_to(scatters.sum(axis=0), scatters.shape)
            dof = dof.sum()
        covariances = scatters / dof + self.getRegParam() * np.eye(means.shape[1])
        return DiscriminantModel(
            counts, means, np.array(list(map(_ensure_positive_definite, covariances)))
        )


def class_moments(
    df: DataFrame, features_col: str, label_col: str, num_classes: int
) -> Moments:
    """Compute each class's row count, feature means and scatter matrix in a single scan."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Moments:
        x = to_matrix(batch[0])
        labels = batch[1].to_numpy(zero_copy_only=False)
        groups = [x[labels == label] for label in range(num_classes)]
        if sum(map(len, groups)) < len(x) or not np.isfinite(x).all():
            raise ValueError(
                f"Expected finite features, and labels from 0 to {num_classes - 1}"
            )
        means = [group.sum(axis=0) / max(len(group), 1) for group in groups]
        centred = (group - mean for group, mean in zip(groups, means, strict=True))
        return tuple(
            map(np.array, (list(map(len, groups)), means, [c.T @ c for c in centred]))
        )

    train_df = df.select(
        to_feature_array(df, features_col).alias("x"), col(label_col).alias("y")
    )
    empty_moments = (
        np.zeros(num_classes, np.int64),
        np.zeros((num_classes, 0)),
        np.zeros((num_classes, 0, 0)),
    )
    return (
        reduce_batches(train_df, compute_batch_moments, _merge_moments) or empty_moments
    )


def _merge_moments(one: Moments, other: Moments) -> Moments:
    counts = one[0] + other[0]
    delta = other[1] - one[1]
    weight = other[0] / np.maximum(counts, 1)
    between_scatter = np.einsum("c,ci,cj->cij", one[0] * weight, delta, delta)
    return counts, one[1] + weight[:, None] * delta, one[2] + other[2] + between_scatter


def _ensure_positive_definite(covariance: np.ndarray) -> np.ndarray:
    """Add just enough diagonal jitter for the Cholesky factorization to succeed.

    Jitter is only needed if features are collinear and so large that the ridge is lost to rounding.
    """
    for jitter in (0, *10.0 ** np.arange(-15, -5)):
        regularized = covariance + jitter * np.diag(covariance.diagonal())
        try:
            np.linalg.cholesky(regularized)
        except np.linalg.LinAlgError:
            continue
        return regularized
    raise ValueError("A covariance matrix is singular; use a positive regParam")


def _softmax(
    log_weights: np.ndarray, x: np.ndarray, means: np.ndarray, whitening: np.ndarray
) -> np.ndarray:
    """Compute each row's posterior probabilities, rescaling distances to avoid overflow."""
    scale = np.ldexp(
        1.0, np.frexp(np.abs(x).max(axis=1, initial=1, keepdims=True))[1] - 1
    )
    whitened = (
        (x - mean) / scale @ matrix
        for mean, matrix in zip(means, whitening, strict=True)
    )
    sq_dists = np.column_stack([np.square(z).sum(axis=1) for z in whitened])
    with np.errstate(over="ignore"):
        logits = (
            log_weights
            - (sq_dists - sq_dists.min(axis=1, keepdims=True)) * scale * scale / 2
        )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
