"""Ordinary least squares using a tall-skinny QR factorization (Demmel et al., 2012).

Each task reduces its rows of intercept, features and label to one triangular R factor. These are
stacked and factorized again until one remains, which has the same Gram matrix as the full dataset.
Unlike the normal equations, this does not square the condition number, so nearly collinear features
retain their precision and can be distinguished from exactly collinear ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyfit.functions.literals import double
from tallyfit.models.points import to_matrix
from tallyfit.models.stages import (
    TableReader,
    SharedScanEstimator,
    TableModel,
    to_feature_array,
)
from tallyfit.operators.reduction import reduce_batches
from tallyfit.sources.tables import literal_table


@dataclass
class LeastSquaresModel(TableModel, HasFeaturesCol, HasPredictionCol):
    """Coefficient and standard error per retained term: 0 is the intercept, 1 the first feature.

    ``residual_variance`` and the standard errors are None if there were as many terms as rows.
    """

    coefficients: dict[int, float]
    std_errors: dict[int, float | None]
    n: int
    residual_variance: float | None

    def as_tables(self) -> dict[str, DataFrame]:
        """Serialize the model to a table of retained terms and a single-row fit summary."""
        spark = SparkSession.active()
        summary = [(self.n, self.residual_variance)]
        terms = [
            (term, value, self.std_errors[term])
            for term, value in self.coefficients.items()
        ]
        return {
            "terms": literal_table(
                spark, terms, "term int, coefficient double, std_error double"
            ),
            "fit": literal_table(spark, summary, "n bigint, residual_variance double"),
        }

    @classmethod
    def from_tables(cls, read_table: TableReader) -> "LeastSquaresModel":
        """Load the model from the tables produced by :meth:`as_tables`."""
        terms = sorted(read_table("terms").collect())
        coefficients = {row.term: row.coefficient for row in terms}
        return cls(
            coefficients,
            {row.term: row.std_error for row in terms},
            *read_table("fit").first(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add the prediction column, which is null if there were no training rows."""
        term_exprs = [
            f"{double(value)} * _inputs[{term - 1}]" if term else double(value)
            for term, value in self.coefficients.items()
        ]
        prediction = expr(" + ".join(term_exprs) or double(None))
        inputs_df = dataset.withColumn(
            "_inputs", to_feature_array(dataset, self.getFeaturesCol())
        )
        return inputs_df.withColumn(self.getPredictionCol(), prediction).drop("_inputs")


class LeastSquares(SharedScanEstimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Fits a :class:`LeastSquaresModel` with an intercept to finite data in a single scan.

    Terms are considered in order, and any that is collinear with the earlier ones is dropped.
    """

    rankTolerance = Param(
        Params._dummy(),
        "rankTolerance",
        "a term is left out if the earlier ones leave at most this share of its length",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(rankTolerance=1e-7)

    def _scans(self) -> tuple[str, str]:
        return self.getFeaturesCol(), self.getLabelCol()

    @classmethod
    def _fit_together(
        cls, df: DataFrame, estimators: Sequence["LeastSquares"]
    ) -> list[LeastSquaresModel]:
        features_col, label_col = estimators[0]._scans()
        columns = to_feature_array(df, features_col).alias("x"), col(label_col).cast(
            "double"
        ).alias("y")
        n, r_factor = reduce_batches(
            df.select(*columns), _qr_factorize_batch, _merge_qr_factors
        ) or (0, None)
        return [
            _solve_from_qr(n, r_factor, estimator.getOrDefault("rankTolerance"))
            for estimator in estimators
        ]


def _qr_factorize_batch(batch: pa.RecordBatch) -> tuple[int, np.ndarray]:
    labels = batch["y"].to_numpy(zero_copy_only=False)
    augmented = np.column_stack([np.ones(len(batch)), to_matrix(batch["x"]), labels])
    if not np.isfinite(augmented).all():
        raise ValueError("Expected finite features and labels")
    return len(batch), np.linalg.qr(augmented, mode="r")


def _merge_qr_factors(
    one: tuple[int, np.ndarray], other: tuple[int, np.ndarray]
) -> tuple[int, np.ndarray]:
    return one[0] + other[0], np.linalg.qr(np.vstack([one[1], other[1]]), mode="r")


def _solve_from_qr(
    n: int, r_factor: np.ndarray | None, tolerance: float
) -> LeastSquaresModel:
    if not n:
        return LeastSquaresModel({}, {}, 0, None)
    terms, r_factor = _drop_collinear_terms(r_factor, tolerance)
    rank = len(terms)
    r_design = r_factor[:rank, :rank]
    rhs = r_factor[:rank, -1]
    residual = r_factor[rank:, -1]
    coefficients = np.linalg.solve(r_design, rhs).tolist()
    variance, std_errors = None, [None] * rank
    if n > rank:
        variance = float(residual @ residual) / (n - rank)
        std_errors = (np.sqrt(variance) * _lengths(np.linalg.inv(r_design).T)).tolist()
    by_term = (
        dict(zip(terms, values, strict=True)) for values in (coefficients, std_errors)
    )
    return LeastSquaresModel(*by_term, n, variance)


def _drop_collinear_terms(
    r_factor: np.ndarray, tolerance: float
) -> tuple[list[int], np.ndarray]:
    """Return the retained term indices and the R factor for those terms and the label.

    A diagonal entry's magnitude is the residual norm of its column regressed on the preceding ones.
    """
    terms = []
    for term, norm in enumerate(_lengths(r_factor[:, :-1])):
        rank = len(terms)
        if rank < len(r_factor) and abs(r_factor[rank, rank]) > tolerance * norm:
            terms.append(term)
        else:
            r_factor = np.linalg.qr(np.delete(r_factor, rank, axis=1), mode="r")
    return terms, r_factor


def _lengths(matrix: np.ndarray) -> np.ndarray:
    """Compute each column's Euclidean norm without squaring values, which could overflow."""
    return np.hypot.reduce(matrix, axis=0, initial=0.0)
