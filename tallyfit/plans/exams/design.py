"""Train/test split, feature encoding and bootstrap resamples shared by all diagnosis models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode

from tallyfit.functions.draws import bootstrap_weights
from tallyfit.models.encoding import Encoding, learn_encoding
from tallyfit.models.points import Points, aggregate_points, aggregate_bootstrap_points
from tallyfit.operators.holdout import with_holdout
from tallyfit.plans.exams.prepare import (
    CATEGORICAL_PREDICTORS,
    SELECTED_PREDICTORS,
    load_cases,
)
from tallyfit.sources.tables import spread

SEED = 20
TEST_SHARE = 0.2
NUM_RESAMPLES = 25


@dataclass(frozen=True)
class Design:
    """Training and test cases with their predictors encoded as ``features``."""

    cases: DataFrame
    encoding: Encoding

    @property
    def inputs(self) -> int:
        """The length of ``features``."""
        return len(self.encoding.terms)

    @property
    def train(self) -> DataFrame:
        """The training set, used for fitting and tuning."""
        return self.cases.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test set, used to evaluate the final models."""
        return self.cases.filter("split = 'test'")

    def points(self) -> Points:
        """Aggregate the training cases into weighted points."""
        return aggregate_points(self.train, self.inputs)

    def resampled_points(self) -> Points:
        """Aggregate the training cases into points with weights for each bootstrap resample."""
        return aggregate_bootstrap_points(
            spread(self.train), self.inputs, "row_key", SEED, NUM_RESAMPLES
        )


def with_split(cases: DataFrame) -> DataFrame:
    """Add a stratified ``split``: "test" for exactly 20% of each label, rounded up, else "train"."""
    flagged = with_holdout(cases, "label", "row_key", TEST_SHARE, SEED)
    return flagged.withColumn("split", expr("IF(holdout, 'test', 'train')")).drop(
        "holdout"
    )


def make_design(
    split_cases: DataFrame, predictors: Sequence[str] = SELECTED_PREDICTORS
) -> Design:
    """Encode the predictors using the categorical levels found in either split."""
    encoding = learn_encoding(split_cases, predictors, CATEGORICAL_PREDICTORS)
    return Design(split_cases.select("*", encoding.features()), encoding)


def load_design(spark: SparkSession, data_dir: str) -> Design:
    """Load the stored exams and build a design from the seven selected predictors."""
    return make_design(with_split(load_cases(spark, data_dir)))


def split_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible split that holds out exactly 20% of each class, rounded up."""
    return with_split(load_cases(spark, data_dir)).select("row_key", "label", "split")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's split, label and features (heart rate and categorical indicators)."""
    return load_design(spark, data_dir).cases.select(
        "row_key", "split", "label", "features"
    )


def bootstrap_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training case's count in each of the 25 resamples used for all tuning."""
    train = spread(
        split_by_class(spark, data_dir).filter("split = 'train'").select("row_key")
    )
    weights = train.select(
        "row_key", posexplode(bootstrap_weights(SEED, "row_key", NUM_RESAMPLES))
    )
    return weights.selectExpr(
        "pos + 1 AS resample", "row_key", "col AS weight", "col = 0 AS out_of_bag"
    )
